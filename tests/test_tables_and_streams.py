"""Rerun-safe writes, repeatable DDL and resumable landing."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from layerflow.sources.landing import read_landing_root
from layerflow.sources.tables import (
    Layout,
    TableDef,
    create_table,
    date_partition,
    write_partition,
)
from layerflow.streaming import jobs, runs
from layerflow.streaming.sources import folder_record_stream, publish_records

TABLE = TableDef("base", "t", (("a", "string"), ("year", "int"), ("month", "int"), ("day", "int")), ("year", "month", "day"))


def counts(spark, layout):
    rows = spark.table(layout.table("base", "t")).groupBy("day").count().collect()
    return {r["day"]: r["count"] for r in rows}


def test_rerun_replaces_only_its_partition(spark):
    layout = Layout(tempfile.mkdtemp(prefix="run-", dir="/tmp"), prefix="t1")
    create_table(spark, layout, TABLE)
    rows = spark.createDataFrame([("x",), ("y",)], "a string")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert write_partition(spark, rows, layout, TABLE, date_partition(d1)) == 2
    write_partition(spark, rows.limit(1), layout, TABLE, date_partition(d2))
    write_partition(spark, rows, layout, TABLE, date_partition(d1))
    assert counts(spark, layout) == {1: 2, 2: 1}
    assert write_partition(spark, rows.filter("false"), layout, TABLE, date_partition(d1)) == 0
    assert counts(spark, layout) == {2: 1}
    # creating again keeps the data and its partitions
    create_table(spark, layout, TABLE)
    assert counts(spark, layout) == {2: 1}


def _records(spark, bodies, day):
    rows = [(4_000_000_000 + i, 0, "feeds.picture.v1", dt.datetime(2024, 1, 1), day, json.dumps(b).encode()) for i, b in bodies]
    return spark.createDataFrame(
        rows, "msg_offset bigint, topic_partition int, topic string, published_at timestamp, ingest_day date, value binary"
    )


def test_landing_resumes_without_loss_or_repeats(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic, root, ck = f"{run}/topic", f"{run}/landing", f"{run}/ck"
    day1, day2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    publish_records(_records(spark, [(0, {"a": 1}), (1, {"a": 2}), (2, {"a": 3})], day1), topic, 1)
    assert jobs.land(folder_record_stream(spark, topic), root, ck) == 3
    assert read_landing_root(spark, root).count() == 3
    publish_records(_records(spark, [(3, {"a": 4})], day2), topic, 1)
    jobs.land(folder_record_stream(spark, topic), root, ck)
    assert read_landing_root(spark, root).count() == 4
    assert jobs.land(folder_record_stream(spark, topic), root, ck) == 0
    landed = read_landing_root(spark, root)
    assert Counter(r.ingest_day for r in landed.collect()) == Counter({day1: 3, day2: 1})


def test_land_resume_after_stop_equals_input(spark, odd_dir):
    want = Counter()
    for feed, table in (("picture", "picture_messages"), ("asteroid", "asteroid_pages")):
        for r in pq.read_table(f"{odd_dir}/{table}.parquet").to_pylist():
            body = None if r["value"] is None else r["value"].decode("utf-8", "replace")
            want[(feed, body, r["ingest_day"])] += 1
    got = Counter(tuple(r) for r in runs.land_resume_after_stop(spark, odd_dir).collect())
    assert got == want


def test_streamed_base_equals_batch_base(spark, odd_dir):
    from layerflow.plans import layers
    from layerflow.plans.feeds import FEEDS

    streamed = Counter(tuple(r) for r in runs.stream_base_picture(spark, odd_dir).collect())
    batch = Counter(tuple(r) for r in layers.base_frame(spark, odd_dir, FEEDS["picture"]).collect())
    assert streamed == batch


def test_runs_in_one_session_do_not_share_tables(spark, small_dir):
    from layerflow.plans import layers

    alone = layers.error_log_all_targets(spark, small_dir).count()
    layers.curate_media_typed(spark, small_dir).count()
    assert layers.error_log_all_targets(spark, small_dir).count() == alone


def test_append_mode_replaces_only_present_partitions(spark):
    from layerflow.sources.tables import append_rows, replace_present_partitions

    layout = Layout(tempfile.mkdtemp(prefix="run-", dir="/tmp"), prefix="t2")
    create_table(spark, layout, TABLE)
    rows = spark.createDataFrame([("x", 2024, 1, 1), ("y", 2024, 1, 2)], "a string, year int, month int, day int")
    assert replace_present_partitions(spark, rows, layout, TABLE) == 2
    later = spark.createDataFrame([("z", 2024, 1, 2), ("w", 2024, 1, 3), ("v", 2024, 1, 3)], "a string, year int, month int, day int")
    replace_present_partitions(spark, later, layout, TABLE)
    replace_present_partitions(spark, later, layout, TABLE)
    assert counts(spark, layout) == {1: 1, 2: 1, 3: 2}
    append_rows(spark, later.filter("day = 3"), layout, TABLE)
    assert counts(spark, layout) == {1: 1, 2: 1, 3: 4}
