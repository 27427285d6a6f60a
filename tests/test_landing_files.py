"""Merging landed files: every record stays readable once, and landing goes on."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from layerflow.sources.landing import landed_days, merge_small_files, read_landing_root, replaced_files
from layerflow.sources.messages import RECORD_SCHEMA, read_records
from layerflow.streaming import jobs, runs
from layerflow.streaming.sources import folder_record_stream, publish_records

DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]


def records(spark, offsets):
    """Made-up records of three days; some bodies are NULL, odd or repeated."""
    bodies = [b'{"a": 1}', None, b"", "é\n\"quoted\" \\".encode(), b"x" * 500]
    rows = [(i, i % 2, "t", dt.datetime(2024, 1, 1), DAYS[i % 3], bodies[i % 5]) for i in offsets]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def content(spark, root):
    return Counter((r.value, r.ingest_day) for r in read_landing_root(spark, root).collect())


def files(spark, root):
    found = read_landing_root(spark, root).select("ingest_day", F.input_file_name().alias("file")).distinct()
    return {r.ingest_day: r["count"] for r in found.groupBy("ingest_day").count().collect()}


def land_more(spark, tmp, offsets, slices):
    publish_records(records(spark, offsets), f"{tmp}/topic", slices, ("msg_offset",))
    jobs.land(folder_record_stream(spark, f"{tmp}/topic", max_files_per_trigger=1), f"{tmp}/landing", f"{tmp}/checkpoint")


def test_merged_days_hold_every_record_once(spark, tmp_path):
    tmp, root = str(tmp_path), f"{tmp_path}/landing"
    land_more(spark, tmp, range(60), 3)
    before = content(spark, root)
    assert set(files(spark, root).values()) == {3}
    assert merge_small_files(spark, root) == 3
    assert content(spark, root) == before and set(files(spark, root).values()) == {1}
    assert merge_small_files(spark, root) == 0
    assert replaced_files(spark, root).count() == 9

    land_more(spark, tmp, [61, 64], 1)  # one day goes on, from the same checkpoint
    after = before + Counter({(r.value.decode() if r.value is not None else None, r.ingest_day): 1 for r in records(spark, [61, 64]).collect()})
    assert content(spark, root) == after and files(spark, root) == {DAYS[0]: 1, DAYS[1]: 2, DAYS[2]: 1}
    assert merge_small_files(spark, root) == 1
    assert content(spark, root) == after and set(files(spark, root).values()) == {1}
    assert read_landing_root(spark, root).filter(F.col("ingest_day") == DAYS[0]).count() == 20


def test_landed_days_are_known_without_reading_records(spark, tmp_path):
    root = f"{tmp_path}/landing"

    def days():
        return {r.ingest_day for r in landed_days(spark, root).collect()}

    undated = records(spark, range(100, 103)).withColumn("ingest_day", F.lit(None).cast("date"))
    publish_records(undated, f"{tmp_path}/topic", 1, ("msg_offset",))
    jobs.land(folder_record_stream(spark, f"{tmp_path}/topic"), root, f"{tmp_path}/checkpoint")
    assert days() == {None}
    land_more(spark, str(tmp_path), range(60), 3)
    assert days() == {None, *DAYS} == {day for _, day in content(spark, root)}
    merge_small_files(spark, root)
    assert days() == {None, *DAYS}
    plan = landed_days(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan json" not in plan and "content" not in plan


def test_nothing_landed_has_no_days(spark, tmp_path):
    root = f"{tmp_path}/landing"
    publish_records(records(spark, range(3)).limit(0), f"{tmp_path}/topic", 1, ("msg_offset",))
    jobs.land(folder_record_stream(spark, f"{tmp_path}/topic"), root, f"{tmp_path}/checkpoint")
    assert read_landing_root(spark, root).isEmpty() and landed_days(spark, root).isEmpty()


def test_a_stopped_merge_changes_nothing(spark, tmp_path):
    root = f"{tmp_path}/landing"
    land_more(spark, str(tmp_path), range(30), 2)
    before = content(spark, root)
    # What a merge leaves that was stopped before its list of replaced files was complete.
    read_landing_root(spark, root).write.partitionBy("ingest_day").json(f"{root}_merged/rows/version=1")
    spark.createDataFrame([(DAYS[0], 1, "x")], "ingest_day date, held_by int, path string").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{root}_merged/replaced/version=1")
    assert content(spark, root) == before
    assert merge_small_files(spark, root) == 3 and content(spark, root) == before


def test_large_days_keep_several_files(spark, tmp_path):
    root = f"{tmp_path}/landing"
    land_more(spark, str(tmp_path), range(300), 6)
    before = content(spark, root)
    merge_small_files(spark, root, target_bytes=5_000)
    assert content(spark, root) == before
    assert all(1 <= n < 6 for n in files(spark, root).values())
    assert merge_small_files(spark, root, target_bytes=5_000) == 0


def test_report_counts_each_landed_record(spark, march_dir):
    found = {(r.feed, r.ingest_day): (r.records, r.null_bodies, r.files) for r in runs.compact_landing(spark, march_dir).collect()}
    expected = {}
    for feed, table in (("picture", "picture_messages"), ("asteroid", "asteroid_pages")):
        for r in read_records(spark, march_dir, table).groupBy("ingest_day").agg(F.count("*"), F.count_if(F.col("value").isNull())).collect():
            expected[feed, r.ingest_day] = (r[1], r[2], 1)
    assert found == expected
