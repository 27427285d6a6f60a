"""Tables that are folders of several files are streamed whole, as those of one file are."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from layerflow.plans import daily
from layerflow.plans.feeds import TARGETS
from layerflow.sources.messages import RECORD_SCHEMA
from layerflow.streaming import runs

EARLY, LATE = dt.date(2024, 3, 1), dt.date(2024, 3, 10)


def _records(topic, *bodies):
    """Records of one partition, one per (offset, day it was published, ingest day, body)."""
    return [
        (offset, 0, topic, dt.datetime(day.year, day.month, day.day, 10, offset), landed, json.dumps(body).encode())
        for offset, day, landed, body in bodies
    ]


def _picture(title):
    return {"date": "2024-03-01", "title": title, "explanation": f"all about {title}", "url": f"https://example.org/{title}.jpg"}


def _page(number, hazardous, *dates):
    """A page with one made-up asteroid."""
    flags = {"is_potentially_hazardous_asteroid": hazardous, "is_sentry_object": "false"}
    approaches = [{"close_approach_date": date} for date in dates]
    body = {"id": str(number), "neo_reference_id": str(number), "name": f"({number})", **flags, "close_approach_data": approaches}
    return {"near_earth_objects": [body]}


@pytest.fixture(scope="module")
def folders_dir(spark, tmp_path_factory) -> str:
    """Made-up records of two days; every table is a folder of two files, and picture b is delivered twice."""
    pictures = _records(
        "pictures",
        (0, EARLY, EARLY, _picture("a")),
        (1, EARLY, EARLY, _picture("b")),
        (1, EARLY, LATE, _picture("b")),
        (2, LATE, LATE, _picture("c")),
        (3, LATE, LATE, _picture("d")),
    )
    pages = _records(
        "pages", (0, EARLY, EARLY, _page(7, "true", "2024-03-05", "2024-03-06")), (1, LATE, LATE, _page(8, "false", "2024-04-01"))
    )
    rules = [
        (t.name, t.feed, list(t.mandatory), list(t.partition_columns), t.write_mode, list(t.declared_key)) for t in TARGETS.values()
    ]
    rules_ddl = (
        "target string, feed string, mandatory_columns array<string>, partition_columns array<string>, "
        "write_mode string, declared_key array<string>"
    )
    folder = str(tmp_path_factory.mktemp("folders"))
    for name, rows, schema in (
        ("picture_messages", pictures, RECORD_SCHEMA),
        ("asteroid_pages", pages, RECORD_SCHEMA),
        ("target_rules", rules, rules_ddl),
    ):
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_base_step_of_a_day(spark, folders_dir):
    assert sorted(r.title for r in daily.base_day_step(spark, folders_dir).collect()) == ["b", "c", "d"]


def test_one_target_of_a_day(spark, folders_dir):
    rows = daily.curate_day_step(spark, folders_dir).collect()
    assert sorted((r.id, r.date) for r in rows) == [(7, dt.date(2024, 3, 5)), (7, dt.date(2024, 3, 6))]


def test_daily_run(spark, folders_dir):
    rows = daily.daily_feed_run(spark, folders_dir).collect()
    assert {r.run_date for r in rows} == {LATE}
    assert {r.target: r.rows_written for r in rows} == {"approach_typed": 1, "hazard_approaches": 0, "hazard_dashboard": 2}


def test_rerun_of_a_day(spark, folders_dir):
    rows = daily.rerun_day_unchanged(spark, folders_dir).collect()
    found = {(r.table_name, r.day): (r.rows_first, r.rows_second) for r in rows}
    by_day = {(table, day): (n, n) for table in ("picture_base", "media_typed") for day, n in ((1, 2), (10, 3))}
    assert found == by_day | {("media_recent_stats", None): (1, 1)}


def test_streamed_asteroid_base(spark, folders_dir):
    rows = runs.stream_base_asteroid(spark, folders_dir).collect()
    assert sorted((r.id, r.date, r.day) for r in rows) == [("7", "2024-03-05", 1), ("7", "2024-03-06", 1), ("8", "2024-04-01", 10)]


def test_streamed_picture_base(spark, folders_dir):
    rows = runs.stream_base_picture(spark, folders_dir).collect()
    assert sorted((r.title, r.day) for r in rows) == [("a", 1), ("b", 1), ("b", 10), ("c", 10), ("d", 10)]


def test_streamed_records_pass_once(spark, folders_dir):
    rows = runs.stream_dedup_records(spark, folders_dir).collect()
    assert sorted((r.topic, r.msg_offset) for r in rows) == [("pages", 0), ("pages", 1), *(("pictures", n) for n in range(4))]


def test_streamed_hazard_alerts(spark, folders_dir):
    rows = runs.stream_hazard_alerts(spark, folders_dir).collect()
    assert sorted((r.neo_reference_id, r.date.day, r.ingest_day) for r in rows) == [(7, 5, EARLY), (7, 6, EARLY)]


def test_streamed_hourly_counts(spark, folders_dir):
    """Only hours at least four days before the newest record are closed."""
    rows = runs.stream_hourly_counts_watermarked(spark, folders_dir).collect()
    assert {(r.topic, r.hour_start.date()): r.records for r in rows} == {("pages", EARLY): 1, ("pictures", EARLY): 3}


def test_streamed_triage_counts(spark, folders_dir):
    rows = runs.stream_triage_counts(spark, folders_dir).collect()
    assert {(r.topic, r.ingest_day, r.status): r.records for r in rows} == {
        ("pages", EARLY, "ok"): 1,
        ("pages", LATE, "ok"): 1,
        ("pictures", EARLY, "ok"): 2,
        ("pictures", LATE, "ok"): 3,
    }
