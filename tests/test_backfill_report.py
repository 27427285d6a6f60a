"""The report of a backfill's pass: right on odd days, from one reading of the copy groups."""

from __future__ import annotations

from layerflow.operators.quality import copy_groups
from layerflow.plans import daily
from layerflow.plans.feeds import FEEDS, TARGETS

FEED = FEEDS["asteroid"]
TARGETS_OF_FEED = [TARGETS["approach_typed"], TARGETS["hazard_dashboard"]]


def base_row(day: int, ref: str | None, hazardous: str | None, name: str | None = "Eros"):
    return ("1", "2024-03-01", ref, name, "u", "1.0", hazardous, "false", 2024, 3, day)


# Made up for the test: copies, NULLs and, on day 4, only rejected rows.
ROWS = [
    base_row(2, "7", "true"),
    base_row(2, "7", "true"),
    base_row(2, "7", "true"),
    base_row(3, "8", None, None),
    base_row(3, "8", None, None),
    base_row(3, "9", "false"),
    base_row(4, None, "true", None),
    base_row(5, "7", "true"),
]


def report_of(spark, folder):
    types = [f"{c} {'int' if c in ('year', 'month', 'day') else 'string'}" for c in FEED.base_columns]
    copy_groups(spark.createDataFrame(ROWS, ", ".join(types))).write.parquet(f"{folder}/groups")
    days = {"approach_typed": [2, 3, 5], "hazard_dashboard": [1, 1, 2, 5, 9]}
    stored = {}
    for name, found in days.items():
        rows = spark.createDataFrame([(2024, 3, d) for d in found], "year int, month int, day int")
        rows.write.parquet(f"{folder}/{name}")
        stored[name] = spark.read.parquet(f"{folder}/{name}")
    return daily._backfill_report(FEED, TARGETS_OF_FEED, spark.read.parquet(f"{folder}/groups"), stored)


def test_every_day_with_base_rows_is_reported(spark, tmp_path):
    got = {(r.target, r.run_date.day): tuple(r)[3:] for r in report_of(spark, tmp_path).collect()}
    assert got == {
        ("approach_typed", 2): (1, 0, 2),
        ("approach_typed", 3): (1, 2, 0),
        ("approach_typed", 4): (0, 1, 0),
        ("approach_typed", 5): (1, 0, 0),
        ("hazard_dashboard", 2): (3, 0, 2),
        ("hazard_dashboard", 3): (3, 2, 0),
        ("hazard_dashboard", 4): (3, 1, 0),
        ("hazard_dashboard", 5): (4, 0, 0),
    }


def test_groups_are_read_once_for_all_targets(spark, tmp_path):
    report = report_of(spark, tmp_path)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 + len(TARGETS_OF_FEED)
