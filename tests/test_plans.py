"""Physical plans: no Python in the jobs, no shuffle where none is needed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from layerflow.operators.quality import mandatory_split
from layerflow.plans import layers, records
from layerflow.plans.feeds import FEEDS


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curated_targets_run_without_python(spark, small_dir):
    for name in ("media_typed", "approach_typed", "hazard_approaches", "hazard_dashboard"):
        plan = physical(layers.curated_frame(spark, small_dir, name))
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan, name


def test_each_body_is_parsed_once(spark, small_dir):
    plan = physical(layers.base_frame(spark, small_dir, FEEDS["asteroid"]))
    # The second and third only run for a page whose array holds an odd element.
    assert plan.count("from_json") == 3
    triage = physical(records.response_triage(spark, small_dir))
    assert triage.count("from_json") == 2  # one per feed of the union


def test_mandatory_split_needs_no_shuffle(spark, small_dir):
    base = layers.base_frame(spark, small_dir, FEEDS["picture"])
    kept, rejected = mandatory_split(base, ["date"])
    assert "Exchange" not in physical(kept) and "Exchange" not in physical(rejected)


def test_day_filter_reaches_the_scan(spark, small_dir):
    recs = layers.records_frame(spark, small_dir, FEEDS["picture"]).filter(F.col("ingest_day") == F.lit(dt.date(2024, 3, 14)))
    assert "PushedFilters: [IsNotNull(ingest_day), EqualTo(ingest_day" in physical(recs)


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = physical(records.message_lateness(spark, small_dir))
    assert "value" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_object_filters_run_before_approaches_are_generated(spark, small_dir):
    plan = physical(layers.curated_frame(spark, small_dir, "hazard_dashboard"))
    lines = plan.split("\n")
    inner = next(i for i, line in enumerate(lines) if "explode(o" in line)
    filt = next(i for i, line in enumerate(lines) if "Filter" in line and "is_potentially_hazardous_asteroid" in line)
    assert filt > inner  # printed below the inner explode, so it runs first


def test_daily_base_read_prunes_partitions(spark, small_dir):
    import tempfile

    from layerflow.plans.daily import _stamp_is
    from layerflow.plans.layers import base_table_def
    from layerflow.sources.tables import Layout, create_table, write_all_partitions

    layout = Layout(tempfile.mkdtemp(prefix="run-", dir="/tmp"), prefix="t3")
    table = base_table_def(spark, FEEDS["picture"])
    create_table(spark, layout, table)
    write_all_partitions(spark, layers.base_frame(spark, small_dir, FEEDS["picture"]), layout, table)
    day = spark.table(layout.table("base", table.name)).filter(_stamp_is(dt.date(2024, 3, 14)))
    plan = physical(day)
    assert "PartitionFilters: [" in plan and "year" in plan.split("PartitionFilters: [")[1].split("]")[0]
