"""Daily runs: reruns change nothing, dashboards equal their full-history form."""

from __future__ import annotations

from pyspark.sql import functions as F

from layerflow.plans import daily, layers
from layerflow.plans.feeds import FEEDS


def test_rerun_leaves_every_partition_unchanged(spark, odd_dir):
    rows = daily.rerun_day_unchanged(spark, odd_dir).collect()
    assert rows and all(r.rows_first == r.rows_second for r in rows)
    base = {
        (r.year, r.month, r.day): r["count"]
        for r in layers.base_frame(spark, odd_dir, FEEDS["picture"]).groupBy("year", "month", "day").count().collect()
    }
    got = {(r.year, r.month, r.day): r.rows_first for r in rows if r.table_name == "picture_base"}
    assert got == base
    typed = {
        (r.year, r.month, r.day): r["count"]
        for r in layers.curated_frame(spark, odd_dir, "media_typed").groupBy("year", "month", "day").count().collect()
    }
    assert {k: v for k, v in ((
        (r.year, r.month, r.day), r.rows_first) for r in rows if r.table_name == "media_typed") if v} == typed


def test_last_daily_run_dashboard_equals_history(spark, odd_dir):
    report = {r.target: r for r in daily.daily_feed_run(spark, odd_dir).collect()}
    assert report["hazard_dashboard"].rows_written == layers.curated_frame(spark, odd_dir, "hazard_dashboard").count()
    last = report["approach_typed"].run_date
    typed = layers.curated_frame(spark, odd_dir, "approach_typed")
    on_last = typed.filter(F.make_date("year", "month", "day") == F.lit(last)).count()
    assert report["approach_typed"].rows_written == on_last


def test_drop_layer_keeps_files_and_other_layers(spark, odd_dir):
    import os

    from layerflow.sources.tables import drop_layer, run_layout

    layout = run_layout(spark, "drop_check")
    targets = list(layers.TARGETS.values())
    daily.create_layer_tables(spark, layout, targets)
    layers.write_all_partitions(
        spark, layers.base_frame(spark, odd_dir, FEEDS["picture"]), layout, layers.base_table_def(spark, FEEDS["picture"])
    )
    dropped = {r.table_name for r in drop_layer(spark, layout, "base").collect()}
    assert dropped == {"picture_base", "asteroid_base"}
    assert not spark.catalog.databaseExists(layout.database("base"))
    assert spark.catalog.tableExists(layout.table("curated", "media_typed"))
    assert os.listdir(layout.path("base", "picture_base"))
    assert spark.read.parquet(layout.path("base", "picture_base")).count() > 0
