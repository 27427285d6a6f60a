"""Row conservation across the layers on the odd tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from layerflow.plans import layers
from layerflow.plans.feeds import FEEDS, TARGETS


def test_kept_plus_rejects_equal_base_rows_per_target(spark, odd_dir):
    log = layers.error_log_all_targets(spark, odd_dir)
    rejects = {r.target: r["count"] for r in log.groupBy("target").count().collect()}
    for name, spec in TARGETS.items():
        base = layers.base_frame(spark, odd_dir, FEEDS[spec.feed]).count()
        kept = layers.kept_frame(spark, odd_dir, spec).count()
        assert kept + rejects.get(name, 0) == base, name


def test_record_format_json_keeps_the_rows(spark, odd_dir):
    text = layers.error_log_all_targets(spark, odd_dir)
    as_json = layers.error_log_json(spark, odd_dir)
    key = ["target", "error_type"]
    assert sorted(map(tuple, text.groupBy(*key).count().collect())) == sorted(
        map(tuple, as_json.groupBy(*key).count().collect())
    )


def test_backfill_laws(spark, odd_dir):
    from pyspark.sql import functions as F

    from layerflow.operators.quality import expand_copies, quality_chain
    from layerflow.plans import daily

    report = daily.backfill_all_days(spark, odd_dir)
    sums = {
        r.target: (r.rows, r.missing, r.duplicate)
        for r in report.groupBy("target")
        .agg(F.sum("rows_written").alias("rows"), F.sum("missing_mandatory").alias("missing"), F.sum("duplicate").alias("duplicate"))
        .collect()
    }
    for name, spec in TARGETS.items():
        _, rejects = quality_chain(layers.base_frame(spark, odd_dir, FEEDS[spec.feed]), spec.mandatory)
        by_type = {r.error_type: r["count"] for r in expand_copies(rejects).groupBy("error_type").count().collect()}
        assert sums[name][1:] == (by_type.get("missing_mandatory", 0), by_type.get("duplicate", 0)), name
        if not spec.is_dashboard:
            assert sums[name][0] == layers.curated_frame(spark, odd_dir, name).count(), name
    last = {r.target: r.rows_written for r in report.filter(
        F.col("run_date") == report.filter(F.col("feed") == "asteroid").agg(F.max("run_date")).first()[0]
    ).collect()}
    assert last["hazard_dashboard"] == layers.curated_frame(spark, odd_dir, "hazard_dashboard").count()


def test_targets_follow_changed_rules(spark, march_dir, tmp_path):
    """Mandatory columns come from the rules table, not from the presets."""
    for name in ("picture_messages", "asteroid_pages"):
        spark.read.parquet(f"{march_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    rules = spark.read.parquet(f"{march_dir}/target_rules.parquet").filter("target = 'approach_typed'")
    rules.withColumn("mandatory_columns", F.array(F.lit("orbit_url"))).write.parquet(f"{tmp_path}/target_rules.parquet")
    (report,) = layers.curate_target(spark, str(tmp_path)).collect()
    base = layers.base_frame(spark, march_dir, FEEDS["asteroid"])
    usable = base.filter("orbit_url is not null")
    kept = usable.distinct().count()
    assert (report.rows_written, report.missing_mandatory) == (kept, base.count() - usable.count())
    assert report.duplicate == usable.count() - kept
