"""Audits and summaries over the base and curated layers.

Declared keys are not enforced by the tables, so these reports make key
violations, cast losses, re-sent records and conflicting versions visible
without changing the audited data. Every grouping first collapses identical
rows per day (a map-side partial aggregate), so a replay storm or a hot
object costs one row per version and day, not one per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.functions import lenient_date, round_magnitude, strict_date, to_flag, to_int32, word_count
from layerflow.operators.quality import COPIES, any_null, copy_groups, key_audit
from layerflow.plans.feeds import (
    ASTEROID,
    PICTURE,
    PICTURE_FIELDS,
    TARGETS,
    recent_by_day,
    recent_order,
    recent_stats,
)
from layerflow.plans.layers import base_frame, curated_frame, kept_frame
from layerflow.sources.messages import read_records


# ---------------------------------------------------------------- key audits


def _key_audit(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    spec = TARGETS[target]
    return key_audit(curated_frame(spark, source_dir, spec), spec.declared_key)


def key_audit_media_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dates of media_typed that repeat or are NULL, with their row counts."""
    return _key_audit(spark, source_dir, "media_typed")


def key_audit_approach_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """(id, date) keys of approach_typed that repeat or have a NULL part."""
    return _key_audit(spark, source_dir, "approach_typed")


def key_audit_hazard_approaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """(neo_reference_id, date) keys of hazard_approaches that repeat or have a NULL part."""
    return _key_audit(spark, source_dir, "hazard_approaches")


def key_audit_hazard_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reference ids of hazard_dashboard that repeat or are NULL."""
    return _key_audit(spark, source_dir, "hazard_dashboard")


# ---------------------------------------------------------------- cast losses

# Typed columns of each target: (target, column, base text column, typing rule).
CAST_CHECKS = (
    ("media_typed", "date", "date", lenient_date),
    ("approach_typed", "id", "id", to_int32),
    ("approach_typed", "date", "date", strict_date),
    ("approach_typed", "neo_reference_id", "neo_reference_id", to_int32),
    ("approach_typed", "absolute_magnitude_h", "absolute_magnitude_h", round_magnitude),
    ("approach_typed", "is_potentially_hazardous_asteroid", "is_potentially_hazardous_asteroid", to_flag),
    ("approach_typed", "is_sentry_object", "is_sentry_object", to_flag),
    ("hazard_approaches", "neo_reference_id", "neo_reference_id", to_int32),
    ("hazard_approaches", "date", "date", strict_date),
    ("hazard_approaches", "hazardous", "is_potentially_hazardous_asteroid", to_flag),
    ("hazard_approaches", "is_sentry_object", "is_sentry_object", to_flag),
    ("hazard_dashboard", "neo_reference_id", "neo_reference_id", to_int32),
    ("hazard_dashboard", "hazardous", "is_potentially_hazardous_asteroid", to_flag),
)


def cast_loss_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept rows whose text passed the checks but became NULL once typed.

    One pass per feed: every target's kept rows are the copy groups without
    a NULL mandatory value (one kept row per group), so all counts of a feed
    come from a single aggregate over its copy groups.
    """
    frames = []
    for feed in (PICTURE, ASTEROID):
        checks = [c for c in CAST_CHECKS if TARGETS[c[0]].feed == feed.name]
        groups = copy_groups(base_frame(spark, source_dir, feed))
        sums = [
            F.count(
                F.when(~any_null(TARGETS[t].mandatory) & F.col(src).isNotNull() & rule(src).isNull(), 1)
            ).alias(f"c{i}")
            for i, (t, _, src, rule) in enumerate(checks)
        ]
        counts = groups.agg(*sums)
        pairs = ", ".join(f"'{t}', '{c}', c{i}" for i, (t, c, _, _) in enumerate(checks))
        frames.append(counts.selectExpr(f"stack({len(checks)}, {pairs}) as (target, column_name, rows_lost)"))
    return frames[0].unionByName(frames[1]).select("target", "column_name", F.col("rows_lost").cast("long"))


# ---------------------------------------------------------------- repeats and versions


def resent_pictures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Picture payloads that arrive on more than one ingest day."""
    base = base_frame(spark, source_dir, PICTURE)
    per_day = base.groupBy(*PICTURE_FIELDS, "year", "month", "day").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_day.groupBy(*PICTURE_FIELDS)
        .agg(F.count(F.lit(1)).alias("ingest_days"), F.sum("rows").alias("base_rows"))
        .filter(F.col("ingest_days") > 1)
        .select(*PICTURE_FIELDS, "ingest_days", F.col("base_rows").cast("long"))
    )


def duplicate_group_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many groups of identical base rows have each size, per feed."""
    frames = []
    for feed in (PICTURE, ASTEROID):
        groups = copy_groups(base_frame(spark, source_dir, feed))
        frames.append(
            groups.groupBy(F.lit(feed.name).alias("feed"), F.col(COPIES).alias("copies")).agg(
                F.count(F.lit(1)).alias("groups")
            )
        )
    return frames[0].unionByName(frames[1])


def _versions(base: DataFrame, key: str, version_cols: tuple[str, ...]) -> DataFrame:
    """Keys with more than one distinct version, with row and day counts."""
    per_day = (
        base.filter(F.col(key).isNotNull())
        .groupBy(key, *version_cols, "year", "month", "day")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        per_day.groupBy(key)
        .agg(
            F.count_distinct(F.struct(*version_cols)).alias("versions"),
            F.sum("rows").cast("long").alias("base_rows"),
            F.count_distinct(F.struct("year", "month", "day")).alias("ingest_days"),
        )
        .filter(F.col("versions") > 1)
    )


def conflicting_object_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Asteroid ids whose object attributes differ between base rows."""
    cols = (
        "neo_reference_id",
        "name",
        "orbit_url",
        "absolute_magnitude_h",
        "is_potentially_hazardous_asteroid",
        "is_sentry_object",
    )
    return _versions(base_frame(spark, source_dir, ASTEROID), "id", cols)


def conflicting_picture_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Picture date texts that arrive with differing content."""
    cols = ("explanation", "hdurl", "media_type", "service_version", "title", "url")
    return _versions(base_frame(spark, source_dir, PICTURE), "date", cols)


# ---------------------------------------------------------------- summaries of curated tables


def hazard_objects_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (reference id, uuid) pairs of the hazard dashboard with their row counts."""
    dash = curated_frame(spark, source_dir, "hazard_dashboard")
    return dash.groupBy("neo_reference_id", "uuid").agg(F.count(F.lit(1)).alias("approach_rows"))


def approach_counts_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approaches per calendar year, hazardous ones and distinct objects."""
    typed = curated_frame(spark, source_dir, "approach_typed")
    return typed.groupBy(F.year("date").cast("int").alias("approach_year")).agg(
        F.count(F.lit(1)).alias("approaches"),
        F.count(F.when(F.col("is_potentially_hazardous_asteroid"), 1)).alias("hazardous"),
        F.count_distinct("id").alias("objects"),
    )


def media_type_counts_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed picture records per month of their date and media type."""
    typed = curated_frame(spark, source_dir, "media_typed")
    return typed.groupBy(F.date_format("date", "yyyy-MM").alias("month"), "media_type").agg(
        F.count(F.lit(1)).alias("records")
    )


def approx_distinct_objects_by_month(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approach rows and an HyperLogLog++ estimate of distinct ids per ingest month.

    The sketch has a fixed size per group whatever the data volume; at a
    relative standard deviation of 1%, 5% is five deviations away.
    """
    base = base_frame(spark, source_dir, ASTEROID)
    month = F.format_string("%04d-%02d", F.col("year"), F.col("month"))
    return base.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("approach_rows"), F.approx_count_distinct("id", rsd).alias("objects")
    )


def approx_explanation_word_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile explanation length in words, per media type."""
    typed = curated_frame(spark, source_dir, "media_typed").filter(F.col("explanation").isNotNull())
    q = F.percentile_approx(word_count("explanation"), [0.5, 0.9], accuracy)
    return (
        typed.groupBy("media_type")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
        .select("media_type", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


# Binary digits of a day number counted from 0001-01-01; enough for the year 9999.
DAY_BITS = 22


def media_recent_stats_history(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The recent-records dashboard as it stood after each daily run.

    Identity includes the ingest stamp, so the kept rows up to day ``d`` are
    exactly the kept rows stamped on or before ``d``. Steps:

    1. per ingest day, the ``n`` best kept rows: a window limit that Spark
       applies inside each task before the shuffle, so a hot day costs ``n``
       rows per task;
    2. a global rank of those candidates and their word counts; at most
       ``n`` per day, so this is bounded by the calendar, not by the data;
    3. the ``n`` best ranks of every block of 1, 2, 4, 8, ... days. The days
       up to ``d`` are a union of few such blocks, one per binary digit 1 of
       ``d``'s day number, so each day joins its blocks and keeps the ``n``
       best of their rows. No list or task grows with the history.
    """
    kept = _kept(spark, source_dir, "media_recent_stats")
    first = F.lit("0001-01-01").cast("date")
    levels = F.sequence(F.lit(0), F.lit(DAY_BITS - 1))
    best = recent_by_day(kept, n).withColumn("number", F.datediff(F.make_date("year", "month", "day"), first))
    ranked = best.select(
        "number",
        F.row_number().over(Window.orderBy(*recent_order())).alias("g"),
        "explanation",
        "title",
    )
    blocks = ranked.withColumn("level", F.explode(levels)).withColumn("block", F.expr("shiftright(number, level)"))
    in_block = Window.partitionBy("level", "block").orderBy("g")
    leaders = blocks.withColumn("r", F.row_number().over(in_block)).filter(F.col("r") <= n).drop("r", "number")
    days = (
        _ingest_days(spark, source_dir)
        .withColumn("level", F.explode(levels))
        .withColumn("number", F.datediff("run_date", first) + 1)
        .withColumn("block", F.expr("shiftright(number, level)"))
        .filter(F.col("block") % 2 == 1)
        .withColumn("block", F.col("block") - 1)
    )
    on_day = Window.partitionBy("run_date").orderBy("g")
    top = days.join(leaders, ["level", "block"]).withColumn("r", F.row_number().over(on_day)).filter(F.col("r") <= n)
    return recent_stats(top, ["run_date"])


def _kept(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    return kept_frame(spark, source_dir, TARGETS[target])


def _ingest_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calendar day from the least to the greatest picture ingest day."""
    recs = read_records(spark, source_dir, PICTURE.records_table)
    span = recs.agg(F.min("ingest_day").alias("lo"), F.max("ingest_day").alias("hi"))
    return span.select(F.explode(F.sequence("lo", "hi")).alias("run_date"))
