"""Bring rejected rows back from the error log after a check was relaxed.

A target's log keeps each rejected base row as a JSON object. When fewer
columns are mandatory than before, some of those rows now pass. A replay types
them into the target, each in the partition of its own ingest day, logs their
surplus copies as ``duplicate`` and takes the others out of the log. Table and
log end up as if the relaxed rule had held from the start, without reading
landing or base again.

Table and log change in two steps, so a replay first writes down the new
content of every partition that it changes, as a *plan*. A replay that was
stopped is called again with its name: a complete plan is carried out again,
which leaves the same result however far the first call came. Do that before
other jobs write to the same days.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from layerflow.functions import parse_object
from layerflow.operators.flatten import STAMP_COLUMNS
from layerflow.operators.quality import COPIES, DUPLICATE, MISSING_MANDATORY, any_null, expand_copies
from layerflow.plans.feeds import ASTEROID, FEEDS, TargetSpec, targets_from_rules
from layerflow.plans.layers import (
    DEFAULT_OWNER,
    base_frame,
    create_error_log,
    curate_all_history,
    last_ingest_day,
    target_table_def,
)
from layerflow.sources.files import is_complete
from layerflow.sources.messages import read_table
from layerflow.sources.tables import Layout, error_log_def, replace_listed_days, run_layout, stamps

LOG_COLUMNS = ("error_type", "original_record", *STAMP_COLUMNS)


def replay_rejects(
    spark: SparkSession, layout: Layout, target: TargetSpec, name: str, owner: str = DEFAULT_OWNER
) -> DataFrame:
    """Replay a partitioned target's missing-value rejects under its present rule; returns the rows added.

    ``target`` carries the relaxed mandatory columns. Logged rows that still
    miss one stay in the log, and so do records that aren't JSON objects.
    Calling again with the same ``name`` finishes that replay if it was stopped
    and otherwise changes nothing; give a later replay a new name.
    """
    if target.is_dashboard:
        raise ValueError(f"{target.name} is a dashboard: run it again instead")
    feed = FEEDS[target.feed]
    place = {"target": target.name, "data_asset": f"{feed.name}_{owner}", "table_name": f"{feed.name}_base"}
    plan = f"{layout.root.rstrip('/')}/_replays/{name}"
    if not is_complete(spark, f"{plan}/table"):
        _write_plan(spark, layout, target, place, plan)
    table = target_table_def(spark, target)
    new_rows = spark.read.parquet(f"{plan}/table")
    if not is_complete(spark, f"{plan}/done"):
        replace_listed_days(spark, new_rows.drop("added"), layout, table, set())
        new_log = spark.read.parquet(f"{plan}/log").withColumns({k: F.lit(v) for k, v in place.items()})
        replace_listed_days(spark, new_log, layout, error_log_def(), stamps(spark.read.parquet(f"{plan}/log_days")), place)
        spark.range(0).write.mode("overwrite").parquet(f"{plan}/done")
    return new_rows.filter("added").select(*table.column_names)


def _write_plan(spark: SparkSession, layout: Layout, target: TargetSpec, place: dict[str, str], plan: str) -> None:
    """Write the changed days of the log and, last, those of the table; the latter completes the plan."""
    log = spark.table(layout.table("error", "error_log"))
    for column, value in place.items():
        log = log.filter(F.col(column) == F.lit(value))
    log = log.select(*LOG_COLUMNS)
    columns = FEEDS[target.feed].base_columns
    fields = [StructField(c, IntegerType() if c in STAMP_COLUMNS else StringType()) for c in columns]
    row = parse_object("original_record", StructType(fields))
    passes = (F.col("error_type") == MISSING_MANDATORY) & F.col("row").isNotNull() & ~any_null([f"row.{c}" for c in target.mandatory])
    judged = log.withColumn("row", row).withColumn("passes", passes)

    # Identical rows have the same record text; a log day is part of where their surplus copies go.
    groups = judged.filter("passes").groupBy("original_record").agg(
        F.count("*").alias(COPIES), F.max(F.struct(*STAMP_COLUMNS)).alias("logged")
    )
    groups.write.mode("overwrite").parquet(f"{plan}/groups")
    groups = spark.read.parquet(f"{plan}/groups")
    days = judged.filter("passes").select(*STAMP_COLUMNS).distinct()
    days.write.mode("overwrite").parquet(f"{plan}/log_days")
    days = F.broadcast(spark.read.parquet(f"{plan}/log_days"))

    surplus = groups.select(F.lit(DUPLICATE).alias("error_type"), "original_record", "logged.*", (F.col(COPIES) - 1).alias(COPIES))
    stay = judged.filter(~F.col("passes")).join(days, list(STAMP_COLUMNS), "left_semi").select(*LOG_COLUMNS)
    stay.unionByName(expand_copies(surplus).drop(COPIES)).write.mode("overwrite").parquet(f"{plan}/log")

    restored = target.transform(groups.select(row.alias("row")).select("row.*")).withColumn("added", F.lit(True))
    present = spark.table(layout.table("curated", target.name))
    touched = F.broadcast(restored.select(*STAMP_COLUMNS).distinct())
    kept = present.join(touched, list(STAMP_COLUMNS), "left_semi").withColumn("added", F.lit(False))
    kept.unionByName(restored).write.mode("overwrite").parquet(f"{plan}/table")


def replay_relaxed_approaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approaches that come back into ``approach_typed`` once only ``id`` is mandatory.

    Table and error log first hold every ingest day under the rule in
    ``target_rules``.
    """
    target = targets_from_rules(read_table(spark, source_dir, "target_rules"))["approach_typed"]
    layout = run_layout(spark, "replay_rejects")
    create_error_log(spark, layout)
    run_date = last_ingest_day(spark, source_dir, [ASTEROID])
    curate_all_history(spark, layout, base_frame(spark, source_dir, ASTEROID), ASTEROID, [target], run_date, record_format="json")
    return replay_rejects(spark, layout, replace(target, mandatory=("id",)), "only-id-mandatory")
