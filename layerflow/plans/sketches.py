"""Distinct asteroids over any days, from small stored summaries.

For each ingest day, one HyperLogLog sketch of the ids seen on it is kept in a
table. Sketches merge, so an id that is seen on several days counts once, and
any range of days is answered without reading a page again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.operators.flatten import STAMP_COLUMNS
from layerflow.plans.feeds import ASTEROID
from layerflow.plans.layers import base_frame
from layerflow.sources.tables import Layout, TableDef, create_table, replace_present_partitions, run_layout

#: 2**14 registers: a standard error of 0.8 %, in at most 16 KB a day.
SKETCH_SIZE = 14

IDS_BY_DAY = TableDef(
    "curated", "asteroid_ids_by_day", (("ids", "binary"), *((c, "int") for c in STAMP_COLUMNS)), STAMP_COLUMNS
)


def store_daily_ids(spark: SparkSession, layout: Layout, base: DataFrame) -> int:
    """Store the summary of each day in ``base``, replacing that of the same day; returns the number of days."""
    create_table(spark, layout, IDS_BY_DAY)
    days = base.groupBy(*STAMP_COLUMNS).agg(F.hll_sketch_agg("id", SKETCH_SIZE).alias("ids"))
    return replace_present_partitions(spark, days, layout, IDS_BY_DAY)


def _summaries(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.table(layout.table("curated", IDS_BY_DAY.name)).select(F.make_date(*STAMP_COLUMNS).alias("day"), "ids")


def distinct_ids(spark: SparkSession, layout: Layout, first: dt.date, last: dt.date) -> int:
    """About how many different ids were seen from ``first`` to ``last``."""
    chosen = _summaries(spark, layout).filter(F.col("day").between(F.lit(first), F.lit(last)))
    return chosen.agg(F.hll_sketch_estimate(F.hll_union_agg("ids"))).first()[0] or 0


def rolling_ids(spark: SparkSession, layout: Layout, days: int = 30) -> DataFrame:
    """(day, objects): for each stored day, about how many ids the ``days`` days up to it saw."""
    stored = _summaries(spark, layout)
    reach = F.sequence(F.col("day"), F.date_add("day", days - 1))
    counted = stored.select(F.explode(reach).alias("day"), "ids").join(stored.select("day"), "day", "left_semi")
    return counted.groupBy("day").agg(F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("objects"))


def rolling_distinct_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Different asteroids in the 30 days up to each day, from stored daily summaries."""
    layout = run_layout(spark, "rolling_distinct_objects")
    store_daily_ids(spark, layout, base_frame(spark, source_dir, ASTEROID))
    return rolling_ids(spark, layout)
