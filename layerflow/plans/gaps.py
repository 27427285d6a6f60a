"""Records that landing missed, as ranges of offsets.

An offset was missing from the day on which a later record of its topic
partition landed until it landed itself, if it ever did. Offsets are worked
through in spans of ``SPAN``, each on its own: what a span needs to know of the
later ones (their earliest day and their next offset) comes from one row per
span, and only ranges that touch the edge of a span are joined across spans.
So a partition with billions of records is never ordered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.plans.feeds import FEEDS
from layerflow.sources.messages import read_records

SPAN = 1_000_000

PARTITION = ["topic", "topic_partition"]
DAYS = ["missing_since", "landed_on"]


def missing_ranges(records: DataFrame, span: int = SPAN) -> DataFrame:
    """(topic, topic_partition, first_offset, last_offset, offsets, missing_since, landed_on).

    One row per longest run of consecutive offsets that were missing for the
    same days; ``landed_on`` is NULL if they never came. Repeated records and
    their order don't matter.
    """
    landed = records.groupBy(*PARTITION, "msg_offset").agg(F.min("ingest_day").alias("landed_on"))
    landed = landed.withColumn("span", F.floor(F.col("msg_offset") / span))
    spans = landed.groupBy(*PARTITION, "span").agg(F.min("landed_on").alias("day"), F.min("msg_offset").alias("first"))
    by_span = Window.partitionBy(*PARTITION).orderBy("span")
    after = spans.select(
        *PARTITION,
        "span",
        F.min("day").over(by_span.rowsBetween(1, Window.unboundedFollowing)).alias("later_day"),
        F.lead("first").over(by_span).alias("later_offset"),
    )
    here = Window.partitionBy(*PARTITION, "span").orderBy("msg_offset")
    seen = landed.join(after, [*PARTITION, "span"]).select(
        *PARTITION,
        "span",
        "msg_offset",
        "landed_on",
        F.coalesce(F.lead("msg_offset").over(here), "later_offset").alias("next_offset"),
        F.least(F.min("landed_on").over(here.rowsBetween(1, Window.unboundedFollowing)), "later_day").alias("missing_since"),
    )
    never = seen.filter("next_offset > msg_offset + 1").select(
        *PARTITION,
        (F.col("msg_offset") + 1).alias("first_offset"),
        (F.col("next_offset") - 1).alias("last_offset"),
        "missing_since",
        F.lit(None).cast("date").alias("landed_on"),
    )
    late = seen.filter("landed_on > missing_since").withColumns({"first_offset": F.col("msg_offset"), "last_offset": F.col("msg_offset")})
    runs = _joined(late, ["span"])
    at_edge = (F.col("first_offset") % span == 0) | (F.col("last_offset") % span == span - 1)
    ranges = [never, runs.filter(~at_edge).drop("span"), _joined(runs.filter(at_edge), [])]
    size = (F.col("last_offset") - F.col("first_offset") + 1).alias("offsets")
    return reduce(DataFrame.unionByName, ranges).select(*PARTITION, "first_offset", "last_offset", size, *DAYS)


def _joined(ranges: DataFrame, within: list[str]) -> DataFrame:
    """Ranges that follow each other with the same days made one, within a topic partition."""
    order = Window.partitionBy(*PARTITION, *within).orderBy("first_offset")
    before = F.struct("last_offset", *DAYS)
    expected = F.struct((F.col("first_offset") - 1).alias("last_offset"), *DAYS)
    starts = F.coalesce(F.lag(before).over(order) != expected, F.lit(True)).cast("int")
    numbered = ranges.withColumn("starts", starts).withColumn("run", F.sum("starts").over(order))
    return numbered.groupBy(*PARTITION, *within, "run", *DAYS).agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset")
    ).drop("run")


def offset_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offset ranges of both feeds that later records overtook."""
    records = [read_records(spark, source_dir, feed.records_table) for feed in FEEDS.values()]
    return missing_ranges(records[0].unionByName(records[1]))
