"""Current and historical views of the two feeds: pictures by date, asteroids by version.

These reports read the topic records, whose ``published_at`` says which of
two statements about the same thing is the newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from layerflow.functions import lenient_date, object_members, strict_date, to_flag, utc_day
from layerflow.functions.casts import to_double
from layerflow.plans.feeds import ASTEROID, ASTEROID_OBJECT_FIELDS, PICTURE, flatten_picture, media_columns, page_payload
from layerflow.plans.layers import base_frame, last_ingest_day, records_frame

# Order of records that were published at the same instant.
RECORD_ORDER = ("topic", "topic_partition", "msg_offset", "ingest_day")

# Objects with what an approach says about distance and speed. The two nested
# objects are read as text, so an odd one costs its own value only.
APPROACH = StructType(
    [
        StructField(name, StringType())
        for name in ("close_approach_date", "orbiting_body", "miss_distance", "relative_velocity")
    ]
)
WATCHED_OBJECT = StructType(
    [
        StructField("id", StringType()),
        StructField("is_potentially_hazardous_asteroid", StringType()),
        StructField("close_approach_data", ArrayType(APPROACH)),
    ]
)


def picture_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current picture per date: the record published last, taken whole.

    Dates are compared as typed, so ``2024-3-5`` and ``2024-03-05`` are one.
    """
    records = records_frame(spark, source_dir, PICTURE)
    typed = flatten_picture(records, keep=("published_at", *RECORD_ORDER)).select(
        *media_columns(), "published_at", *RECORD_ORDER
    )
    values = [c for c in typed.columns if c not in ("date", *RECORD_ORDER)]
    newest = F.max_by(F.struct(*values), F.struct("published_at", *RECORD_ORDER))
    return typed.filter(F.col("date").isNotNull()).groupBy("date").agg(newest.alias("p")).select("date", "p.*")


def picture_refetch_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unbroken ranges of dates, between the first and the last picture, that no picture has.

    The window without a partition key runs over distinct dates, which the
    calendar bounds.
    """
    covered = base_frame(spark, source_dir, PICTURE).select(lenient_date("date").alias("date")).distinct()
    previous = F.lag("date").over(Window.orderBy("date"))
    gaps = covered.filter(F.col("date").isNotNull()).withColumn("previous", previous)
    missing = F.datediff("date", "previous") - 1
    return gaps.filter(missing > 0).select(
        F.date_add("previous", 1).alias("first_day"),
        F.date_sub("date", 1).alias("last_day"),
        missing.cast("long").alias("days"),
    )


def _changes(entries: DataFrame, keys: tuple[str | Column, ...]) -> DataFrame:
    """Entries whose state differs from the one before them under the same keys."""
    before = F.lag(F.struct("state")).over(Window.partitionBy(*keys).orderBy("published_at"))
    changed = before.isNull() | ~before["state"].eqNullSafe(F.col("state"))
    return entries.withColumn("changed", changed).filter("changed").drop("changed")


def asteroid_catalog_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every asteroid's attributes, with the period in which it was valid.

    Repeats within a day go first, so an object that is reported all the time
    brings only its changes and one row per day to its own window.
    """
    records = records_frame(spark, source_dir, ASTEROID)
    objects = records.select(
        page_payload()["near_earth_objects"].alias("objects"), "published_at", *RECORD_ORDER
    ).select(F.posexplode("objects").alias("position", "o"), "published_at", *RECORD_ORDER)
    state = F.struct(*[F.col(f"o.{f}").alias(f) for f in ASTEROID_OBJECT_FIELDS if f != "id"])
    entries = (
        objects.filter(F.col("o.id").isNotNull())
        .groupBy(F.col("o.id").alias("id"), "published_at")
        .agg(F.max_by(state, F.struct(*RECORD_ORDER, "position")).alias("state"))
    )
    versions = _changes(_changes(entries, ("id", utc_day("published_at"))), ("id",))
    until = F.lead("published_at").over(Window.partitionBy("id").orderBy("published_at"))
    return versions.select("id", F.col("published_at").alias("valid_from"), until.alias("valid_to"), "state.*")


def next_hazard_approaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each hazardous asteroid's next approach to Earth, seen from the last ingest day.

    Of several approaches on that date the nearest counts, then the slowest;
    unknown distances and speeds come last.
    """
    today = F.lit(last_ingest_day(spark, source_dir, [ASTEROID])).cast("date")
    pages = records_frame(spark, source_dir, ASTEROID).select(page_payload(element=WATCHED_OBJECT).alias("page"))
    objects = pages.select(F.explode("page.near_earth_objects").alias("o")).filter(
        F.col("o.id").isNotNull() & to_flag("o.is_potentially_hazardous_asteroid")
    )
    approaches = (
        objects.select("o.id", F.explode("o.close_approach_data").alias("a"))
        .filter(F.col("a.orbiting_body") == "Earth")
        .select(
            "id",
            strict_date("a.close_approach_date").alias("next_date"),
            to_double(object_members("a.miss_distance")["kilometers"]).alias("miss_km"),
            to_double(object_members("a.relative_velocity")["kilometers_per_second"]).alias("speed_kms"),
        )
        .filter(F.col("next_date") >= today)
    )
    order = F.struct(
        "next_date",
        F.col("miss_km").isNull().alias("no_distance"),
        "miss_km",
        F.col("speed_kms").isNull().alias("no_speed"),
        "speed_kms",
    )
    return (
        approaches.groupBy("id")
        .agg(F.min(order).alias("n"))
        .select(
            "id", "n.next_date", F.datediff("n.next_date", today).alias("days_until"), "n.miss_km", "n.speed_kms"
        )
    )
