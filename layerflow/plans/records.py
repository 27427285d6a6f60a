"""Reports over topic records as landed: volume, lateness, redelivery, drift, triage.

These read the record tables of both feeds, repeats included. Each is one
or two hash aggregates with map-side partial steps, so a redelivery storm
of one record or a hot day is collapsed before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions import decode_body, object_members, parse_object, to_bigint, utc_day
from layerflow.functions._util import let
from layerflow.operators import triage
from layerflow.plans.feeds import ASTEROID, ASTEROID_TEXTS, PICTURE, base_row_count
from layerflow.sources.messages import read_records

TOPIC_TABLES = (PICTURE, ASTEROID)


def all_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of both feeds in one frame, with the feed name."""
    frames = [read_records(spark, source_dir, f.records_table).withColumn("feed", F.lit(f.name)) for f in TOPIC_TABLES]
    return frames[0].unionByName(frames[1])


def response_triage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed record labelled ok, malformed, rate_limited, too_large or bad_request.

    Non-ok rows form the quarantine set: filter ``status != 'ok'``.
    """
    return all_records(spark, source_dir).select(
        "topic", "topic_partition", "msg_offset", "ingest_day", triage.body_status("value").alias("status")
    )


def quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records whose body is not a usable payload, with their status and body text."""
    recs = all_records(spark, source_dir)
    labelled = recs.select("*", triage.body_status("value").alias("status"))
    return labelled.filter(F.col("status") != triage.OK).select(
        "topic", "topic_partition", "msg_offset", "ingest_day", "status", decode_body("value").alias("value")
    )


def dedup_landing_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per record (topic, partition, offset) with its landing days and copy count.

    Copies of a record carry the same body, so the body is carried through
    the aggregate with ``any_value`` and decoded after it.
    """
    recs = all_records(spark, source_dir)
    return recs.groupBy("topic", "topic_partition", "msg_offset").agg(
        F.any_value("published_at").alias("published_at"),
        F.min("ingest_day").alias("first_ingest_day"),
        F.max("ingest_day").alias("last_ingest_day"),
        F.count(F.lit(1)).alias("copies"),
        F.any_value("value").alias("body"),
    ).select(
        "topic",
        "topic_partition",
        "msg_offset",
        "published_at",
        "first_ingest_day",
        "last_ingest_day",
        "copies",
        decode_body("body").alias("value"),
    )


def message_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records per topic, ingest day and whole days between publishing (UTC) and landing."""
    recs = all_records(spark, source_dir)
    lag = F.datediff("ingest_day", utc_day("published_at")).cast("int")
    return recs.groupBy("topic", "ingest_day", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("records"))


def ingest_volume_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing volume per topic and day: rows, distinct records, empty bodies, bytes.

    Two aggregates: per record and day first (collapsing redeliveries), then
    per day; the distinct count is the number of record groups.
    """
    recs = all_records(spark, source_dir).select(
        "topic", "ingest_day", "topic_partition", "msg_offset", F.octet_length("value").alias("bytes")
    )
    per_record = recs.groupBy("topic", "ingest_day", "topic_partition", "msg_offset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("bytes").isNull(), 1)).alias("nulls"),
        F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"),
        F.max("bytes").alias("max_bytes"),
    )
    return per_record.groupBy("topic", "ingest_day").agg(
        F.sum("rows").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.sum("nulls").alias("null_bodies"),
        F.sum("bytes").cast("long").alias("body_bytes"),
        F.max("max_bytes").cast("long").alias("max_body_bytes"),
    )


def payload_field_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records per topic and sorted set of top-level member names, with first and last day.

    Bodies that are not one JSON object fall under a NULL set of names.
    """
    recs = all_records(spark, source_dir)
    names = F.array_sort(F.array_distinct(F.map_keys(object_members(decode_body("value")))))
    return recs.groupBy("topic", names.alias("field_names")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("ingest_day").alias("first_ingest_day"),
        F.max("ingest_day").alias("last_ingest_day"),
    )


def page_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Asteroid pages whose declared element count is missing or disagrees with the list.

    Only bodies that are one JSON object are checked; ``declared`` is
    ``element_count`` as a 64-bit integer and ``objects`` the length of
    ``near_earth_objects`` when it is an array.
    """
    recs = read_records(spark, source_dir, ASTEROID.records_table)
    members = recs.select(
        "topic_partition",
        "msg_offset",
        "ingest_day",
        object_members(decode_body("value")).alias("m"),
        let(
            parse_object(decode_body("value"), ASTEROID_TEXTS)["near_earth_objects"],
            lambda elements: F.when(elements.isNotNull(), F.size(elements)),
        ).alias("objects"),
    ).filter(F.col("m").isNotNull())
    checked = members.select(
        "topic_partition",
        "msg_offset",
        "ingest_day",
        to_bigint(F.col("m")["element_count"]).alias("declared"),
        "objects",
    )
    return checked.filter(
        F.col("declared").isNull() | F.col("objects").isNull() | (F.col("declared") != F.col("objects"))
    )


def _day_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per topic and ingest day: records, triage counts and base rows yielded."""
    frames = []
    for feed in TOPIC_TABLES:
        recs = read_records(spark, source_dir, feed.records_table)
        frames.append(
            recs.select(
                "topic",
                "ingest_day",
                triage.body_status("value").alias("status"),
                base_row_count(feed.name).alias("base_rows"),
            )
        )
    rows = frames[0].unionByName(frames[1])
    return rows.groupBy("topic", "ingest_day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("status") == triage.OK, 1)).alias("ok"),
        F.count(F.when(F.col("status") == triage.MALFORMED, 1)).alias("malformed"),
        F.count(F.when(F.col("status").isin(*triage.FAILED_STATUSES), 1)).alias("failed"),
        F.sum("base_rows").cast("long").alias("base_rows"),
    )


def feed_health_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """One health row per topic and ingest day: volume, triage and base-layer yield."""
    return _day_counts(spark, source_dir)


def partition_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every day of the span and both topics: do landing and base hold rows?

    The calendar is built from the least and greatest ingest day with
    ``sequence``, so days without rows still appear; it holds one row per
    day and topic, bounded by the calendar, not by the data.
    """
    counts = _day_counts(spark, source_dir).select(
        "topic", F.col("ingest_day").alias("day"), F.col("records").alias("landing_rows"), "base_rows"
    )
    span = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    topics = F.array(*[F.lit(f.topic) for f in TOPIC_TABLES])
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    calendar = days.select("day", F.explode(topics).alias("topic"))
    gate = calendar.join(counts, ["topic", "day"], "left")
    landing = F.coalesce("landing_rows", F.lit(0)).cast("long")
    base = F.coalesce("base_rows", F.lit(0)).cast("long")
    return gate.select(
        "topic",
        "day",
        landing.alias("landing_rows"),
        base.alias("base_rows"),
        ((landing > 0) & (base > 0)).alias("ok"),
    )


# Plain SQL over the record tables (views picture_messages and
# asteroid_pages) stating what message_lateness and ingest_volume_by_day
# return; used to test them.
MESSAGE_LATENESS_SQL = """
WITH recs AS (
  SELECT topic, ingest_day, published_at FROM picture_messages
  UNION ALL
  SELECT topic, ingest_day, published_at FROM asteroid_pages
)
SELECT
  topic,
  ingest_day,
  CAST(ingest_day - (DATE '1970-01-01' + CAST(floor(epoch_us(published_at) / 86400000000) AS INTEGER)) AS INTEGER)
    AS lag_days,
  count(*) AS records
FROM recs
GROUP BY ALL
"""

INGEST_VOLUME_BY_DAY_SQL = """
WITH recs AS (
  SELECT topic, ingest_day, topic_partition, msg_offset, octet_length(value) AS bytes FROM picture_messages
  UNION ALL
  SELECT topic, ingest_day, topic_partition, msg_offset, octet_length(value) AS bytes FROM asteroid_pages
)
SELECT
  topic,
  ingest_day,
  count(*) AS records,
  count(DISTINCT (topic_partition, msg_offset)) AS distinct_records,
  count(*) FILTER (WHERE bytes IS NULL) AS null_bodies,
  CAST(coalesce(sum(bytes), 0) AS BIGINT) AS body_bytes,
  CAST(max(bytes) AS BIGINT) AS max_body_bytes
FROM recs
GROUP BY topic, ingest_day
"""
