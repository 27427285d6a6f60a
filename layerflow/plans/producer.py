"""Reports over the producer's request log (``api_responses``).

Each request is logged once, but a few are logged twice as identical rows;
every report first keeps one row per ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.functions import utc_day, utc_hour, utc_month
from layerflow.operators.triage import request_outcome
from layerflow.sources.messages import read_table

OUTCOMES = ("ok", "timeout", "rate_limited", "too_large", "bad_request")


def distinct_requests(responses: DataFrame) -> DataFrame:
    """One row per request, the feed name trimmed and lower-cased, with its outcome.

    Copies of a request are identical rows, so any one of them stands for
    all; the de-duplication is a hash aggregate on the key with a map-side
    partial step.
    """
    return responses.dropDuplicates(["request_id"]).select(
        "request_id",
        F.lower(F.trim("feed")).alias("feed"),
        "requested_at",
        "status_code",
        "ratelimit_remaining",
        "elapsed_ms",
        request_outcome("status_code", "ratelimit_remaining").alias("outcome"),
    )


def request_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every producer request classified as ok, timeout, rate_limited, too_large or bad_request."""
    requests = distinct_requests(read_table(spark, source_dir, "api_responses"))
    return requests.select("request_id", "feed", "requested_at", "status_code", "outcome")


def rate_limit_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests per UTC day and feed by outcome, with the lowest remaining quota seen."""
    requests = distinct_requests(read_table(spark, source_dir, "api_responses"))
    return requests.groupBy(utc_day("requested_at").alias("day"), "feed").agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in OUTCOMES],
        F.min("ratelimit_remaining").alias("min_remaining"),
    )


def request_latency_percentiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 request duration per feed and UTC month.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    tasks, so a hot group costs no more memory than a small one. With
    ``accuracy`` 10,000 the rank error is at most 0.01% of the group.
    """
    requests = distinct_requests(read_table(spark, source_dir, "api_responses"))
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        requests.groupBy("feed", utc_month("requested_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
        .select(
            "feed",
            "month",
            "requests",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p95"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


# Plain SQL over the request log (a view named api_responses) stating what
# request_outcomes and rate_limit_daily return; used to test them.
REQUEST_OUTCOMES_SQL = """
SELECT DISTINCT
  request_id,
  lower(trim(feed)) AS feed,
  make_timestamp(epoch_us(requested_at)) AS requested_at,
  status_code,
  CASE
    WHEN status_code IS NULL THEN 'timeout'
    WHEN status_code BETWEEN 200 AND 299 THEN 'ok'
    WHEN status_code = 429 OR ratelimit_remaining <= 0 THEN 'rate_limited'
    WHEN status_code = 413 THEN 'too_large'
    ELSE 'bad_request'
  END AS outcome
FROM api_responses
"""

RATE_LIMIT_DAILY_SQL = """
WITH requests AS (
  SELECT DISTINCT
    request_id,
    lower(trim(feed)) AS feed,
    DATE '1970-01-01' + CAST(floor(epoch_us(requested_at) / 86400000000) AS INTEGER) AS day,
    ratelimit_remaining,
    CASE
      WHEN status_code IS NULL THEN 'timeout'
      WHEN status_code BETWEEN 200 AND 299 THEN 'ok'
      WHEN status_code = 429 OR ratelimit_remaining <= 0 THEN 'rate_limited'
      WHEN status_code = 413 THEN 'too_large'
      ELSE 'bad_request'
    END AS outcome
  FROM api_responses
)
SELECT
  day,
  feed,
  count(*) AS requests,
  count(*) FILTER (WHERE outcome = 'ok') AS ok,
  count(*) FILTER (WHERE outcome = 'timeout') AS timeout,
  count(*) FILTER (WHERE outcome = 'rate_limited') AS rate_limited,
  count(*) FILTER (WHERE outcome = 'too_large') AS too_large,
  count(*) FILTER (WHERE outcome = 'bad_request') AS bad_request,
  min(ratelimit_remaining) AS min_remaining
FROM requests
GROUP BY day, feed
"""


def producer_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unbroken stretches of failed requests per feed, with their start, length and recovery.

    A stretch is named by the ok request before it. That request is looked up
    within the hour first and else taken from the hours before, so no task
    has to order all requests of a busy feed.
    """
    hour, moment = ["feed", "hour"], F.struct("requested_at", "request_id")
    requests = distinct_requests(read_table(spark, source_dir, "api_responses")).select(
        "feed", utc_hour("requested_at").alias("hour"), moment.alias("at"), (F.col("outcome") == "ok").alias("ok")
    )
    ok_at = F.when(F.col("ok"), F.col("at"))
    hours = requests.groupBy(*hour).agg(F.min(ok_at).alias("first_ok"), F.max(ok_at).alias("last_ok"))
    by_hour = Window.partitionBy("feed").orderBy("hour")
    around = hours.select(
        *hour,
        F.max("last_ok").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("ok_before_hour"),
        F.min("first_ok").over(by_hour.rowsBetween(1, Window.unboundedFollowing)).alias("ok_after_hour"),
    )
    in_hour = Window.partitionBy(*hour).orderBy("at")
    placed = requests.select(
        *hour,
        "at",
        "ok",
        F.max(ok_at).over(in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("ok_before"),
        F.min(ok_at).over(in_hour.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("ok_after"),
    )
    stretches = (
        placed.filter(~F.col("ok"))
        .join(around, hour)
        .groupBy("feed", F.coalesce("ok_before", "ok_before_hour").alias("since"))
        .agg(
            F.min("at").alias("first"),
            F.min(F.coalesce("ok_after", "ok_after_hour")).alias("recovery"),
            F.count(F.lit(1)).alias("failures"),
        )
    )
    return stretches.select(
        "feed",
        F.col("first.request_id").alias("first_request_id"),
        F.col("first.requested_at").alias("started_at"),
        F.col("recovery.requested_at").alias("recovered_at"),
        "failures",
    )
