"""Streaming jobs over topic record streams.

Every job writes through a checkpointed sink, so a restart after a stop or
a lost executor resumes where the last committed micro-batch ended:

* file sinks (JSON Lines, Parquet) keep a commit log, and readers of the
  sink's root see only committed files;
* ``foreachBatch`` sinks write each micro-batch to a folder named by its
  batch id, replacing it when a batch is replayed, so a replay never adds
  rows twice.

Jobs run with ``availableNow``: they take everything available in bounded
micro-batches and stop; a run that does not finish in its time limit fails.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from layerflow.functions import decode_body, md5_uuid, strict_date, to_flag, to_int32, utc_hour
from layerflow.operators import triage
from layerflow.operators.flatten import STAMP_COLUMNS
from layerflow.operators.quality import (
    COPIES,
    DUPLICATE,
    MISSING_MANDATORY,
    any_null,
    copy_groups,
    error_records,
)
from layerflow.plans.feeds import ASTEROID, FEEDS, TARGETS, FeedSpec, TargetSpec
from layerflow.plans.layers import base_table_def, create_error_log, target_table_def
from layerflow.sources.files import exists, is_complete
from layerflow.sources.tables import Layout, append_rows, create_table, replace_present_partitions, stamps

DEFAULT_TIMEOUT_S = 1800


class StreamNotDrained(RuntimeError):
    """A streaming job did not take all available records within its time limit."""


def drain(query: StreamingQuery, timeout_s: float = DEFAULT_TIMEOUT_S) -> int:
    """Wait for an ``availableNow`` query to finish; returns the input rows it took.

    Fails when the query did not finish within ``timeout_s`` (it is stopped)
    or ended with an error.
    """
    # A query remembers its last 100 batches only, so they are added up as it runs.
    taken: dict[int, int] = {}
    deadline = time.monotonic() + timeout_s
    finished = False
    while not finished and time.monotonic() < deadline:
        finished = query.awaitTermination(min(0.5, timeout_s))
        taken.update((p["batchId"], int(p["numInputRows"])) for p in query.recentProgress)
    if not finished:
        query.stop()
        raise StreamNotDrained(f"stream {query.name or query.id} not drained in {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
    return sum(taken.values())


def stop_after_first_commit(query: StreamingQuery, timeout_s: float = DEFAULT_TIMEOUT_S) -> int:
    """Stop a running query as soon as one micro-batch with input has committed.

    Returns the number of batches reported before the stop. A batch that was
    running when the query stopped is not committed; its files stay invisible
    to readers of the sink's root and the next run redoes it.
    """
    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline:
        if any(int(p["numInputRows"]) > 0 for p in query.recentProgress):
            break
        if not query.isActive:
            break
        time.sleep(0.05)
    done = len(query.recentProgress)
    query.stop()
    return done


def finish(query: StreamingQuery) -> int:
    """Let a running query take what is available, then stop it; returns the number of batches it ran.

    For sources that split what is available into micro-batches by
    themselves, which ``availableNow`` would end after the first one.
    """
    try:
        query.processAllAvailable()
        return sum(int(p["numInputRows"]) > 0 for p in query.recentProgress)
    finally:
        query.stop()


# ---------------------------------------------------------------- landing


def landing_writer(records: DataFrame, landing_root: str, checkpoint: str):
    """Writer filing each record body, decoded as UTF-8, as one JSON line by ingest day.

    The text is kept as it is: no trimming, no parsing. Coordinates and time
    stamps are not kept.
    """
    landed = records.select(decode_body("value").alias("value"), "ingest_day")
    return (
        landed.writeStream.format("json")
        .outputMode("append")
        .partitionBy("ingest_day")
        .option("path", landing_root)
        .option("checkpointLocation", checkpoint)
    )


def land(records: DataFrame, landing_root: str, checkpoint: str, timeout_s: float = DEFAULT_TIMEOUT_S) -> int:
    """Land every available record and stop; returns the rows landed.

    One checkpoint per feed and environment: a later run lands only records
    not seen before.
    """
    query = landing_writer(records, landing_root, checkpoint).trigger(availableNow=True).start()
    return drain(query, timeout_s)


# ---------------------------------------------------------------- base tables


def stream_base(
    records: DataFrame, feed: FeedSpec, table_root: str, checkpoint: str, timeout_s: float = DEFAULT_TIMEOUT_S
) -> int:
    """Flatten each micro-batch into the feed's base table, partitioned by stamp.

    The Parquet file sink's commit log makes the append exactly-once, whatever
    the micro-batch boundaries and restarts.
    """
    base = feed.flatten(records)
    query = (
        base.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("year", "month", "day")
        .option("path", table_root)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return drain(query, timeout_s)


def hazard_alerts(records: DataFrame) -> DataFrame:
    """Hazardous close approaches of each page as soon as it arrives, unchecked."""
    base = ASTEROID.flatten(records)
    return base.filter(F.coalesce(to_flag("is_potentially_hazardous_asteroid"), F.lit(False))).select(
        to_int32("neo_reference_id").alias("neo_reference_id"),
        md5_uuid("neo_reference_id").alias("uuid"),
        strict_date("date").alias("date"),
        F.make_date("year", "month", "day").alias("ingest_day"),
    )


def append_stream(frame: DataFrame, root: str, checkpoint: str, timeout_s: float = DEFAULT_TIMEOUT_S) -> int:
    """Append a stateless stream to a Parquet folder, exactly once."""
    query = (
        frame.writeStream.format("parquet")
        .outputMode("append")
        .option("path", root)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return drain(query, timeout_s)


# ---------------------------------------------------------------- running aggregates


def batch_folder_sink(root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch to ``root/batch_id=N``, replaced on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return write


def latest_per_key(spark: SparkSession, root: str, key: list[str]) -> DataFrame:
    """Read update-mode output from batch folders and keep each key's latest row.

    Rows are bounded by the number of keys times the number of batches that
    touched them; the window is partitioned by the key.
    """
    updates = spark.read.parquet(root)
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return updates.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch_id")


def triage_counts(records: DataFrame) -> DataFrame:
    """Running message counts per topic, ingest day and status (stateful)."""
    labelled = records.select("topic", "ingest_day", triage.body_status("value").alias("status"))
    return labelled.groupBy("topic", "ingest_day", "status").agg(F.count(F.lit(1)).alias("records"))


def update_stream(frame: DataFrame, root: str, checkpoint: str, timeout_s: float = DEFAULT_TIMEOUT_S) -> int:
    """Run a stateful aggregate in update mode, each batch's changed rows to its own folder."""
    query = (
        frame.writeStream.outputMode("update")
        .foreachBatch(batch_folder_sink(root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return drain(query, timeout_s)


def hourly_counts(records: DataFrame, lateness: str = "4 days") -> DataFrame:
    """Records per topic and UTC publish hour; an hour closes ``lateness`` after it ends.

    In append mode each hour is emitted once, when the watermark passes it;
    records later than the allowance are dropped, and state holds only the
    hours still open.
    """
    stamped = records.select("topic", "published_at").withWatermark("published_at", lateness)
    return stamped.groupBy("topic", F.window("published_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("records")
    ).select("topic", F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "records")


def dedup_records(records: DataFrame, redelivery_window: str | None = None) -> DataFrame:
    """Pass each record (topic, partition, offset) on the first time it is seen.

    By default the key of every record seen is kept in the query's state,
    so a record is never lost and never passed twice, however late or out
    of order it arrives. That state grows with the number of distinct
    records; at scale run it on the RocksDB state store
    (``spark.sql.streaming.stateStore.providerClass``), which keeps state
    on disk.

    ``redelivery_window`` (broker time, such as ``"30 days"``) bounds the
    state instead: copies of a record share its broker time, so the key can
    be evicted once the watermark passes it. The price is that Spark drops
    any record whose broker time is older than the watermark, first copies
    included, so use it only when the source delivers records in broker-time
    order within that window.
    """
    keys = ["topic", "topic_partition", "msg_offset"]
    if redelivery_window is None:
        deduped = records.dropDuplicates(keys)
    else:
        keyed = records.withWatermark("published_at", redelivery_window)
        deduped = keyed.dropDuplicates([*keys, "published_at"])
    return deduped.select(
        "topic", "topic_partition", "msg_offset", "ingest_day", decode_body("value").alias("value")
    )


# ---------------------------------------------------------------- curate per micro-batch


def curate_batches(
    spark: SparkSession,
    records: DataFrame,
    layout: Layout,
    checkpoint: str,
    owner: str,
    run_date: dt.date,
    timeout_s: float = DEFAULT_TIMEOUT_S,
) -> int:
    """Check and type asteroid approaches per micro-batch, remembering kept rows.

    Each batch appends its typed rows to the partitions of ``approach_typed``
    and its rejects to the partition of ``run_date`` in the shared error log.

    A batch is flattened and grouped into copy groups. Groups with a NULL
    mandatory value are rejected whole. Other groups are matched (NULL equal
    to NULL) against the rows kept by earlier batches: an unseen group gives
    one kept row and ``copies - 1`` duplicates, a seen one gives ``copies``
    duplicates.

    The kept rows are the state. They are stored by batch and ingest day,
    and a row's identity includes its ingest day, so a batch reads only the
    state of the days it holds: the cost of a batch follows its own days,
    not the whole history.

    What a batch adds is stored before it is appended. A batch that was
    stopped after that is not computed again when it is replayed: the
    partitions it adds to are replaced by what all batches up to it stored
    for them, so nothing is added twice. Both tables' partitions therefore
    belong to this job; a batch job that writes the same ones replaces them.
    """
    target = TARGETS["approach_typed"]
    feed = FEEDS[target.feed]
    typed_table, log_table = target_table_def(spark, target), create_error_log(spark, layout)
    create_table(spark, layout, typed_table)
    state = f"{layout.root}/_stream_state/{target.name}"
    kept_schema = spark.createDataFrame([], ", ".join(f"`{n}` {t}" for n, t in base_table_def(spark, feed).columns)).schema
    log_schema = spark.table(layout.table("error", log_table.name)).schema

    def process(batch: DataFrame, batch_id: int) -> None:
        added = F.col("batch_id") == batch_id
        replayed = is_complete(spark, f"{state}/rejects/batch_id={batch_id}")
        if not replayed:
            _store_batch(spark, feed, target, feed.flatten(batch), state, batch_id, kept_schema, owner, run_date)
        put = replace_present_partitions if replayed else append_rows
        for name, schema, shape, table in (
            ("kept", kept_schema, target.transform, typed_table),
            ("rejects", log_schema, lambda rows: rows, log_table),
        ):
            stored = _stored_batches(spark, f"{state}/{name}", schema)
            days = stamps(stored.filter(added))
            if days:
                rows = _on_days(stored.filter(F.col("batch_id") <= batch_id if replayed else added), days)
                put(spark, shape(rows.drop("batch_id")), layout, table)

    query = (
        records.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return drain(query, timeout_s)


def _store_batch(
    spark: SparkSession,
    feed: FeedSpec,
    target: TargetSpec,
    base: DataFrame,
    state: str,
    batch_id: int,
    schema: StructType,
    owner: str,
    run_date: dt.date,
) -> None:
    """Write the rows that a batch keeps, then its rejects, to folders named by its id."""
    columns = list(feed.base_columns)
    staged_path = f"{state}/groups/batch_id={batch_id}"
    copy_groups(base).write.mode("overwrite").parquet(staged_path)
    groups = spark.read.parquet(staged_path)
    miss = any_null(target.mandatory)
    candidates = groups.filter(~miss)
    earlier = _stored_batches(spark, f"{state}/kept", schema).filter(F.col("batch_id") < batch_id)
    seen_keys = _on_days(earlier, stamps(groups)).select(*columns).distinct().withColumn("_seen", F.lit(True))
    cond = [candidates[c].eqNullSafe(seen_keys[c]) for c in columns]
    marked = candidates.join(seen_keys, cond, "left").select(
        *[candidates[c] for c in columns], candidates[COPIES], F.coalesce("_seen", F.lit(False)).alias("_seen")
    )
    kept = marked.filter(~F.col("_seen")).select(*columns)
    kept.write.mode("overwrite").partitionBy(*STAMP_COLUMNS).parquet(f"{state}/kept/batch_id={batch_id}")
    duplicates = marked.select(
        *columns,
        F.lit(DUPLICATE).alias("error_type"),
        F.when(F.col("_seen"), F.col(COPIES)).otherwise(F.col(COPIES) - 1).alias(COPIES),
    )
    rejects = (
        groups.filter(miss)
        .select(*columns, F.lit(MISSING_MANDATORY).alias("error_type"), F.col(COPIES))
        .unionByName(duplicates)
        .filter(F.col(COPIES) > 0)
    )
    errors = error_records(rejects, columns, target.name, feed.name, owner, run_date)
    errors.write.mode("overwrite").partitionBy(*STAMP_COLUMNS).parquet(f"{state}/rejects/batch_id={batch_id}")


def _stored_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What batches stored below ``path``, with their ``batch_id``; no rows if none did."""
    schema = StructType([*schema.fields, StructField("batch_id", LongType())])
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _on_days(rows: DataFrame, days: set[tuple[int, int, int]]) -> DataFrame:
    """Rows of the given days; only partition columns are compared, so other folders are not read."""
    return rows.filter(F.make_date(*STAMP_COLUMNS).isin([dt.date(*day) for day in days]))
