"""Runnable streaming jobs over a folder of record tables.

Each function streams the record tables found in ``source_dir`` (a Parquet
file or a folder of them per feed), runs one job into a fresh folder under the shared
work root, and returns what the job wrote, read back through its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.plans.feeds import ASTEROID, PICTURE, FeedSpec
from layerflow.plans.layers import DEFAULT_OWNER, last_ingest_day
from layerflow.session import new_run_dir
from layerflow.sources.landing import merge_small_files, read_landing_root
from layerflow.sources.messages import RECORD_SCHEMA, read_records
from layerflow.sources.tables import Layout, run_layout
from layerflow.streaming import jobs
from layerflow.streaming.sources import folder_record_stream, publish_records, table_stream


def record_stream(spark: SparkSession, source_dir: str, feed: FeedSpec) -> DataFrame:
    """Stream one feed's record table from a folder of tables."""
    return table_stream(spark, source_dir, feed.records_table, RECORD_SCHEMA)


def _land_feed(spark: SparkSession, source_dir: str, feed: FeedSpec) -> DataFrame:
    run = new_run_dir(spark, f"land_{feed.name}")
    jobs.land(record_stream(spark, source_dir, feed), f"{run}/landing", f"{run}/_checkpoints/{feed.name}")
    return read_landing_root(spark, f"{run}/landing")


def land_picture_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every picture record as JSON Lines by ingest day; the landing set read back."""
    return _land_feed(spark, source_dir, PICTURE)


def land_asteroid_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every asteroid record as JSON Lines by ingest day; the landing set read back."""
    return _land_feed(spark, source_dir, ASTEROID)


def land_resume_after_stop(spark: SparkSession, source_dir: str, files: int = 8) -> DataFrame:
    """Land both feeds in two runs, the first stopped after one committed batch.

    The records are first published to a message folder in ``files`` slices
    so that the stream takes them in several micro-batches (one file each).
    The second run resumes from the same checkpoint and drains the rest.
    """
    run = new_run_dir(spark, "land_resume")
    landed = []
    for feed in (PICTURE, ASTEROID):
        topic = f"{run}/topics/{feed.name}"
        publish_records(read_records(spark, source_dir, feed.records_table), topic, files)
        root, ck = f"{run}/landing/{feed.name}", f"{run}/_checkpoints/{feed.name}"
        first = jobs.landing_writer(folder_record_stream(spark, topic, max_files_per_trigger=1), root, ck).start()
        jobs.stop_after_first_commit(first)
        jobs.land(folder_record_stream(spark, topic, max_files_per_trigger=1), root, ck)
        landed.append(read_landing_root(spark, root).select(F.lit(feed.name).alias("feed"), "value", "ingest_day"))
    return landed[0].unionByName(landed[1])


def compact_landing(spark: SparkSession, source_dir: str, files: int = 4) -> DataFrame:
    """Land both feeds in several micro-batches, then merge each day's files; one row per feed and day.

    Gives the day's landed records, those without a body, and the files that a
    reader opens for them. Each of the ``files`` slices of a topic is a range
    of its partitions and offsets, so most days lie in several of them.
    """
    run = new_run_dir(spark, "compact_landing")
    days = []
    for feed in (PICTURE, ASTEROID):
        topic, root = f"{run}/topics/{feed.name}", f"{run}/landing/{feed.name}"
        publish_records(read_records(spark, source_dir, feed.records_table), topic, files, ("topic_partition", "msg_offset"))
        jobs.land(folder_record_stream(spark, topic, max_files_per_trigger=1), root, f"{run}/_checkpoints/{feed.name}")
        merge_small_files(spark, root)
        rows = read_landing_root(spark, root).select("ingest_day", "value", F.input_file_name().alias("file"))
        days.append(
            rows.groupBy(F.lit(feed.name).alias("feed"), "ingest_day").agg(
                F.count("*").alias("records"),
                F.count_if(F.col("value").isNull()).alias("null_bodies"),
                F.count_distinct("file").alias("files"),
            )
        )
    return days[0].unionByName(days[1])


def _stream_base(spark: SparkSession, source_dir: str, feed: FeedSpec) -> DataFrame:
    run = new_run_dir(spark, f"stream_base_{feed.name}")
    jobs.stream_base(record_stream(spark, source_dir, feed), feed, f"{run}/{feed.base_table}", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/{feed.base_table}").select(*feed.base_columns)


def stream_base_picture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten picture records from the stream into the base table as they arrive."""
    return _stream_base(spark, source_dir, PICTURE)


def stream_base_asteroid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten asteroid pages from the stream into the base table as they arrive."""
    return _stream_base(spark, source_dir, ASTEROID)


def stream_hazard_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hazardous approaches streamed out as pages land, before the daily checks."""
    run = new_run_dir(spark, "stream_hazard_alerts")
    jobs.append_stream(jobs.hazard_alerts(record_stream(spark, source_dir, ASTEROID)), f"{run}/alerts", f"{run}/_ck")
    return spark.read.parquet(f"{run}/alerts")


def _both_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    streams = [record_stream(spark, source_dir, f) for f in (PICTURE, ASTEROID)]
    return streams[0].unionByName(streams[1])


def stream_triage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running message counts per topic, ingest day and status, state in the checkpoint."""
    run = new_run_dir(spark, "stream_triage_counts")
    jobs.update_stream(jobs.triage_counts(_both_feeds(spark, source_dir)), f"{run}/counts", f"{run}/_ck")
    return jobs.latest_per_key(spark, f"{run}/counts", ["topic", "ingest_day", "status"])


def stream_hourly_counts_watermarked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records per topic and publish hour, each hour emitted once it closes."""
    run = new_run_dir(spark, "stream_hourly_counts")
    jobs.append_stream(jobs.hourly_counts(_both_feeds(spark, source_dir)), f"{run}/hours", f"{run}/_ck")
    return spark.read.parquet(f"{run}/hours")


def stream_dedup_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each record (topic, partition, offset) passed on once across batches and restarts."""
    run = new_run_dir(spark, "stream_dedup_records")
    jobs.append_stream(jobs.dedup_records(_both_feeds(spark, source_dir)), f"{run}/records", f"{run}/_ck")
    return spark.read.parquet(f"{run}/records")


def _curated_stream(spark: SparkSession, source_dir: str, label: str) -> Layout:
    """Drain the asteroid stream into the tables of a fresh layout; the log's run date is the greatest ingest day."""
    layout = run_layout(spark, label)
    run_date = last_ingest_day(spark, source_dir, [ASTEROID])
    records = record_stream(spark, source_dir, ASTEROID)
    jobs.curate_batches(spark, records, layout, f"{layout.root}/_checkpoint", DEFAULT_OWNER, run_date)
    return layout


def stream_curate_approach_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Asteroid approaches checked and typed per micro-batch with duplicate state kept."""
    layout = _curated_stream(spark, source_dir, "stream_curate_approach_typed")
    return spark.table(layout.table("curated", "approach_typed"))


def stream_curate_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejects that the streaming curate job adds to the error log, counted per error type."""
    layout = _curated_stream(spark, source_dir, "stream_curate_rejects")
    errors = spark.table(layout.table("error", "error_log"))
    return errors.groupBy("target", "error_type").agg(F.count(F.lit(1)).alias("rejects"))


def publish_table_json(spark: SparkSession, source_dir: str, table: str = "api_responses") -> DataFrame:
    """Publish every row of a table as one JSON message to a message folder; read back."""
    from layerflow.sources.messages import read_table
    from layerflow.streaming.sources import publish_json

    run = new_run_dir(spark, "publish_table_json")
    publish_json(read_table(spark, source_dir, table), folder=f"{run}/messages")
    return spark.read.parquet(f"{run}/messages")
