"""Each streaming job drained over the odd tables equals its batch version."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from layerflow.functions import md5_uuid, strict_date, to_flag, to_int32
from layerflow.plans import layers, records
from layerflow.plans.feeds import FEEDS
from layerflow.streaming import runs


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_triage_counts(spark, odd_dir):
    batch = records.response_triage(spark, odd_dir).groupBy("topic", "ingest_day", "status").count()
    assert multiset(runs.stream_triage_counts(spark, odd_dir)) == multiset(batch)


def test_dedup_records(spark, odd_dir):
    streamed = runs.stream_dedup_records(spark, odd_dir).collect()
    batch = {
        (r.topic, r.topic_partition, r.msg_offset): r
        for r in records.dedup_landing_records(spark, odd_dir).collect()
    }
    assert len(streamed) == len(batch)
    for r in streamed:
        b = batch[(r.topic, r.topic_partition, r.msg_offset)]
        assert r.value == b.value
        assert b.first_ingest_day <= r.ingest_day <= b.last_ingest_day


def test_hazard_alerts(spark, odd_dir):
    base = layers.base_frame(spark, odd_dir, FEEDS["asteroid"])
    batch = base.filter(F.coalesce(to_flag("is_potentially_hazardous_asteroid"), F.lit(False))).select(
        to_int32("neo_reference_id"),
        md5_uuid("neo_reference_id"),
        strict_date("date"),
        F.make_date("year", "month", "day"),
    )
    assert multiset(runs.stream_hazard_alerts(spark, odd_dir)) == multiset(batch)


def test_base_asteroid(spark, odd_dir):
    batch = layers.base_frame(spark, odd_dir, FEEDS["asteroid"])
    assert multiset(runs.stream_base_asteroid(spark, odd_dir)) == multiset(batch)


def test_hourly_counts_cover_closed_hours(spark, odd_dir):
    hours = runs.stream_hourly_counts_watermarked(spark, odd_dir).collect()
    recs = records.all_records(spark, odd_dir)
    exact = {
        (r.topic, r.h): r["count"]
        for r in recs.groupBy("topic", F.date_trunc("hour", "published_at").alias("h")).count().collect()
    }
    assert hours, "some hours close within the data"
    for r in hours:
        assert r.records == exact[(r.topic, r.hour_start)]


def test_curate_over_many_batches_equals_batch_job(spark, odd_dir):
    import datetime as dt
    import os

    from layerflow.operators.quality import expand_copies, quality_chain
    from layerflow.sources.messages import read_records
    from layerflow.sources.tables import run_layout
    from layerflow.streaming import jobs
    from layerflow.streaming.sources import folder_record_stream, publish_records

    layout = run_layout(spark, "many-batches")
    publish_records(read_records(spark, odd_dir, "asteroid_pages"), f"{layout.root}/topic", 4)
    _, rejects = quality_chain(layers.base_frame(spark, odd_dir, FEEDS["asteroid"]), ("id", "date", "name"))
    want_typed = multiset(layers.curated_frame(spark, odd_dir, "approach_typed"))
    want_errors = multiset(expand_copies(rejects).groupBy("error_type").count())

    def drain_and_compare(run_date):
        stream = folder_record_stream(spark, f"{layout.root}/topic", max_files_per_trigger=1)
        jobs.curate_batches(spark, stream, layout, f"{layout.root}/ck", "layerflow", run_date)
        assert multiset(spark.table(layout.table("curated", "approach_typed"))) == want_typed
        log = spark.table(layout.table("error", "error_log"))
        assert multiset(log.groupBy("error_type").count()) == want_errors
        assert {(r.year, r.month, r.day) for r in log.select("year", "month", "day").distinct().collect()} == {(2025, 1, 1)}

    drain_and_compare(dt.date(2025, 1, 1))
    commits = f"{layout.root.removeprefix('file:')}/ck/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    assert last > 0
    # A job that stops between its last append and the commit replays that batch on the next day.
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    drain_and_compare(dt.date(2025, 1, 2))


def test_hourly_counts_close_hours_and_drop_late_records(spark):
    import datetime as dt
    import tempfile

    from layerflow.streaming import jobs
    from layerflow.streaming.sources import folder_record_stream

    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ddl = "msg_offset bigint, topic_partition int, topic string, published_at timestamp, ingest_day date, value binary"
    t0 = dt.datetime(2024, 1, 1, 10, 15)

    def publish(times, offset):
        rows = [(offset + i, 0, "feeds.picture.v1", t, t.date(), b"{}") for i, t in enumerate(times)]
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(f"{run}/topic")

    # first batch: two records at 10h and one ten days later, which moves the watermark past 10h
    publish([t0, t0 + dt.timedelta(minutes=5), t0 + dt.timedelta(days=10)], 0)
    stream = folder_record_stream(spark, f"{run}/topic", max_files_per_trigger=1)
    jobs.append_stream(jobs.hourly_counts(stream, lateness="1 day"), f"{run}/hours", f"{run}/ck")
    # second batch: a record for 10h, later than the allowance, and one for a still-open hour
    publish([t0 + dt.timedelta(minutes=30), t0 + dt.timedelta(days=10, hours=1)], 10)
    stream = folder_record_stream(spark, f"{run}/topic", max_files_per_trigger=1)
    jobs.append_stream(jobs.hourly_counts(stream, lateness="1 day"), f"{run}/hours", f"{run}/ck")
    got = {(r.hour_start, r.records) for r in spark.read.parquet(f"{run}/hours").collect()}
    assert got == {(dt.datetime(2024, 1, 1, 10), 2)}


def test_dedup_across_batches_and_a_restart(spark, odd_dir):
    import tempfile

    from layerflow.sources.messages import read_records
    from layerflow.streaming import jobs
    from layerflow.streaming.sources import folder_record_stream, publish_records

    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    publish_records(read_records(spark, odd_dir, "picture_messages"), f"{run}/topic", 6)

    def writer():
        deduped = jobs.dedup_records(folder_record_stream(spark, f"{run}/topic", max_files_per_trigger=1))
        return (
            deduped.writeStream.format("parquet")
            .option("path", f"{run}/out")
            .option("checkpointLocation", f"{run}/ck")
        )

    jobs.stop_after_first_commit(writer().start())
    jobs.drain(writer().trigger(availableNow=True).start())
    out = spark.read.parquet(f"{run}/out")
    keys = out.select("topic", "topic_partition", "msg_offset")
    distinct = read_records(spark, odd_dir, "picture_messages").select("topic", "topic_partition", "msg_offset").distinct()
    assert out.count() == distinct.count() == keys.distinct().count()


def test_triage_counts_across_batches_and_a_restart(spark, odd_dir):
    import tempfile

    from layerflow.sources.messages import read_records
    from layerflow.streaming import jobs
    from layerflow.streaming.sources import folder_record_stream, publish_records

    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    publish_records(read_records(spark, odd_dir, "picture_messages"), f"{run}/topic", 6)

    def writer():
        counts = jobs.triage_counts(folder_record_stream(spark, f"{run}/topic", max_files_per_trigger=1))
        return (
            counts.writeStream.outputMode("update")
            .foreachBatch(jobs.batch_folder_sink(f"{run}/counts"))
            .option("checkpointLocation", f"{run}/ck")
        )

    jobs.stop_after_first_commit(writer().start())
    jobs.drain(writer().trigger(availableNow=True).start())
    got = jobs.latest_per_key(spark, f"{run}/counts", ["topic", "ingest_day", "status"])
    batch = records.response_triage(spark, odd_dir).filter("topic = 'feeds.picture.v1'")
    assert multiset(got) == multiset(batch.groupBy("topic", "ingest_day", "status").count())
    assert spark.read.parquet(f"{run}/counts").select("batch_id").distinct().count() > 1


def test_streamed_base_across_batches_and_a_restart(spark, odd_dir):
    import tempfile

    from layerflow.sources.messages import read_records
    from layerflow.streaming import jobs
    from layerflow.streaming.sources import folder_record_stream, publish_records

    feed = FEEDS["asteroid"]
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    publish_records(read_records(spark, odd_dir, feed.records_table), f"{run}/topic", 5)

    def writer():
        base = feed.flatten(folder_record_stream(spark, f"{run}/topic", max_files_per_trigger=1))
        return (
            base.writeStream.format("parquet")
            .partitionBy("year", "month", "day")
            .option("path", f"{run}/base")
            .option("checkpointLocation", f"{run}/ck")
        )

    jobs.stop_after_first_commit(writer().start())
    jobs.drain(writer().trigger(availableNow=True).start())
    got = spark.read.parquet(f"{run}/base").select(*feed.base_columns)
    assert multiset(got) == multiset(layers.base_frame(spark, odd_dir, feed))
