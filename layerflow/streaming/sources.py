"""Streaming sources of topic records and the message-folder publisher.

A topic record stream has the record columns (coordinates, broker time,
ingest day, body). It comes from Kafka in production, or from a folder of
message files: any folder of Parquet files with the record schema, such as
a replay table or a folder that :func:`publish_records` wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerflow.functions import record_json
from layerflow.sources.files import is_folder
from layerflow.sources.messages import RECORD_SCHEMA, table_path


def table_stream(spark: SparkSession, source_dir: str, name: str, schema: StructType | str) -> DataFrame:
    """Stream one Parquet table of a folder of tables, be it one file or a folder of files.

    Spark streams folders only, so a table that is one file is picked by name
    from the folder of tables.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    path = table_path(source_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def folder_record_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the topic records kept as Parquet files in ``folder``.

    The schema is explicit, so nothing is inferred at start. ``file_glob``
    restricts the stream to matching file names; ``max_files_per_trigger``
    bounds the size of a micro-batch. Files are taken oldest first. For one
    table of a folder of tables, see :func:`table_stream`.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_record_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Stream one Kafka topic from its earliest offset, as topic records.

    ``ingest_day`` is the day the record is consumed, in the session's time
    zone. Needs the Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("topic_partition"),
        "topic",
        F.col("timestamp").alias("published_at"),
        F.current_date().alias("ingest_day"),
        "value",
    )


def publish_records(records: DataFrame, folder: str, files: int, order: tuple[str, ...] = ("ingest_day",)) -> None:
    """Append records to a message folder as ``files`` Parquet files.

    Records are range-partitioned by ``order`` (the ingest day by default),
    so each file holds a consecutive slice of the topic, as a broker would
    deliver it, and a stream reading the folder with one file per trigger
    sees the records in that order.
    """
    records.repartitionByRange(files, *order).write.mode("append").parquet(folder)


def json_messages(df: DataFrame) -> DataFrame:
    """Each row as one message: a JSON object with a member per column, NULL as null.

    Time stamps are written as ISO-8601 text; the result has one ``value``
    column of UTF-8 bytes, the shape a Kafka or message-folder sink takes.
    """
    return df.select(record_json(*df.columns).cast("binary").alias("value"))


def publish_json(df: DataFrame, folder: str | None = None, servers: str | None = None, topic: str | None = None) -> None:
    """Send every row of ``df`` once as a JSON message, to a Kafka topic or a folder.

    To a folder the messages are written as Parquet files with one binary
    ``value`` column; to Kafka (``servers`` and ``topic``) with the Kafka
    sink, which needs the connector on the classpath.
    """
    messages = json_messages(df)
    if servers and topic:
        messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    elif folder:
        messages.write.mode("append").parquet(folder)
    else:
        raise ValueError("name a folder, or Kafka servers and a topic")
