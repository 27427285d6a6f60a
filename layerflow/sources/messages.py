"""Reading topic records and landed messages.

A topic record carries its coordinates (topic, partition, offset), the
broker time stamp, the day the landing job consumed it and the raw body.
The same columns arrive from a Kafka source, from a folder of message files
or from a table of records kept for replay, so every job here takes a
DataFrame and none of them cares which.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


# Columns of a topic record as kept for replay.
RECORD_SCHEMA = StructType(
    [
        StructField("msg_offset", LongType()),
        StructField("topic_partition", IntegerType()),
        StructField("topic", StringType()),
        StructField("published_at", TimestampType()),
        StructField("ingest_day", DateType()),
        StructField("value", BinaryType()),
    ]
)

# Columns of the landing set: body text and the day folder it is filed under.
LANDING_SCHEMA = StructType([StructField("value", StringType()), StructField("ingest_day", DateType())])


def table_path(source_dir: str, name: str) -> str:
    """Location of one Parquet table in a folder of tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table by name from a folder of tables."""
    return spark.read.parquet(table_path(source_dir, name))


def read_records(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Topic records of one feed with their declared schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path(source_dir, name))
