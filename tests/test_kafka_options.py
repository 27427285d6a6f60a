"""What the Kafka paths ask of Spark; the connector itself is not needed."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.streaming.readwriter import DataStreamReader

from layerflow.sources.messages import RECORD_SCHEMA
from layerflow.streaming.sources import kafka_record_stream, publish_json


@pytest.fixture
def asked(monkeypatch):
    """Formats and options given to Spark's stream reader and writer."""
    seen = {}
    for kind in (DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(kind, "format", lambda self, source: seen.update(format=source) or self)
        monkeypatch.setattr(kind, "option", lambda self, key, value: seen.update({key: value}) or self)
    return seen


def test_a_topic_is_read_from_its_first_record(spark, asked, monkeypatch):
    stamp = dt.datetime(2024, 1, 2, 3, 4, 5)
    row = (None, bytearray(b"{}"), "t", 3, 4_000_000_007, stamp, 0)
    columns = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    monkeypatch.setattr(DataStreamReader, "load", lambda self: spark.createDataFrame([row], columns))
    records = kafka_record_stream(spark, "one:9092,two:9092", "t")
    assert asked == {"format": "kafka", "kafka.bootstrap.servers": "one:9092,two:9092", "subscribe": "t", "startingOffsets": "earliest"}
    assert [(f.name, f.dataType) for f in records.schema] == [(f.name, f.dataType) for f in RECORD_SCHEMA]
    found = records.first()
    assert (found.msg_offset, found.topic_partition, found.topic, found.published_at, found.value) == (4_000_000_007, 3, "t", stamp, b"{}")


def test_rows_are_sent_as_json_values(spark, asked, monkeypatch):
    sent = []
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: sent.extend(self._df.collect()))
    publish_json(spark.createDataFrame([(1, None), (2, "é")], "a int, b string"), servers="one:9092", topic="t")
    assert asked == {"format": "kafka", "kafka.bootstrap.servers": "one:9092", "topic": "t"}
    assert sorted((json.loads(r.value.decode()) for r in sent), key=str) == [{"a": 1, "b": None}, {"a": 2, "b": "é"}]
    with pytest.raises(ValueError, match="name a folder"):
        publish_json(spark.range(1))
