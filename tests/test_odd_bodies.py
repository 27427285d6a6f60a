"""Malformed bodies, odd page elements and streams whose batches keep no row.

All bodies are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from layerflow.functions import object_members, parse_object, round_magnitude
from layerflow.operators.quality import expand_copies
from layerflow.operators.triage import body_status
from layerflow.plans.feeds import flatten_asteroid
from layerflow.streaming.jobs import drain

PAYLOAD = StructType([StructField("a", StringType())])


@pytest.mark.parametrize("body", ['{"a":1}] junk', '{"a":1}} junk', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1', "", "null", "[]"])
def test_only_one_whole_object_is_read(spark, body):
    row = spark.createDataFrame([(body,)], "body string").select(
        object_members("body"), parse_object("body", PAYLOAD), body_status("body")
    ).first()
    assert row[0] is None and row[2] == "malformed"


PIECES = ['{"a":1}', '{"a":{"code":429}}', '"b":2', '"value":{"code":429}', "[1]", '"x"', "5", "null", "{", "}", "[", "]", ",", ":", '"', " ", "junk", "{}"]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=5).map("".join), min_size=300, max_size=300))
def test_joined_pieces_are_read_like_python_reads_them(spark, bodies):
    def members(body):
        try:
            value = json.loads(body)
        except ValueError:
            return None
        return set(value) if isinstance(value, dict) else None

    bodies += ['{"a":1},"b":2', '{"a":1},"value":{"code":429}', '{"a":1},{"a":2}', '{"a":1}]', '{"a":1}]}']
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(
        "body", F.map_keys(object_members("body")).alias("keys"), parse_object("body", PAYLOAD).alias("payload"), body_status("body").alias("status")
    )
    for row in rows.collect():
        expected = members(row.body)
        assert (set(row["keys"]) if row["keys"] is not None else None) == expected, row.body
        assert (row.payload is None) == (expected is None), row.body
        assert (row.status == "malformed") == (expected is None), row.body


def test_numbers_need_the_shape_of_numbers(spark):
    texts = ["21.4f", "21.4d", "0x1p3", "NaN", "Infinity", "21.45", " 3 ", "1e1", "n/a", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(round_magnitude("t")).collect()
    assert [r[0] is None for r in rows] == [True] * 5 + [False] * 3 + [True] * 2
    assert spark.range(1).select(body_status(F.lit('{"code": "429f"}'))).first()[0] == "bad_request"


def test_an_odd_element_loses_no_other_object(spark):
    good = '{"id": 7, "close_approach_data": [{"close_approach_date": "2024-01-02"}, {"close_approach_date": "2024-01-03"}]}'
    page = f'{{"near_earth_objects": [{good}, "odd", 5, null, [], {good}]}}'
    landed = spark.createDataFrame([(page, dt.date(2024, 1, 1))], "value string, ingest_day date")
    rows = flatten_asteroid(landed).collect()
    assert sorted((r.id, r.date) for r in rows) == sorted([("7", "2024-01-02"), ("7", "2024-01-03")] * 2)


def test_a_hot_group_is_expanded_by_all_tasks(spark):
    rows = expand_copies(spark.createDataFrame([("hot", 400_000), ("one", 1), ("none", 0)], "name string, copies long"))
    parts = rows.filter("name = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 400_000 and max(r["count"] for r in parts) < 200_000
    assert rows.filter("name <> 'hot'").count() == 1


def test_all_batches_of_a_stream_are_counted(spark, tmp_path):
    source = str(tmp_path / "in")
    spark.range(0, 1200, 1, 120).write.parquet(source)
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(source)
    query = stream.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start()
    assert drain(query) == 1200
