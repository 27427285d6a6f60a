"""Schemas found in bodies, and base tables derived from them."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from layerflow.operators.triage import body_status
from layerflow.plans import discovery
from layerflow.plans.feeds import ASTEROID, FEEDS, PICTURE_FIELDS
from layerflow.sources.messages import read_records

DAY = dt.date(2024, 1, 2)


def landed(spark, bodies):
    """Made-up bodies of one topic."""
    return spark.createDataFrame([("t", json.dumps(b) if not isinstance(b, str) else b, DAY) for b in bodies], "topic string, value string, ingest_day date")


def test_paths_kinds_and_counts(spark):
    bodies = [{"a": 1, "b": [{"c": None}, {"c": "x"}], "d.e": {}}, {"a": "1", "b": []}, {"b": [[2.5], True]}, "no json", {"code": 429}]
    found = discovery.find_schema(landed(spark, bodies).repartition(3))
    rows = {r.path: (r.kinds, r.records) for r in found.select(discovery.path_name(F.col("steps")).alias("path"), "kinds", "records").collect()}
    assert rows == {
        "a": (["number", "string"], 2),
        "b": (["array"], 3),
        "b[]": (["array", "boolean", "object"], 2),
        "b[][]": (["number"], 1),
        "b[].c": (["null", "string"], 1),
        "d.e": (["object"], 1),
    }


def flattened(spark, bodies):
    frame = landed(spark, bodies)
    rows = discovery.flatten_by_schema(frame, discovery.find_schema(frame))
    return rows.columns, Counter(tuple(r)[:-3] for r in rows.collect())


def test_rows_per_innermost_element(spark):
    bodies = [
        {"id": 7, "who": {"name": "x", "age": 3}, "tags": ["p", "q"], "items": [{"k": 1, "subs": [{"s": "u"}, {"s": None}]}, {"k": 2, "subs": []}]},
        {"id": None, "who": None, "items": [{"k": True, "subs": [{"s": "w"}]}]},
        {"id": 9, "items": None},
    ]
    columns, rows = flattened(spark, bodies)
    assert columns == ["id", "tags", "who.age", "who.name", "items[].k", "items[].subs[].s", "year", "month", "day"]
    assert rows == Counter([("7", '["p","q"]', "3", "x", "1", "u"), ("7", '["p","q"]', "3", "x", "1", None), (None, None, None, None, "true", "w")])


@pytest.mark.parametrize(
    ("bodies", "expected"),
    [([{"a": 1}, {"a": {"b": 2}}], [("1",), ('{"b":2}',)]), ([{"a": ["x", "y"]}], [("x",), ("y",)]), ([{"year": 1}, {}], [("1",), (None,)])],
)
def test_small_shapes(spark, bodies, expected):
    assert flattened(spark, bodies)[1] == Counter(expected)


@pytest.mark.parametrize("feed_name", ["picture", "asteroid"])
def test_described_feeds_come_out_unchanged(spark, odd_dir, feed_name):
    feed = FEEDS[feed_name]
    records = read_records(spark, odd_dir, feed.records_table).filter(body_status("value") == "ok")
    found = discovery.flatten_by_schema(records, discovery.find_schema(records))
    if feed is ASTEROID:
        place = "near_earth_objects[]"
        fields = {c: f"{place}.{c}" for c in feed.base_columns[:-3]} | {"date": f"{place}.close_approach_data[].close_approach_date"}
    else:
        fields = {c: c for c in PICTURE_FIELDS}
    stamp = ["year", "month", "day"]
    rows = found.select(*(F.col(f"`{path}`").alias(c) for c, path in fields.items()), *stamp)
    expected = feed.flatten(records).select(*fields, *stamp)
    assert rows.count() > 0
    assert Counter(map(tuple, rows.collect())) == Counter(map(tuple, expected.collect()))
