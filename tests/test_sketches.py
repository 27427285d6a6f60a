"""Distinct counts from stored sketches stay close to exact ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from layerflow.plans import sketches
from layerflow.plans.feeds import ASTEROID
from layerflow.plans.layers import base_frame
from layerflow.sources.tables import run_layout


def test_rolling_counts_are_close(spark, odd_dir):
    ids = base_frame(spark, odd_dir, ASTEROID).select("id", F.make_date("year", "month", "day").alias("day")).distinct().collect()
    found = {r.day: r.objects for r in sketches.rolling_distinct_objects(spark, odd_dir).collect()}
    assert set(found) == {r.day for r in ids}
    for day, objects in found.items():
        exact = len({r.id for r in ids if r.id is not None and 0 <= (day - r.day).days < 30})
        assert objects == pytest.approx(exact, rel=0.05)


def test_a_day_that_runs_again_replaces_its_summary(spark):
    def base(day, ids):
        return spark.createDataFrame([(i, 2024, 1, day) for i in ids], "id string, year int, month int, day int")

    layout = run_layout(spark, "test_sketches")
    sketches.store_daily_ids(spark, layout, base(1, ["0501", "501", "x", "x", None]).unionByName(base(2, [None])))
    sketches.store_daily_ids(spark, layout, base(3, ["x", "y"]))
    assert {r.day.day: r.objects for r in sketches.rolling_ids(spark, layout, 2).collect()} == {1: 3, 2: 3, 3: 2}
    sketches.store_daily_ids(spark, layout, base(1, ["z"]))
    assert sketches.distinct_ids(spark, layout, dt.date(2024, 1, 1), dt.date(2024, 1, 3)) == 3
    assert sketches.distinct_ids(spark, layout, dt.date(2024, 2, 1), dt.date(2024, 2, 3)) == 0
