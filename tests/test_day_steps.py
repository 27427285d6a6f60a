"""Single steps and ranges of days on layers that already hold other days."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from layerflow.plans import daily, layers
from layerflow.plans.feeds import FEEDS, TARGETS


@pytest.fixture(scope="module")
def filled(spark, odd_dir):
    """Asteroid layers that hold every landed day."""
    layout = daily.run_layout(spark, "day_steps")
    feed = FEEDS["asteroid"]
    daily.land_feed(spark, layout, feed, daily._record_stream(spark, odd_dir, feed))
    targets = [t for t in TARGETS.values() if t.feed == feed.name]
    daily.backfill_feed(spark, layout, feed, targets)
    return layout, feed, targets


def contents(spark, layout, targets):
    names = [("base", "asteroid_base"), ("error", "error_log")] + [("curated", t.name) for t in targets]
    return {name: Counter(map(tuple, spark.table(layout.table(layer, name)).collect())) for layer, name in names}


def test_a_step_run_again_changes_nothing(spark, filled):
    layout, feed, targets = filled
    before = contents(spark, layout, targets)
    day = daily._busiest(spark.table(layout.table("base", "asteroid_base")).select(F.make_date("year", "month", "day")))
    rows = daily.base_day(spark, layout, feed, day)
    assert rows == sum(n for r, n in before["asteroid_base"].items() if r[-3:] == (day.year, day.month, day.day))
    report = daily.curate_day(spark, layout, TARGETS["approach_typed"], day)
    assert report.rows_written > 0
    assert contents(spark, layout, targets) == before


def test_a_relaxed_rule_empties_the_day_of_rejects_only(spark, filled):
    """A target without mandatory columns logs no missing values; its old ones of that day go."""
    from dataclasses import replace

    layout, feed, targets = filled
    before = contents(spark, layout, targets)
    log = spark.table(layout.table("error", "error_log")).filter("target = 'approach_typed'")
    day = daily._busiest(log.filter("error_type = 'missing_mandatory'").select(F.make_date("year", "month", "day")))
    daily.curate_day(spark, layout, replace(TARGETS["approach_typed"], mandatory=()), day)
    left = log.filter(daily._stamp_is(day)).filter("error_type = 'missing_mandatory'")
    assert left.isEmpty()
    daily.curate_day(spark, layout, TARGETS["approach_typed"], day)
    assert contents(spark, layout, targets) == before


def test_backfill_of_early_days_keeps_later_ones(spark, filled):
    layout, feed, targets = filled
    before = contents(spark, layout, targets)
    first, last = (
        spark.table(layout.table("base", "asteroid_base"))
        .select(F.make_date("year", "month", "day").alias("d"))
        .agg(F.min("d"), F.max("d"))
        .first()
    )
    daily.backfill_feed(spark, layout, feed, targets, until=first + (last - first) / 2)
    assert contents(spark, layout, targets) == before


def test_gap_filled_in_two_sittings_equals_one_backfill(spark, odd_dir):
    got = {tuple(r)[:4]: r.row_count for r in daily.backfill_day_range(spark, odd_dir).collect()}
    want = Counter()
    for feed in FEEDS.values():
        for r in layers.base_frame(spark, odd_dir, feed).groupBy("year", "month", "day").count().collect():
            want[(feed.base_table, r.year, r.month, r.day)] = r["count"]
    for name, spec in TARGETS.items():
        frame = layers.curated_frame(spark, odd_dir, spec)
        if spec.is_dashboard:
            want[(name, None, None, None)] = frame.count()
        else:
            for r in frame.groupBy("year", "month", "day").count().collect():
                want[(name, r.year, r.month, r.day)] = r["count"]
    assert {k: n for k, n in got.items() if k[0] != "error_log"} == {k: n for k, n in want.items() if n}
    rejects = sum(n for k, n in got.items() if k[0] == "error_log")
    assert rejects == layers.error_log_all_targets(spark, odd_dir).count()


def test_base_step_gives_the_day_as_landed(spark, odd_dir):
    got = daily.base_day_step(spark, odd_dir)
    (stamp,) = got.select("year", "month", "day").distinct().collect()
    base = layers.base_frame(spark, odd_dir, FEEDS["picture"])
    want = base.filter((F.col("year") == stamp.year) & (F.col("month") == stamp.month) & (F.col("day") == stamp.day))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
