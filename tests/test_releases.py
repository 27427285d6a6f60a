"""Days are published in all tables at once, or in none."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from layerflow.operators.flatten import STAMP_COLUMNS
from layerflow.operators.quality import quality_chain
from layerflow.plans import releases
from layerflow.plans.feeds import FEEDS, TARGETS
from layerflow.plans.layers import base_frame, stage
from layerflow.sources.tables import run_layout


def expected(base, targets):
    """Rows of each target over ``base``, and the number of their rejects."""
    found, rejected = {}, 0
    for target in targets:
        kept, rejects = quality_chain(base, target.mandatory)
        found[target.name] = Counter(map(tuple, target.transform(kept).collect()))
        rejected += rejects.agg(F.sum("copies")).first()[0] or 0
    return found, rejected


def visible(spark, layout, feed, targets):
    found = releases.read_all_released(spark, layout, feed, targets)
    log = found.pop("error_log").count()
    return {name: Counter(map(tuple, rows.collect())) for name, rows in found.items()}, log


@pytest.mark.parametrize("feed_name", ["picture"])
def test_readers_see_a_day_in_all_tables_or_in_none(spark, march_dir, feed_name):
    feed = FEEDS[feed_name]
    targets = [t for t in TARGETS.values() if t.feed == feed_name]
    layout = run_layout(spark, "test_releases")
    assert visible(spark, layout, feed, targets) == ({t.name: Counter() for t in targets}, 0)
    base = stage(spark, base_frame(spark, march_dir, feed), f"{layout.root}/base")
    on = F.make_date(*STAMP_COLUMNS)
    day = base.groupBy(on.alias("day")).count().orderBy(F.desc("count"), "day").first()["day"]
    others = base.filter(on != F.lit(day))
    releases.write_release(spark, layout, feed, targets, others, "history")
    releases.publish_release(spark, layout, feed, "history", others.select(*STAMP_COLUMNS))
    before = expected(others, targets)
    assert visible(spark, layout, feed, targets) == before

    releases.write_release(spark, layout, feed, targets[:1], base.filter(on == F.lit(day)), "stopped")
    assert visible(spark, layout, feed, targets) == before
    for _ in range(2):
        releases.publish_day(spark, layout, feed, targets, base, day)
        assert visible(spark, layout, feed, targets) == expected(base, targets)

    releases.publish_day(spark, layout, feed, targets, others, day)  # the day has no rows any more
    assert visible(spark, layout, feed, targets) == before


def test_report_of_a_stopped_and_a_finished_run(spark, march_dir):
    found = {(r.state, r.table_name): r.row_count for r in releases.publish_busiest_day(spark, march_dir).collect()}
    base = base_frame(spark, march_dir, FEEDS["asteroid"])
    rows, rejected = expected(base, [t for t in TARGETS.values() if t.feed == "asteroid"])
    assert {name: found["published", name] for name in rows} == {name: content.total() for name, content in rows.items()}
    assert found["published", "error_log"] == rejected
    assert len(found) == 8 and found["stopped", "approach_typed"] < found["published", "approach_typed"]
