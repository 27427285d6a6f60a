"""Replaying rejects equals a fresh run under the relaxed rule."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest

from layerflow.plans import replay
from layerflow.plans.feeds import ASTEROID, TARGETS
from layerflow.plans.layers import base_frame, create_error_log, curate_all_history, last_ingest_day
from layerflow.sources.tables import run_layout

TARGET = TARGETS["approach_typed"]
RELAXED = replace(TARGET, mandatory=("id",))


def curated(spark, folder, target):
    """Table and error log after a run of ``target`` over all ingest days."""
    layout = run_layout(spark, "test_replay")
    create_error_log(spark, layout)
    day = last_ingest_day(spark, folder, [ASTEROID])
    curate_all_history(spark, layout, base_frame(spark, folder, ASTEROID), ASTEROID, [target], day, "the team's owner", "json")
    return layout


def content(spark, layout):
    return [Counter(map(tuple, spark.table(layout.table(*t)).collect())) for t in (("curated", "approach_typed"), ("error", "error_log"))]


def test_replay_equals_a_run_under_the_relaxed_rule(spark, march_dir, monkeypatch):
    layout = curated(spark, march_dir, TARGET)
    before = content(spark, layout)
    wanted = content(spark, curated(spark, march_dir, RELAXED))

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:  # stops before anything but the plan is written
        broken.setattr(replay, "replace_listed_days", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            replay.replay_rejects(spark, layout, RELAXED, "relaxed", "the team's owner")
    assert content(spark, layout) == before
    added = Counter(map(tuple, replay.replay_rejects(spark, layout, RELAXED, "relaxed", "the team's owner").collect()))
    assert added and content(spark, layout) == wanted and wanted[0] == before[0] + added
    replay.replay_rejects(spark, layout, RELAXED, "relaxed", "the team's owner")
    assert content(spark, layout) == wanted
    assert replay.replay_rejects(spark, layout, RELAXED, "once more", "the team's owner").count() == 0
    assert content(spark, layout) == wanted
