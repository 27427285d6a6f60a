"""Outputs written as JSON parse back to exactly the rows they came from."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pyarrow.parquet as pq

from layerflow.operators.quality import expand_copies, quality_chain
from layerflow.plans import layers
from layerflow.plans.feeds import FEEDS, TARGETS
from layerflow.streaming import runs


def _instant(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc)


def test_publish_table_json_round_trip(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/api_responses.parquet").to_pylist()
    want = Counter()
    for r in rows:
        r = dict(r)
        r["requested_at"] = r["requested_at"].astimezone(dt.timezone.utc)
        want[tuple(sorted(r.items()))] += 1
    got = Counter()
    for m in runs.publish_table_json(spark, odd_dir).collect():
        obj = json.loads(bytes(m.value).decode("utf-8"))
        obj["requested_at"] = _instant(obj["requested_at"])
        got[tuple(sorted(obj.items()))] += 1
    assert got == want


def test_error_log_json_round_trip(spark, odd_dir):
    log = layers.error_log_json(spark, odd_dir).collect()
    for name, spec in TARGETS.items():
        feed = FEEDS[spec.feed]
        _, rejects = quality_chain(layers.base_frame(spark, odd_dir, feed), spec.mandatory)
        want = Counter(
            tuple(r) for r in expand_copies(rejects).select(*feed.base_columns, "error_type").collect()
        )
        got = Counter()
        for r in log:
            if r.target != name:
                continue
            obj = json.loads(r.original_record)
            assert set(obj) == set(feed.base_columns)
            got[tuple(obj[c] for c in feed.base_columns) + (r.error_type,)] += 1
        assert got == want, name
