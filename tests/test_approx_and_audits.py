"""Approximate reports within their stated error, audits against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from layerflow.plans import audits, layers, producer, records
from layerflow.plans.feeds import FEEDS, TARGETS

from test_against_python import python_base_asteroid, python_base_picture, python_status


def within_rank(values, got, q):
    """True when ``got`` is a value whose rank lies within 0.01 n of ceil(q n)."""
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    lo = sum(v < got for v in s) + 1
    hi = sum(v <= got for v in s)
    return got in s and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_latency_percentiles_within_rank_error(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/api_responses.parquet").to_pylist()
    by_id = {r["request_id"]: r for r in rows}
    groups = defaultdict(list)
    for r in by_id.values():
        month = r["requested_at"].astimezone(dt.timezone.utc).strftime("%Y-%m")
        groups[(r["feed"].strip().lower(), month)].append(r["elapsed_ms"])
    got = producer.request_latency_percentiles(spark, small_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.feed, r.month)]
        assert r.requests == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert within_rank(values, v, q), (r.feed, r.month, q)


def test_distinct_objects_within_five_percent(spark, odd_dir):
    exact = defaultdict(set)
    rows = Counter()
    for row, n in python_base_asteroid(odd_dir).items():
        month = f"{row[8]:04d}-{row[9]:02d}"
        rows[month] += n
        if row[0] is not None:
            exact[month].add(row[0])
    for r in audits.approx_distinct_objects_by_month(spark, odd_dir).collect():
        assert r.approach_rows == rows[r.month]
        assert abs(r.objects - len(exact[r.month])) <= 0.05 * len(exact[r.month])


def test_word_quantiles_within_rank_error(spark, odd_dir):
    typed = layers.curated_frame(spark, odd_dir, "media_typed").collect()
    groups = defaultdict(list)
    for r in typed:
        if r.explanation is not None:
            groups[r.media_type].append(r.explanation.count(" ") + 1)
    for r in audits.approx_explanation_word_quantiles(spark, odd_dir).collect():
        values = groups[r.media_type]
        assert r.records == len(values)
        assert within_rank(values, r.p50, 0.5) and within_rank(values, r.p90, 0.9)


# Typing rules in plain Python, for the audits below.
def py_int32(s):
    t = s.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def py_strict_date(s):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def py_lenient_date(s):
    m = re.fullmatch(r"\s*([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?\s*", s, re.S)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1))
    except ValueError:
        return None


def py_float(s):
    try:
        v = float(s.strip())
    except ValueError:
        return None
    return None if math.isnan(v) else v


def py_flag(s):
    t = s.strip().lower()
    return True if t in {"true", "t", "yes", "y", "1"} else False if t in {"false", "f", "no", "n", "0"} else None


RULES = {"date": None, "id": py_int32, "neo_reference_id": py_int32, "absolute_magnitude_h": py_float,
         "is_potentially_hazardous_asteroid": py_flag, "is_sentry_object": py_flag}


def test_cast_loss_audit(spark, odd_dir):
    bases = {"picture": python_base_picture(odd_dir), "asteroid": python_base_asteroid(odd_dir)}
    columns = {f: list(FEEDS[f].base_columns) for f in FEEDS}
    want = {}
    for target, column, source, _ in audits.CAST_CHECKS:
        spec = TARGETS[target]
        cols = columns[spec.feed]
        rule = RULES[source] if source != "date" else (py_lenient_date if target == "media_typed" else py_strict_date)
        lost = 0
        for row in bases[spec.feed]:  # one kept row per distinct row
            values = dict(zip(cols, row))
            if any(values[m] is None for m in spec.mandatory):
                continue
            if values[source] is not None and rule(values[source]) is None:
                lost += 1
        want[(target, column)] = lost
    got = {(r.target, r.column_name): r.rows_lost for r in audits.cast_loss_audit(spark, odd_dir).collect()}
    assert got == want


def test_key_audit_approach_typed(spark, odd_dir):
    cols = list(FEEDS["asteroid"].base_columns)
    keys = Counter()
    for row in python_base_asteroid(odd_dir):
        v = dict(zip(cols, row))
        if v["id"] is None or v["date"] is None or v["name"] is None:
            continue
        keys[(py_int32(v["id"]), py_strict_date(v["date"]))] += 1
    want = {k: n for k, n in keys.items() if n > 1 or None in k}
    got = {(r.id, r.date): r.n for r in audits.key_audit_approach_typed(spark, odd_dir).collect()}
    assert got == want


def test_feed_health_daily(spark, odd_dir):
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    base_days = Counter()
    for row, n in python_base_picture(odd_dir).items():
        base_days[("feeds.picture.v1", dt.date(*row[9:12]))] += n
    for row, n in python_base_asteroid(odd_dir).items():
        base_days[("feeds.asteroid.v1", dt.date(*row[8:11]))] += n
    for name in ("picture_messages", "asteroid_pages"):
        for r in pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist():
            w = want[(r["topic"], r["ingest_day"])]
            status = python_status(r["value"])
            w[0] += 1
            w[1] += status == "ok"
            w[2] += status == "malformed"
            w[3] += status not in ("ok", "malformed")
    got = {(r.topic, r.ingest_day): [r.records, r.ok, r.malformed, r.failed, r.base_rows]
           for r in records.feed_health_daily(spark, odd_dir).collect()}
    for key, w in want.items():
        w[4] = base_days.get(key, 0)
    assert got == {k: v for k, v in want.items()}
