"""Reports compared with plain-Python versions over the odd tables.

The odd tables hold NULL bodies, repeated rows, repeated keys and broken
JSON. Each expected result is computed row by row in Python from the same
Parquet files, independently of Spark.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from layerflow.plans import audits, layers, producer, records


def _reject_constant(name):
    raise ValueError(name)


def parse_object(body: bytes | None):
    if body is None:
        return None
    try:
        value = json.loads(body.decode("utf-8", "replace"), parse_constant=_reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def leaf(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, str)):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def stamp(day: dt.date):
    return (day.year, day.month, day.day)


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


PICTURE_FIELDS = ["date", "explanation", "hdurl", "media_type", "service_version", "title", "url"]


def python_base_picture(folder):
    out = Counter()
    for r in table(folder, "picture_messages"):
        obj = parse_object(r["value"]) or {}
        fields = [leaf(obj.get(f)) for f in PICTURE_FIELDS]
        out[tuple(fields + [fields[6], fields[2]]) + stamp(r["ingest_day"])] += 1
    return out


def python_base_asteroid(folder):
    out = Counter()
    for r in table(folder, "asteroid_pages"):
        obj = parse_object(r["value"])
        if not obj or not isinstance(obj.get("near_earth_objects"), list):
            continue
        for o in obj["near_earth_objects"]:
            if not isinstance(o, dict) or not isinstance(o.get("close_approach_data"), list):
                continue
            for a in o["close_approach_data"]:
                a = a if isinstance(a, dict) else {}
                row = (
                    leaf(o.get("id")),
                    leaf(a.get("close_approach_date")),
                    *[leaf(o.get(f)) for f in ["neo_reference_id", "name", "orbit_url", "absolute_magnitude_h",
                                                "is_potentially_hazardous_asteroid", "is_sentry_object"]],
                )
                out[row + stamp(r["ingest_day"])] += 1
    return out


@pytest.mark.parametrize("feed", ["picture", "asteroid"])
def test_base_tables(spark, odd_dir, feed):
    if feed == "picture":
        got, want = layers.base_picture(spark, odd_dir), python_base_picture(odd_dir)
    else:
        got, want = layers.base_asteroid(spark, odd_dir), python_base_asteroid(odd_dir)
    assert multiset(got) == want


def python_status(body):
    obj = parse_object(body)
    if obj is None:
        return "malformed"
    if "code" not in obj and "error" not in obj:
        return "ok"

    def number(v):
        try:
            return float(v)
        except (TypeError, ValueError):
            return None

    code = number(obj.get("code")) if not isinstance(obj.get("code"), bool) else None
    err = obj.get("error")
    err_code = err.get("code") if isinstance(err, dict) else None
    if code == 429 or (err_code is not None and "RATE" in leaf(err_code).upper()):
        return "rate_limited"
    if code == 413:
        return "too_large"
    return "bad_request"


def test_response_triage(spark, odd_dir):
    want = Counter()
    for name in ("picture_messages", "asteroid_pages"):
        for r in table(odd_dir, name):
            want[(r["topic"], r["topic_partition"], r["msg_offset"], r["ingest_day"], python_status(r["value"]))] += 1
    assert multiset(records.response_triage(spark, odd_dir)) == want


def test_payload_field_drift(spark, odd_dir):
    groups = defaultdict(list)
    for name in ("picture_messages", "asteroid_pages"):
        for r in table(odd_dir, name):
            obj = parse_object(r["value"])
            names = tuple(sorted(obj)) if obj is not None else None
            groups[(r["topic"], names)].append(r["ingest_day"])
    want = Counter({(t, n, len(d), min(d), max(d)): 1 for (t, n), d in groups.items()})
    got = Counter(
        (r.topic, tuple(r.field_names) if r.field_names is not None else None, r.records, r.first_ingest_day, r.last_ingest_day)
        for r in records.payload_field_drift(spark, odd_dir).collect()
    )
    assert got == want


def test_page_integrity(spark, odd_dir):
    want = Counter()
    for r in table(odd_dir, "asteroid_pages"):
        obj = parse_object(r["value"])
        if obj is None:
            continue
        ec = obj.get("element_count")
        declared = ec if isinstance(ec, int) and not isinstance(ec, bool) else None
        if isinstance(ec, str) and ec.strip().lstrip("+-").isdigit():
            declared = int(ec)
        neo = obj.get("near_earth_objects")
        count = len(neo) if isinstance(neo, list) else None
        if declared is None or count is None or declared != count:
            want[(r["topic_partition"], r["msg_offset"], r["ingest_day"], declared, count)] += 1
    assert multiset(records.page_integrity(spark, odd_dir)) == want


def test_dedup_and_volume(spark, odd_dir):
    recs = [dict(r, topic=r["topic"]) for n in ("picture_messages", "asteroid_pages") for r in table(odd_dir, n)]
    by_record = defaultdict(list)
    for r in recs:
        by_record[(r["topic"], r["topic_partition"], r["msg_offset"])].append(r)
    want = Counter()
    for key, rs in by_record.items():
        days = [r["ingest_day"] for r in rs]
        body = rs[0]["value"]
        want[key + (min(days), max(days), len(rs), None if body is None else body.decode("utf-8", "replace"))] += 1
    got = records.dedup_landing_records(spark, odd_dir).drop("published_at")
    assert multiset(got) == want

    volume = defaultdict(lambda: [0, set(), 0, 0, None])
    for r in recs:
        v = volume[(r["topic"], r["ingest_day"])]
        n = None if r["value"] is None else len(r["value"])
        v[0] += 1
        v[1].add((r["topic_partition"], r["msg_offset"]))
        v[2] += n is None
        v[3] += n or 0
        v[4] = n if v[4] is None else (max(v[4], n) if n is not None else v[4])
    want_volume = Counter({k + (v[0], len(v[1]), v[2], v[3], v[4]): 1 for k, v in volume.items()})
    assert multiset(records.ingest_volume_by_day(spark, odd_dir)) == want_volume


def test_request_outcomes(spark, odd_dir):
    want = {}
    for r in table(odd_dir, "api_responses"):
        s, rem = r["status_code"], r["ratelimit_remaining"]
        if s is None:
            outcome = "timeout"
        elif 200 <= s <= 299:
            outcome = "ok"
        elif s == 429 or (rem is not None and rem <= 0):
            outcome = "rate_limited"
        elif s == 413:
            outcome = "too_large"
        else:
            outcome = "bad_request"
        want[r["request_id"]] = (r["feed"].strip().lower(), s, outcome)
    got = {r.request_id: (r.feed, r.status_code, r.outcome) for r in producer.request_outcomes(spark, odd_dir).collect()}
    assert got == want


def test_history_ends_with_the_dashboard(spark, odd_dir):
    history = audits.media_recent_stats_history(spark, odd_dir).orderBy("run_date").collect()
    dashboard = layers.curate_media_recent_stats(spark, odd_dir).collect()
    assert tuple(history[-1])[1:] == tuple(dashboard[0])


def test_streamed_curate_equals_batch(spark, odd_dir):
    from layerflow.streaming import runs

    streamed = runs.stream_curate_approach_typed(spark, odd_dir)
    batch = layers.curated_frame(spark, odd_dir, "approach_typed")
    assert multiset(streamed) == multiset(batch)
