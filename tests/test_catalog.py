"""Current pictures, missing dates, asteroid versions, watch list and outages against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from layerflow.plans import audits, catalog, layers, producer

from test_against_python import PICTURE_FIELDS, leaf, parse_object, table
from test_approx_and_audits import py_flag, py_lenient_date, py_strict_date

ORDER = ("topic", "topic_partition", "msg_offset", "ingest_day")


@pytest.fixture(params=["odd", "small"])
def folder(request, odd_dir, small_dir):
    return odd_dir if request.param == "odd" else small_dir


def naive(ts):
    return ts.replace(tzinfo=None) if ts is not None else None


def pictures(folder):
    for r in table(folder, "picture_messages"):
        fields = {f: leaf((parse_object(r["value"]) or {}).get(f)) for f in PICTURE_FIELDS}
        day = py_lenient_date(fields["date"] or "")
        if day is not None:
            yield day, r, fields


def test_picture_calendar_keeps_the_last_record_of_each_date(spark, folder):
    best = {}
    for day, r, fields in pictures(folder):
        rank = (r["published_at"], *[r[c] for c in ORDER])
        if day not in best or rank > best[day][0]:
            best[day] = (rank, fields)
    got = catalog.picture_calendar(spark, folder).collect()
    assert len(got) == len(best)
    for row in got:
        rank, fields = best[row.date]
        assert naive(row.published_at) == naive(rank[0])
        assert (row.explanation, row.url, row.hdurl) == (fields["explanation"], fields["url"], fields["hdurl"])


def test_refetch_ranges_cover_exactly_the_missing_dates(spark, folder):
    covered = {day for day, _, _ in pictures(folder)}
    span = range((max(covered) - min(covered)).days + 1)
    missing = {min(covered) + dt.timedelta(d) for d in span} - covered
    listed = []
    for r in catalog.picture_refetch_ranges(spark, folder).collect():
        assert r.days == (r.last_day - r.first_day).days + 1
        assert r.first_day - dt.timedelta(1) in covered and r.last_day + dt.timedelta(1) in covered
        listed += [r.first_day + dt.timedelta(d) for d in range(r.days)]
    assert len(listed) == len(set(listed)) and set(listed) == missing


def objects(folder):
    for r in table(folder, "asteroid_pages"):
        page = (parse_object(r["value"]) or {}).get("near_earth_objects")
        for position, o in enumerate(page if isinstance(page, list) else []):
            if isinstance(o, dict) and o.get("id") is not None:
                yield r, position, o


def test_asteroid_versions(spark, folder):
    names = catalog.ASTEROID_OBJECT_FIELDS[1:]
    by_id = defaultdict(dict)
    for r, position, o in objects(folder):
        rank = (*[r[c] for c in ORDER], position)
        at = by_id[leaf(o["id"])]
        if r["published_at"] not in at or rank > at[r["published_at"]][0]:
            at[r["published_at"]] = (rank, tuple(leaf(o.get(n)) for n in names))
    want = set()
    for key, at in by_id.items():
        runs = []
        for when in sorted(at):
            if not runs or runs[-1][1] != at[when][1]:
                runs.append((when, at[when][1]))
        ends = [naive(w) for w, _ in runs[1:]] + [None]
        want |= {(key, naive(when), end, *state) for (when, state), end in zip(runs, ends)}
    got = [(r[0], naive(r[1]), naive(r[2]), *r[3:]) for r in catalog.asteroid_catalog_history(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_next_hazard_approaches(spark, folder):
    today = max(r["ingest_day"] for r in table(folder, "asteroid_pages"))
    unknown = float("inf")
    best = {}
    for _, _, o in objects(folder):
        if not py_flag(leaf(o.get("is_potentially_hazardous_asteroid")) or ""):
            continue
        for a in o.get("close_approach_data") or []:
            day = py_strict_date(leaf(a.get("close_approach_date")) or "")
            if a.get("orbiting_body") != "Earth" or day is None or day < today:
                continue
            miss = (a.get("miss_distance") or {}).get("kilometers")
            speed = (a.get("relative_velocity") or {}).get("kilometers_per_second")
            rank = (day, unknown if miss is None else float(miss), unknown if speed is None else float(speed))
            best[leaf(o["id"])] = min(rank, best.get(leaf(o["id"]), rank))
    got = {
        r.id: (r.next_date, unknown if r.miss_km is None else r.miss_km, unknown if r.speed_kms is None else r.speed_kms)
        for r in catalog.next_hazard_approaches(spark, folder).collect()
    }
    assert got == best


def test_producer_outages(spark, folder):
    by_feed = defaultdict(list)
    for r in producer.request_outcomes(spark, folder).collect():
        by_feed[r.feed].append((r.requested_at, r.request_id, r.outcome == "ok"))
    want = set()
    for feed, requests in by_feed.items():
        start, failures = None, 0
        for at, request, ok in sorted(requests):
            if ok and failures:
                want.add((feed, start[1], start[0], at, failures))
                failures = 0
            elif not ok:
                start = start if failures else (at, request)
                failures += 1
        if failures:
            want.add((feed, start[1], start[0], None, failures))
    got = [tuple(r) for r in producer.producer_outages(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_recent_stats_history_equals_the_dashboard_of_each_day(spark, odd_dir):
    """Three days of the history against the dashboard over the rows known by then."""
    history = {r.run_date: tuple(r)[1:] for r in audits.media_recent_stats_history(spark, odd_dir).collect()}
    days = sorted(history)
    kept = layers.kept_frame(spark, odd_dir, layers.TARGETS["media_recent_stats"])
    for day in (days[0], days[len(days) // 2], days[-1]):
        known = kept.filter(f"make_date(year, month, day) <= date'{day}'")
        (row,) = layers.TARGETS["media_recent_stats"].transform(known).collect()
        assert tuple(row) == history[day]
