"""Table versions against ``exceptAll``, and missing offset ranges against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from layerflow.functions import round_magnitude_text
from layerflow.operators.compare import table_diff
from layerflow.plans import changes, gaps
from layerflow.plans.layers import curated_frame
from layerflow.sources.messages import RECORD_SCHEMA, read_records


def rows_of(diff):
    return Counter({(r.change, *tuple(r)[2:]): r.copies for r in diff.collect()})


@pytest.mark.parametrize("within", [[], ["day"], ["day", "a"]])
def test_diff_equals_except_all_both_ways(spark, within):
    choice = random.Random(4)

    def version(n):
        rows = [(choice.choice([1, 2, None]), choice.choice(["x", "y", "", None]), choice.choice([1.5, None])) for _ in range(n)]
        return rows + [(9, "same", 0.0)] * 3

    first, second = version(60), version(70)
    old, new = (spark.createDataFrame(rows, "day int, a string, b double") for rows in (first, second))
    expected = Counter()
    for name, more, less in (("added", new, old), ("removed", old, new)):
        expected += Counter((name, *row) for row in map(tuple, more.exceptAll(less).collect()))
    assert rows_of(table_diff(old, new, within)) == expected
    assert table_diff(old, old.select("b", "a", "day"), within).count() == 0
    swapped = Counter({({"added": "removed", "removed": "added"}[c], *row): n for (c, *row), n in expected.items()})
    assert rows_of(table_diff(new, old, within)) == swapped


def test_rows_that_differ_only_in_which_column_is_null(spark):
    old = spark.createDataFrame([(1, "x", None)], "day int, a string, b string")
    assert table_diff(old, spark.createDataFrame([(1, None, "x")], old.schema), ["day"]).count() == 2


def test_magnitudes_are_rounded_as_written(spark, march_dir):
    texts = ["10.45", "21.4", "-0.05", " 3.25 ", "1e1", "123456789.25", "n/a", "", None, "21.449999999999999999"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(round_magnitude_text("t")).collect()]
    want = [float(Decimal(t.strip()).quantize(Decimal("0.1"), ROUND_HALF_UP)) if t and t != "n/a" else None for t in texts]
    assert [g if g is None else pytest.approx(g, rel=1e-6) for g in got] == want
    old = curated_frame(spark, march_dir, "approach_typed")
    diff = changes.magnitude_rule_diff(spark, march_dir)
    assert diff.count() > 0
    back = old.exceptAll(_copies(diff, "removed")).unionByName(_copies(diff, "added"))
    assert old.count() == back.count() and table_diff(old, back).exceptAll(diff).count() == 0


def _copies(diff, change):
    return diff.filter(F.col("change") == change).withColumn("n", F.explode(F.sequence(F.lit(1), "copies"))).drop("n", "change", "copies")


def plain_gaps(records):
    landed = {}
    for topic, partition, offset, day in records:
        own = landed.setdefault((topic, partition), {})
        own[offset] = min(day, own.get(offset, day))
    found = []
    for key, own in landed.items():
        since, missing = None, []
        for offset in range(max(own), min(own) - 1, -1):
            day = own.get(offset)
            if since is not None and (day is None or day > since):
                missing.append((offset, since, day))
            since = day if since is None else min(since, day or since)
        for offset, *days in reversed(missing):
            if found and found[-1][:2] == list(key) and found[-1][3] == offset - 1 and found[-1][4:] == days:
                found[-1][3] = offset
            else:
                found.append([*key, offset, offset, *days])
    return sorted((t, p, a, b, b - a + 1, *days) for t, p, a, b, *days in found)


@pytest.mark.parametrize("span", [5, 16, 1_000_000])
def test_gaps_match_a_plain_version(spark, span):
    choice = random.Random(span)
    rows = []
    for partition in range(3):
        for offset in range(4_000_000_000, 4_000_000_150):
            if choice.random() < 0.8 and not 40 < offset % 100 < 55:
                day = dt.date(2024, 1, 1) + dt.timedelta(days=(offset % 1000) // 20 + choice.choice([0, 0, 0, 5, 5]))
                rows += [("t", partition, offset, day)] * choice.choice([1, 1, 2])
    rows.append(("alone", 0, 7, dt.date(2024, 1, 1)))
    choice.shuffle(rows)
    records = spark.createDataFrame([(o, p, t, None, d, None) for t, p, o, d in rows], RECORD_SCHEMA)
    found = sorted((tuple(r) for r in gaps.missing_ranges(records, span).collect()), key=str)
    assert found == sorted(plain_gaps(rows), key=str)


def test_gaps_of_the_feeds(spark, odd_dir):
    rows = []
    for table in ("picture_messages", "asteroid_pages"):
        rows += map(tuple, read_records(spark, odd_dir, table).select("topic", "topic_partition", "msg_offset", "ingest_day").collect())
    found = sorted((tuple(r) for r in gaps.offset_gaps(spark, odd_dir).collect()), key=str)
    assert found == sorted(plain_gaps(rows), key=str)
