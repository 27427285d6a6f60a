"""Quality checks, transforms and flattening on small inputs built here."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layerflow.operators.quality import (
    COPIES,
    check_groups,
    copy_groups,
    duplicate_split,
    expand_copies,
    key_audit,
    mandatory_split,
    quality_chain,
)
from layerflow.plans.feeds import (
    PICTURE_BASE_COLUMNS,
    flatten_asteroid,
    flatten_picture,
    hazard_dashboard,
    media_recent_stats,
    media_typed,
)

ROW = "a string, b string, year int, month int, day int"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_empty_string_is_not_missing(spark):
    df = spark.createDataFrame([("", "x", 2024, 1, 1), (None, "x", 2024, 1, 1)], ROW)
    kept, missing = mandatory_split(df, ["a"])
    assert rows(kept) == Counter({("", "x", 2024, 1, 1): 1})
    assert missing.count() == 1


def test_duplicates_keep_one_copy_per_stamp(spark):
    df = spark.createDataFrame(
        [("p", "x", 2024, 1, 1)] * 3 + [("p", "x", 2024, 1, 2)], ROW
    )
    kept, surplus = duplicate_split(df)
    assert kept.count() == 2
    assert rows(surplus) == Counter({("p", "x", 2024, 1, 1): 2})


def test_missing_copies_are_not_duplicates(spark):
    df = spark.createDataFrame([(None, "x", 2024, 1, 1)] * 2, ROW)
    kept, rejects = quality_chain(df, ["a"])
    expanded = expand_copies(rejects).groupBy("error_type").count().collect()
    assert kept.count() == 0
    assert {r[0]: r[1] for r in expanded} == {"missing_mandatory": 2}


def test_expand_copies_splits_large_groups(spark):
    df = spark.createDataFrame([("hot", 25), ("cold", 3), ("none", 0)], "k string, copies long")
    out = expand_copies(df, COPIES, chunk_rows=4).select("k")
    assert rows(out) == Counter({("hot",): 25, ("cold",): 3})


values = st.sampled_from([None, "", "a", "b", "a b"])
row = st.tuples(values, values, st.integers(1, 2))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=25))
def test_chain_conserves_rows_and_matches_except_all(spark, data):
    df = spark.createDataFrame([(a, b, 2024, 1, d) for a, b, d in data], ROW).repartition(3)
    kept, rejects = quality_chain(df, ["a"])
    errors = expand_copies(rejects)
    assert kept.count() + errors.count() == len(data)
    # definition by subtraction: missing rows, then the surplus of the rest
    missing = df.filter(F.col("a").isNull())
    rest = df.exceptAll(missing)
    distinct = rest.distinct()
    surplus = rest.exceptAll(distinct)
    assert rows(kept) == rows(distinct)
    got_missing = errors.filter("error_type = 'missing_mandatory'").drop("error_type", COPIES)
    got_surplus = errors.filter("error_type = 'duplicate'").drop("error_type", COPIES)
    assert rows(got_missing) == rows(missing)
    assert rows(got_surplus) == rows(surplus)


def test_key_audit_reports_repeats_and_nulls(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "y")], "id int, d string")
    assert rows(key_audit(df, ["id", "d"])) == Counter({(1, "x", 2): 1, (2, None, 1): 1})


def test_flatten_and_type_one_picture_record(spark):
    body = json.dumps(
        {
            "date": "2023-06-22",
            "explanation": "Lorem Ipsum is important!",
            "hdurl": "https://img.example.org/image/2306/lorem.jpg",
            "media_type": "image",
            "service_version": "v1",
            "title": "Galactic Cirrus: Lorem Ipsum",
            "url": "https://img.example.org/image/2306/lorem1024.jpg",
        }
    )
    landed = spark.createDataFrame([(body, dt.date(2023, 7, 25))], "value string, ingest_day date")
    base = flatten_picture(landed)
    assert tuple(base.columns) == PICTURE_BASE_COLUMNS
    typed = media_typed(base).first()
    assert typed.date == dt.date(2023, 6, 22)
    assert typed.title == "GALACTIC CIRRUS: LOREM IPSUM"
    assert (typed.file_name, typed.hd_file_name) == ("lorem1024.jpg", "lorem.jpg")
    assert (typed.year, typed.month, typed.day) == (2023, 7, 25)


def test_flatten_picture_error_and_bad_bodies(spark):
    # API error body and broken bodies, made up for the test.
    bodies = ['{"code": 400, "msg": "bad", "service_version": "v1"}', "{bad", None, "[1,2]"]
    landed = spark.createDataFrame([(b, dt.date(2024, 1, 1)) for b in bodies], "value string, ingest_day date")
    got = [(r.date, r.service_version) for r in flatten_picture(landed).collect()]
    assert got == [(None, "v1"), (None, None), (None, None), (None, None)]


def test_flatten_asteroid_drops_empty_and_null_arrays(spark):
    page = {
        "near_earth_objects": [
            {"id": "1", "close_approach_data": [{"close_approach_date": "2024-01-01"}, {"close_approach_date": "2024-02-01"}]},
            {"id": "2", "close_approach_data": []},
            {"id": "3", "close_approach_data": None},
            {"id": "4"},
        ]
    }
    landed = spark.createDataFrame(
        [(json.dumps(page), dt.date(2024, 1, 1)), ('{"near_earth_objects": null}', dt.date(2024, 1, 1))],
        "value string, ingest_day date",
    )
    got = [(r.id, r.date) for r in flatten_asteroid(landed).collect()]
    assert sorted(got) == [("1", "2024-01-01"), ("1", "2024-02-01")]


def test_recent_stats_empty_and_tie_break(spark):
    cols = "date string, title string, explanation string"
    empty = spark.createDataFrame([], cols)
    assert media_recent_stats(empty).count() == 0
    same_day = [("2024-01-01", t, e) for t, e in [("b", "one"), ("a", "one two"), ("c", "x x x"), ("a", "a"), ("d", "y"), ("e", "z z z z z z")]]
    r = media_recent_stats(spark.createDataFrame(same_day, cols)).first()
    # the five chosen by title then explanation leave out title "e"
    assert (r.explanation_count_min, r.explanation_count_max, r.explanation_count_average) == (1, 3, 1)
    assert (r.title_count_min, r.title_count_max, r.title_count_average) == (1, 1, 1)


def test_hazard_dashboard_repeats_per_approach(spark):
    page = {
        "near_earth_objects": [
            {
                "id": "7",
                "neo_reference_id": "7",
                "is_potentially_hazardous_asteroid": True,
                "close_approach_data": [{"close_approach_date": f"2024-01-0{i}"} for i in range(1, 8)],
            }
        ]
    }
    landed = spark.createDataFrame([(json.dumps(page), dt.date(2024, 1, 1))], "value string, ingest_day date")
    kept, _ = check_groups(copy_groups(flatten_asteroid(landed)), ["neo_reference_id"])
    out = hazard_dashboard(kept).collect()
    assert len(out) == 7 and len(set(out)) == 1
