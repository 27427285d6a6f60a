"""Column expressions on small hand-made inputs, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from layerflow.functions import (
    decode_body,
    lenient_date,
    md5_uuid,
    object_members,
    parse_object,
    round_magnitude,
    serialize_record,
    strict_date,
    to_flag,
    to_int32,
    upper_text,
    url_file_name,
    word_count,
)
from layerflow.operators.triage import body_status
from layerflow.plans.feeds import PICTURE_PAYLOAD


def one_column(spark, values, expr, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(df.columns[0])).collect()]


def test_url_file_name(spark):
    got = one_column(spark, ["a/b.jpg?x=1", "a/b/", None, "plain"], url_file_name)
    assert got == ["b.jpg?x=1", "", None, "plain"]


def test_word_count_counts_spaces_only(spark):
    got = one_column(spark, ["", "a  b ", "a\nb", "a\tb c"], word_count)
    assert got == [1, 4, 1, 2]


def test_serialize_record_skips_nulls(spark):
    df = spark.createDataFrame([("a", None, "b", 7)], "x string, y string, z string, n int")
    assert df.select(serialize_record("x", "y", "z", "n")).first()[0] == "a;b;7"


def test_lenient_date(spark):
    values = ["2023", "2023-6-2", "2023-02-30", " 2024-03-05 ", "2024-3-5T10:00", "2024-03-05 10:00:00", "", "2024-03-05x", "24-1-1", "2024-03-05 a\nb"]
    got = one_column(spark, values, lenient_date)
    assert got == [
        dt.date(2023, 1, 1),
        dt.date(2023, 6, 2),
        None,
        dt.date(2024, 3, 5),
        dt.date(2024, 3, 5),
        dt.date(2024, 3, 5),
        None,
        None,
        None,
        dt.date(2024, 3, 5),
    ]


def test_strict_date(spark):
    assert one_column(spark, ["1900-01-01", "2023-6-2", "2177-12-31", None], strict_date) == [
        dt.date(1900, 1, 1),
        None,
        dt.date(2177, 12, 31),
        None,
    ]


def test_to_int32(spark):
    assert one_column(spark, [" 12 ", "x", "12.7", "3000000000", "02000433"], to_int32) == [12, None, None, None, 2000433]


def test_round_magnitude_rounds_the_float(spark):
    got = one_column(spark, ["10.25", "10.35", "10.45", "20.05", "n/a", "", "NaN"], round_magnitude)
    assert [None if g is None else round(g, 4) for g in got] == [10.3, 10.4, 10.4, 20.0, None, None, None]


def test_to_flag(spark):
    values = ["yes", " T ", "maybe", "FALSE", "0", "Y", None]
    assert one_column(spark, values, to_flag) == [True, True, None, False, False, True, None]


def test_md5_uuid(spark):
    got = one_column(spark, ["2000433", "02000433", None], md5_uuid)
    assert got == ["f5c27cfc-5920-7584-8f06-87723b4748a3", "e48fcfd6-57d2-77e1-82f2-5f9fe214ee3d", None]


def test_upper_text_full_case_mapping(spark):
    assert one_column(spark, ["straße", "Galactic Cirrus"], upper_text) == ["STRASSE", "GALACTIC CIRRUS"]


def test_decode_body_replaces_invalid_bytes(spark):
    # A body with a byte that is not valid UTF-8, corrupted on purpose for the test.
    got = one_column(spark, [bytearray(b"ab\xffcd"), None], decode_body, "b binary")
    assert got == ["ab�cd", None]


def test_parse_object_is_strict(spark):
    # Truncated, trailing-junk and otherwise broken bodies, made up for the test.
    bodies = ["{bad", '[{"date":"x"}]', "", '{"date":"a"} junk', '{"date":"a"},{"date":"b"}', "{'date':'q'}", '{"date": 10.40, "title": true}']
    got = one_column(spark, bodies, lambda c: parse_object(c, PICTURE_PAYLOAD))
    assert [None if g is None else (g.date, g.title) for g in got] == [
        None,
        None,
        None,
        None,
        None,
        None,
        ("10.4", "true"),
    ]


def test_object_members_keeps_null_members(spark):
    got = one_column(spark, ['{"code": null}', "null", '"s"', "[1]"], object_members)
    assert got == [{"code": None}, None, None, None]


def test_body_status(spark):
    # Error bodies below are made up for the test.
    bodies = [
        '{"code": 429, "msg": "x"}',
        '{"code": "413"}',
        '{"code": 400, "msg": "bad"}',
        '{"error": {"code": "OVER_RATE_LIMIT"}}',
        '{"error": "nope"}',
        "{bad",
        None,
        '{"date": "2024-01-01", "title": "t"}',
    ]
    got = one_column(spark, bodies, body_status)
    assert got == ["rate_limited", "too_large", "bad_request", "rate_limited", "bad_request", "malformed", "malformed", "ok"]


@pytest.mark.parametrize("column", ["value"])
def test_expressions_stay_in_the_jvm(spark, column):
    df = spark.createDataFrame([("{}",)], f"{column} string")
    plan = df.select(body_status(column), lenient_date(column), md5_uuid(column))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
