"""Typing expressions agree with literal Python renderings of their rules."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from layerflow.functions import lenient_date, strict_date, to_flag, to_int32

from test_approx_and_audits import py_flag, py_int32, py_lenient_date, py_strict_date

date_like = st.one_of(
    st.text(alphabet="0123456789- T:x", max_size=16),
    st.builds(
        lambda y, m, d, sep, tail: f"{y}{sep}{m}{sep}{d}{tail}",
        st.integers(1000, 9999).map(str),
        st.integers(0, 13).map(lambda v: str(v).zfill(2) if v % 2 else str(v)),
        st.integers(0, 32).map(lambda v: str(v).zfill(2) if v % 3 else str(v)),
        st.sampled_from(["-", "-", "/", ""]),
        st.sampled_from(["", " ", "T10:00", " 12:00:00", "x", "  "]),
    ),
)
int_like = st.one_of(
    st.text(alphabet="0123456789+- .e", max_size=12),
    st.integers(-(2**33), 2**33).map(str),
    st.integers(-(2**33), 2**33).map(lambda v: f" 0{abs(v)} "),
)
flag_like = st.one_of(
    st.sampled_from(["true", "t", "yes", "y", "1", "false", "f", "no", "n", "0", "maybe", "2", "on", ""]),
    st.text(alphabet="tTrRuUeEfFaAlLsSyYnNoO01 ", max_size=6),
)


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr("s")).collect()]


SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(date_like, min_size=50, max_size=200))
def test_lenient_date_rule(spark, values):
    assert spark_values(spark, values, lenient_date) == [py_lenient_date(v) for v in values]


@SETTINGS
@given(st.lists(date_like, min_size=50, max_size=200))
def test_strict_date_rule(spark, values):
    assert spark_values(spark, values, strict_date) == [py_strict_date(v) for v in values]


@SETTINGS
@given(st.lists(int_like, min_size=50, max_size=200))
def test_int32_rule(spark, values):
    assert spark_values(spark, values, to_int32) == [py_int32(v) for v in values]


@SETTINGS
@given(st.lists(flag_like, min_size=50, max_size=200))
def test_flag_rule(spark, values):
    assert spark_values(spark, values, to_flag) == [py_flag(v) for v in values]
