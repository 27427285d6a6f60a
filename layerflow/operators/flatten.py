"""Parsing and reshaping of JSON payloads into flat, all-string rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from layerflow.functions import decode_body, parse_object

STAMP_COLUMNS = ("year", "month", "day")


def stamp_columns(day: Column | str) -> list[Column]:
    """``year``, ``month`` and ``day`` ints taken from a date column."""
    d = F.col(day) if isinstance(day, str) else day
    return [
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
    ]


def stamp_literal(run_date) -> list[Column]:
    """``year``, ``month`` and ``day`` of a fixed run date as int literals."""
    return [
        F.lit(run_date.year).cast("int").alias("year"),
        F.lit(run_date.month).cast("int").alias("month"),
        F.lit(run_date.day).cast("int").alias("day"),
    ]


def parse_payload(df: DataFrame, schema: DataType, body: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Replace the body by its parsed struct, ``payload``, keeping ``keep`` columns.

    The body may be bytes or text; it is decoded as UTF-8 first. A body that
    is not one well-formed JSON value gives a NULL struct.
    """
    return df.select(parse_object(decode_body(body), schema).alias("payload"), *keep)


def project_fields(df: DataFrame, fields: Mapping[str, str], keep: tuple[str | Column, ...] = ()) -> DataFrame:
    """One ``select`` lifting nested fields, given as ``{name: path}``, to columns."""
    return df.select(*[F.col(path).alias(name) for name, path in fields.items()], *keep)


def explode_nested(df: DataFrame, array_path: str, alias: str, keep: tuple[str | Column, ...]) -> DataFrame:
    """One row per element of an array; a NULL or empty array removes its row."""
    return df.select(F.explode(F.col(array_path)).alias(alias), *keep)
