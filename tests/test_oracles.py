"""Reports compared with plain SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest

from layerflow.plans import producer, records

TABLES = ("picture_messages", "asteroid_pages", "api_responses")


def normalise(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def duck(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return Counter(tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall())


def spark_rows(df) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in df.collect())


CASES = [
    (producer.request_outcomes, producer.REQUEST_OUTCOMES_SQL),
    (producer.rate_limit_daily, producer.RATE_LIMIT_DAILY_SQL),
    (records.message_lateness, records.MESSAGE_LATENESS_SQL),
    (records.ingest_volume_by_day, records.INGEST_VOLUME_BY_DAY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_query_matches_sql(spark, small_dir, odd_dir, folder, query, sql):
    path = small_dir if folder == "small" else odd_dir
    assert spark_rows(query(spark, path)) == duck(path, sql)
