"""Exact copies against a plain grouping by text."""

from __future__ import annotations

import hashlib

import duckdb
import pytest

from layerflow.llm import exact_copies


def plain(rows, largest):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    best = {t: (max if largest else min)([i for i in ids if i is not None], default=None) for t, ids in groups.items()}
    return sorted(
        ((i, best[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows), key=str
    )


@pytest.mark.parametrize("largest", [True, False])
@pytest.mark.parametrize(("partitions", "fan_in"), [(1, 16), (7, 2), (40, 16)])
def test_copies_match_a_plain_grouping(spark, largest, partitions, fan_in):
    rows = [(i, "the same text" if i % 3 == 0 else f"text {i % 70}") for i in range(400)]
    rows += [(500, None), (501, ""), (None, ""), (None, "no id"), (None, "no id"), (502, " the same text"), (503, "long " * 300_000)]
    rows += [(3, "the same text"), (600, "twice"), (600, "twice"), (601, "The same text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 run", "1 row", "2 keep_id").repartition(partitions)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = exact_copies.exact_copies(docs, largest, fan_in).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == plain(rows, largest)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({text or "" for _, text in rows})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_no_documents(spark):
    assert exact_copies.exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_report_matches_sql(spark, odd_dir):
    tables = duckdb.connect()
    tables.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{odd_dir}/documents.parquet')")
    expected = tables.execute(exact_copies.LARGEST_ID_STAYS_SQL).fetchall()
    assert sorted(map(tuple, exact_copies.exact_copy_report(spark, odd_dir).collect())) == sorted(expected)
