"""Vector codes against a plain version of the same training."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from layerflow.llm import vector_codes


def plain_codes(rows, parts, entries, rounds):
    """Codebooks and (code indexes, error) by id, by loops over Python integers."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for i in cut:
                members[nearest(cut[i][p], book)[1]].append(cut[i][p])
            books[p] = [[sum(c) // len(own) for c in zip(*own, strict=True)] if own else old for own, old in zip(members, book, strict=True)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return books, {i: ([at for _, at in f], sum(d for d, _ in f)) for i, f in found.items()}


def test_codes_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "OWNER_MEMBERS", 50)
    random = np.random.default_rng(3)
    vectors = [(int(i), [float(x) for x in np.round(v, 3)]) for i, v in zip(random.permutation(300), random.normal(0, 0.2, (300, 8)), strict=True)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(40)]
    odd = [(-5, None), (-4, [None] + [0.0] * 7), (-3, [float("nan")] * 8), (-2, [float("inf")] * 8), (-1, []), (-6, [1.0] * 4)]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(5)
    codebooks = vector_codes.train(frame, parts=4, entries=6, rounds=3)
    books, expected = plain_codes(vectors, 4, 6, 3)
    assert codebooks.tolist() == books
    found = {r.vec_id: (r.code, r.error) for r in vector_codes.encode(frame, codebooks).collect()}
    assert found == {i: ("".join(f"{at:02x}" for at in code), error) for i, (code, error) in expected.items()}
    flat = ",".join(str(x) for book in books for entry in book for x in entry)
    assert vector_codes.codebooks_digest(codebooks) == hashlib.sha256(flat.encode()).hexdigest()


def test_report_sums_errors_by_label(spark, tmp_path):
    vectors = [(i, [i * 0.01 * j for j in range(16)], label) for i, label in enumerate([1] * 80 + [None] * 20)]
    vectors += [(200, None, 1), (7, vectors[7][1], 1)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").selectExpr("*", "0 code", "'x' members")
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = vector_codes.vector_code_report(spark, str(tmp_path)).collect()
    labels = {i: label for i, _, label in vectors}
    assert sorted(r.vec_id for r in rows) == sorted([*range(100), 7])
    for r in rows:
        assert r.label_error == sum(o.error for o in rows if labels[o.vec_id] == labels[r.vec_id])


def test_no_usable_vectors(spark, tmp_path):
    frame = spark.createDataFrame([(1, None, 1), (2, [1.0], 1)], "vec_id long, embedding array<float>, label int")
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.vector_code_report(spark, str(tmp_path)).count() == 0


def test_huge_components_and_long_vectors(spark):
    rows = [(i, [3.0e38 if i == j else -3.0e38 for j in range(1600)]) for i in range(3)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    codes = vector_codes.encode(frame, vector_codes.train(frame, entries=4)).collect()
    assert {r.error for r in codes} == {0}
