"""Trained operators by held-out accuracy, and vectors against brute force."""

from __future__ import annotations

import numpy as np

from layerflow.llm import lattice, quality, toxicity, url_filter


def test_vectors_match_brute_force(spark):
    random = np.random.default_rng(5)
    base = random.standard_normal((60, 32))
    vectors = [*base, *(base + 0.05 * random.standard_normal(base.shape)), base[0], np.zeros(32), [float("nan")] * 32]
    labels = [i % 3 for i in range(60)] * 2 + [0, 0, 0]
    rows = [(i, [float(x) for x in v], label) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    rows += [(200, None, 0), (201, [float(x) for x in base[0]], None), (202, [], 0)]
    found = {r.vec_id: r for r in lattice.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors[:121]) / np.linalg.norm(np.array(vectors[:121]), axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (np.array(labels[:121])[:, None] == np.array(labels[:121]))
    assert [found[i].n_links for i in range(121)] == (close.sum(axis=1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in (121, 122, 200, 201, 202))


def test_vectors_around_the_threshold_and_in_blocks(spark, monkeypatch):
    """Groups whose pairs lie just above and below the threshold, compared whole and in several blocks."""
    random = np.random.default_rng(7)
    centres = np.repeat(random.standard_normal((12, 48)), 25, axis=0)
    vectors = centres + 0.1 * random.standard_normal(centres.shape)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.99
    assert 0.2 < close.sum() / (12 * 25 * 25) < 0.95
    component = np.arange(len(unit))
    for _ in range(25):
        component = np.where(close, component[None, :], len(unit)).min(axis=1)
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label string")
    for block in (lattice.BLOCK, 10):
        monkeypatch.setattr(lattice, "BLOCK", block)
        found = sorted(lattice.near_vectors(rows, 0.99).collect())
        assert [(r.n_links, r.component_id) for r in found] == list(zip(close.sum(axis=1) - 1, component, strict=True))


def test_toxic_texts_are_found_in_held_out_rows(spark, data_dir):
    scores = toxicity.toxicity_scores(spark, f"{data_dir}/sf0.1").filter("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").dropna().dropDuplicates(["doc_id"])
    counts = {(r.toxic, r.predicted): r["count"] for r in scores.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.65 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.02 * counts[0, 0]


def test_maximal_segments():
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0])
    assert toxicity.maximal_segments(scores) == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_quality_keeps_good_documents(spark, odd_dir):
    labels = spark.read.parquet(f"{odd_dir}/labels.parquet").dropna().dropDuplicates(["doc_id"])
    rows = quality.quality_report(spark, odd_dir).join(labels, "doc_id").groupBy("quality", "kept").count().collect()
    counts = {(r.quality, r.kept): r["count"] for r in rows}
    assert counts[1, True] >= 0.97 * (counts[1, True] + counts.get((1, False), 0))
    assert counts.get((0, True), 0) <= 0.1 * counts[0, False]


def test_url_rules_and_segmentation(spark):
    urls = ["https://A.example.org/es/1?x", "http://example.org/en/12", "https://x.com/fr/", "https://notorg/", None, "no address", "a://b.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    counts = spark.createDataFrame([("cheap", 5), ("pills", 5)], "word string, n long")
    found = {r.page_id: r for r in url_filter.judge(pages, counts, url_filter.RULES).collect()}
    assert (found[0].host, found[0].path, found[0].rule, found[0].verdict) == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert [found[i].rule for i in range(1, 7)] == ["example.org/en/1", "com/fr/", None, None, None, None]
    assert (found[4].host, found[5].path, found[6].host, found[6].path) == ("", "", "b.org", "")
    assert url_filter.segment("cheappills", {"cheap": 5, "pills": 5}, 11) == ["cheap", "pills"]


def test_host_names_are_split_into_rare_words_too(spark):
    texts = spark.createDataFrame([(" ".join(["often"] * 10_000),)] * 60 + [("cheap pills",)], "text string")
    counts = url_filter.word_counts(texts, "text")
    names = spark.createDataFrame([("cheappills",), ("2024",), ("oftencheap",)], "name string")
    found = {r.name: r.parts for r in url_filter.split_names(names, counts).collect()}
    assert found == {"cheappills": ["cheap", "pills"], "2024": ["<4 digits>"], "oftencheap": ["often", "cheap"]}
