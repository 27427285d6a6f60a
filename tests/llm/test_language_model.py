"""Scores of the interpolated language model against a version in plain Python."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from layerflow.llm import language_model

START, END = "<start>", "<end>"


def tokens(text):
    lowered = re.sub("[A-Z]", lambda letter: letter.group().lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0d]+", lowered), END]


def estimates_by_weight(weights, values):
    return sum(weight * value for weight, value in zip(weights, values, strict=True))


def learned_weights(events):
    """Weights per level from (level, estimates, times), by expectation-maximisation."""
    weights = defaultdict(lambda: [1 / 3] * 3)
    for _ in range(50):
        sums = defaultdict(lambda: [0.1] * 3)
        for level, values, times in events:
            total = estimates_by_weight(weights[level], values)
            sums[level] = [s + times * w * v / total for s, w, v in zip(sums[level], weights[level], values, strict=True)]
        weights = defaultdict(lambda: [1 / 3] * 3, {level: [s / sum(own) for s in own] for level, own in sums.items()})
    pair, single, uniform = weights[0]
    weights[0] = [0, single / (single + uniform), uniform / (single + uniform)]
    return weights


def rounded(share):
    return 2 ** (round(math.log2(share) * language_model.STEPS) / language_model.STEPS) if share else 0.0


def plain_scores(texts, fitting):
    """log10 probability of each text; ids in ``fitting`` serve to learn the weights."""
    singles, pairs = (Counter(), Counter()), (Counter(), Counter())
    for doc_id, text in texts.items():
        if zlib.crc32(str(doc_id).encode()) % 10:
            words = tokens(text)
            for part in (0, 1) if doc_id in fitting else (0,):
                singles[part].update(words)
                pairs[part].update(zip([START, *words], words, strict=False))
    for part in singles:
        part[START] = part[END]
    total, fitted = (sum(part.values()) - part[START] for part in singles)
    distinct = len(singles[0]) - 1
    kept = sum(n > singles[1][word] for word, n in singles[0].items() if word != START)
    events = []
    for (before, after), times in pairs[1].items():
        context = singles[0][before] - singles[1][before]
        pair = (pairs[0][before, after] - times) / max(context, 1)
        single = (singles[0][after] - singles[1][after]) / max(total - fitted, 1)
        events.append((context.bit_length(), (rounded(pair), rounded(single), 1 / (kept + 1)), times))
    weights = learned_weights(events)

    def log(before, after):
        context = singles[0][before]
        values = pairs[0][before, after] / max(context, 1), singles[0][after] / total, 1 / (distinct + 1)
        return math.log10(estimates_by_weight(weights[context.bit_length()], values))

    return {doc_id: sum(map(log, [START, *tokens(text)], tokens(text))) for doc_id, text in texts.items()}


@pytest.mark.parametrize("head_share", [language_model.HEAD_SHARE, 20])
def test_scores_equal_plain_python(spark, tmp_path, monkeypatch, head_share):
    """With every pair broadcast, and with most of them joined."""
    monkeypatch.setattr(language_model, "HEAD_SHARE", head_share)
    random = np.random.default_rng(3)
    texts = {i: " ".join(f"Word{int(w)}" for w in random.zipf(1.4, 40) % 300) for i in range(150)}
    texts |= {150: None, 151: "", 152: " \t ", 153: "never seen before", 160: "Word1 " * 500}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    fits = docs.filter(F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(10)) == 0)
    want = plain_scores(texts, {row.doc_id for row in fits.collect()})
    found = {row.doc_id: row.score for row in language_model.text_scores(spark, str(tmp_path)).collect()}
    assert found == pytest.approx(want, rel=1e-9)


@pytest.fixture(scope="module")
def random_texts(spark):
    """400 texts of 1,000 made-up words each; nearly all pairs are seen once."""
    random = np.random.default_rng(5)
    rows = [(i, " ".join(f"w{int(w)}" for w in random.integers(0, 5000, 1000)), i % 10 == 0) for i in range(400)]
    return spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(2).localCheckpoint()


def scores(docs, model):
    return {row.doc_id: row.score for row in language_model.score(docs, model).collect()}


def disk_bytes(spark):
    """Size of all files that Spark keeps on this machine's disk."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return sum(file.stat().st_size for folder in folders for file in Path(folder).rglob("*") if file.is_file())


def test_rare_pairs_take_few_bytes_of_disk(spark, random_texts, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD_SHARE", 10_000)
    counts = language_model._word_counts(random_texts.filter("not held_out")).localCheckpoint()
    before = disk_bytes(spark)
    assert len(scores(random_texts, language_model.train(random_texts, counts))) == 400
    assert disk_bytes(spark) - before < 12 * 400_000


def test_texts_unknown_to_the_model_are_scored_with_its_counts(spark, random_texts):
    counts = language_model._word_counts(random_texts.filter("not held_out")).localCheckpoint()
    model = language_model.train(random_texts, counts)
    want = scores(random_texts, model)
    asked = random_texts.filter("doc_id < 50").withColumn("held_out", F.lit(False))
    assert scores(asked, model) == pytest.approx({doc_id: want[doc_id] for doc_id in range(50)}, rel=1e-12)
