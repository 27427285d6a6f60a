"""Score texts for toxicity by their most toxic passages.

Every word has the log-odds of appearing in toxic rather than other labelled
texts. Counts are smoothed by Dirichlet priors: a word's prior is centred on
its stem, a long stem's on a short one, that one's on the whole sample, so an
unseen form of a known word still counts. All maximal-scoring segments of a
text are found in one pass over its words; words without evidence cost
``DRIFT`` each. Extreme-value theory gives the number of segments as good
that chance would leave in a text of that length, and a logistic curve, fitted
on the labelled texts, turns it into a probability.

A text without evidence, NULL and empty ones included, gets the score of a
text without segments. Labels are used for training only. Training reads at
most ``LABELLED_DOCS`` labelled documents, chosen by a hash of their ids; a
document with several labels is toxic if one of them says so. Without labels
no text counts as toxic.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.tables import id_remainder, read_table, staged
from layerflow.llm.words import ALPHANUMERIC, column_words

LABELLED_DOCS = 20_000
#: Bytes of long and short stems.
STEMS = (7, 5)
#: Weight of a prior, in words seen.
PRIOR = 2.0
#: Least log-odds of a word that speaks for toxicity, and the cost of any other word.
LEAST = 1.0
DRIFT = 0.15
#: Log-odds of every text where nothing is labelled.
UNLABELLED = -4.0


class Model(NamedTuple):
    """Log-odds of whole words, long stems and short stems; then the chance and probability curves."""

    tables: tuple[tuple[np.ndarray, np.ndarray], ...]
    decay: float = 1.0
    slope: float = 1.0
    base: float = 0.0


def labelled_sample(labels: DataFrame, docs: int = LABELLED_DOCS) -> DataFrame:
    """(doc_id, toxic) of at most ``docs`` labelled documents."""
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(docs)


def _counts(texts: DataFrame) -> DataFrame:
    """Words of (text, toxic) with their stems and how often toxic and other texts have them."""

    def count(batches):
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for row, words in column_words(batch.column(0), ALPHANUMERIC):
                codes, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
                bad = np.bincount(place, toxic[row : row + len(words.bounds) - 1][words.owner()], len(codes)).astype(np.int64)
                columns = [codes, *(words.stems(length)[first] for length in STEMS)]
                arrays = [pa.array(column.view(np.int64)) for column in columns]
                every = np.bincount(place, minlength=len(codes))
                yield pa.RecordBatch.from_arrays(
                    [*arrays, pa.array(bad), pa.array(every - bad)], names=["word", "long", "short", "bad", "good"]
                )

    schema = "word long, long long, short long, bad long, good long"
    found = texts.select("text", "toxic").mapInArrow(count, schema)
    return found.groupBy("word", "long", "short").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))


def _log_odds(counts: DataFrame) -> Model:
    """Log-odds of every unit that speaks for toxicity, and of the words that correct their stem."""
    counts = staged(counts, "toxicity")
    total = counts.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("good"), F.lit(0))).first()
    bad, good = max(total[0], 1), max(total[1], 1)

    def share(prior):
        # Share of toxic texts in a unit's use, were both kinds equally long.
        toxic, other = F.col("bad") / bad, F.col("good") / good
        seen = F.col("bad") + F.col("good")
        return (toxic / (toxic + other) * seen + PRIOR * prior) / (seen + PRIOR)

    def odds(column):
        return F.log(F.col(column) / (1 - F.col(column)))

    sums = [F.sum("bad").alias("bad"), F.sum("good").alias("good")]
    short = counts.groupBy("short").agg(*sums).select("short", share(F.lit(0.5)).alias("short_share"))
    long = counts.groupBy("long", "short").agg(*sums).join(short, "short")
    long = staged(long.select("long", "short", "short_share", share(F.col("short_share")).alias("long_share")), "toxicity")
    words = counts.join(long, ["long", "short"]).select("word", "long_share", "short_share", share(F.col("long_share")).alias("word_share"))
    toxic_stem = (odds("long_share") >= LEAST) | (odds("short_share") >= LEAST)
    tables = []
    for frame, name in (
        (words.filter((odds("word_share") >= LEAST) | toxic_stem), "word"),
        (long.filter((odds("long_share") >= LEAST) | (odds("short_share") >= LEAST)), "long"),
        (short.filter(odds("short_share") >= LEAST), "short"),
    ):
        rows = frame.select(name, odds(f"{name}_share").alias("odds")).toPandas()
        codes = rows[name].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(codes)
        tables.append((codes[order], rows["odds"].to_numpy(float)[order]))
    return Model(tuple(tables))


def word_scores(words, model: Model) -> np.ndarray:
    """Log-odds of each word by its finest known unit; ``-DRIFT`` without evidence."""
    scores = np.full(len(words.hashes), -DRIFT)
    for codes, (known, odds) in reversed(
        list(zip((words.hashes, *(words.stems(length) for length in STEMS)), model.tables, strict=True))
    ):
        if len(known):
            place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
            found = known[place] == codes
            scores[found] = np.where(odds[place[found]] >= LEAST, odds[place[found]], -DRIFT)
    return scores


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (start, end, score), in linear time.

    Each segment remembers the last one before it that begins lower; the
    search for what a new segment extends jumps along these links.
    """
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int, float, float, int]] = []
    for place in np.flatnonzero(scores > 0).tolist():
        start, left, right = place, float(sums[place]), float(sums[place + 1])
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= left:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= right:
                break
            start, _, left, _, below = found[lower]
            del found[lower:]
            lower = below
        found.append((start, place + 1, left, right, lower))
    return [(start, end, right - left) for start, end, left, right, _ in found]


def _evidence(words, model: Model) -> np.ndarray:
    """Per text: minus the logarithm of the number of segments as good as its best that chance would leave; 0 without any."""
    scores = word_scores(words, model)
    evidence = np.zeros(len(words.bounds) - 1)
    rows = np.unique(np.searchsorted(words.bounds, np.flatnonzero(scores > 0), "right") - 1)
    for row in rows.tolist():
        own = scores[words.bounds[row] : words.bounds[row + 1]]
        segments = np.array([score for _, _, score in maximal_segments(own)])
        evidence[row] = max(0.0, np.logaddexp.reduce(model.decay * segments) - np.log(len(own)))
    return evidence


def _decay(scores: np.ndarray, weights: np.ndarray) -> float:
    """The positive root of mean(exp(root * score)) = 1 over ordinary text: how fast chance scores thin out."""
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if np.average(np.exp(middle * scores), weights=weights) < 1 else (low, middle)
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a slightly regularised logistic regression."""
    x, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        weights = weights + np.linalg.solve(curvature, x.T @ (y - p) - 0.01 * weights)
    return float(weights[0]), float(weights[1])


def train(docs: DataFrame, sample: DataFrame) -> Model:
    """Fit on the documents (doc_id, text) of a bounded sample (doc_id, toxic)."""
    texts = staged(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "toxicity")
    model = _log_odds(_counts(texts))

    def histogram(batches):
        for batch in batches:
            values = [word_scores(words, model) for _, words in column_words(batch.column(0), ALPHANUMERIC)]
            scores, counts = np.unique(np.round(np.concatenate([np.zeros(0), *values]), 1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(scores), pa.array(counts)], names=["score", "n"])

    clean = texts.filter("toxic = 0").select("text").mapInArrow(histogram, "score double, n long")
    seen = clean.groupBy("score").agg(F.sum("n").alias("n")).toPandas()
    if (seen.score > 0).any():
        model = model._replace(decay=_decay(seen.score.to_numpy(), seen.n.to_numpy()))
    rows = evidence(texts.select("text", "toxic"), model).toPandas()
    if rows.empty:
        return model._replace(base=UNLABELLED)
    slope, base = _logistic(rows.evidence.to_numpy(), rows.toxic.to_numpy(float))
    return model._replace(slope=max(slope, 1e-3), base=base)


def evidence(docs: DataFrame, model: Model) -> DataFrame:
    """Rows without ``text`` and with ``evidence``, a number of 0 or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def scan(batches):
        for batch in batches:
            found = [_evidence(words, shared.value) for _, words in column_words(batch.column(place), ALPHANUMERIC)]
            kept = [i for i in range(batch.num_columns) if i != place]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(np.concatenate([np.zeros(0), *found]))],
                names=[*(batch.schema.names[i] for i in kept), "evidence"],
            )

    return docs.mapInArrow(scan, docs.drop("text").withColumn("evidence", F.lit(0.0)).schema)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its toxicity; a quarter of the ids is never trained on."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").filter(id_remainder(F.col("doc_id"), 4) != 2)
    model = train(docs, labelled_sample(labels))
    score = 1 / (1 + F.exp(-(F.col("evidence") * model.slope + model.base)))
    return evidence(docs, model).select(
        "doc_id",
        (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"),
        score.alias("score"),
        (score >= 0.3).cast("int").alias("predicted"),
    )
