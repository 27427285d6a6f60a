"""Keep or reject documents by quality, judging each in the light of its site.

A document classifier gives the probability that a text is good from its shape
(symbols, capitals, repetition, word lengths). Sites say more: the share of
good documents of every host, and of every path within it, is estimated by
empirical Bayes. A host with few documents is shrunk towards the share of all
documents, a path towards its host, by as much as the spread between sites
warrants. A document's final log-odds add those of its text and what its site
adds to the global share.

NULL texts count as empty. A NULL host or path is a site of its own. A text
without words is never kept. Repeated rows are judged alike. The classifier
learns from at most ``LABELLED_DOCS`` labelled documents, chosen by a hash of
their ids; site shares cover all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.llm.tables import read_table, staged, unused_name, with_array
from layerflow.llm.words import NOT_SPACE, column_words, mix

LABELLED_DOCS = 20_000
#: Documents below this probability of being good are rejected.
LEAST = 0.5
#: Strongest say a site may have, in log-odds, so that it never outweighs a clear text.
SITE_SAY = 2.0

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
FEATURES = 10


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` numbers per text."""
    rows = [np.zeros((0, FEATURES))]
    texts = column.cast(pa.large_binary())
    for first, words in column_words(column, NOT_SPACE):
        docs = len(words.bounds) - 1
        raw = np.frombuffer(b"".join(text or b"" for text in texts.slice(first, docs).to_pylist()), np.uint8)
        owner = words.owner()
        size = np.maximum(np.diff(words.offsets), 1)
        count = np.maximum(np.diff(words.bounds), 1)

        def share(flags, raw_offsets=words.offsets, size=size):
            sums = np.concatenate(([0], np.cumsum(flags)))
            return (sums[raw_offsets[1:]] - sums[raw_offsets[:-1]]) / size

        letters = _LETTER[raw]
        digits = (raw >= 48) & (raw < 58)
        spaces = ~NOT_SPACE[raw]
        _, place, times = np.unique(mix(words.hashes + owner.astype(np.uint64)), return_index=True, return_counts=True)
        distinct, most = np.bincount(owner[place], minlength=docs), np.zeros(docs)
        np.maximum.at(most, owner[place], times)
        same = np.concatenate(([False], (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])))[: len(owner)]
        bare = np.bincount(owner, ~_wordy(words), docs)
        length = np.log1p(np.diff(words.bounds))
        rows.append(
            np.column_stack(
                [
                    share(~letters & ~digits & ~spaces),
                    share((raw >= 65) & (raw < 91)),
                    share(digits),
                    length,
                    np.exp(-np.diff(words.bounds) / 10),
                    distinct / count,
                    most / count,
                    np.bincount(owner, same, docs) / count,
                    bare / count,
                    distinct / count * length,
                ]
            )
        )
    return np.concatenate(rows)


def _wordy(words) -> np.ndarray:
    """Whether each word holds a letter."""
    sums = np.concatenate(([0], np.cumsum(_LETTER[words.text])))
    return sums[words.ends] > sums[words.starts]


def train(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCS) -> np.ndarray:
    """Weights of a logistic classifier: means and scales of the features, then coefficients with the intercept."""
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def features(batches):
        for batch in batches:
            found = text_features(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.tolist(), pa.list_(pa.float64())), batch.column(1)], names=["features", "quality"]
            )

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("quality").cast("int"))
    rows = texts.mapInArrow(features, "features array<double>, quality int").toPandas()
    if not len(rows):
        return np.stack([np.zeros(FEATURES + 1), np.ones(FEATURES + 1), np.zeros(FEATURES + 1)])
    x, y = np.stack(rows.features), rows.quality.to_numpy(float)
    mean, scale = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-6)
    x, weights = np.column_stack([(x - mean) / scale, np.ones(len(x))]), np.zeros(FEATURES + 1)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + np.eye(FEATURES + 1)
        weights = weights + np.linalg.solve(curvature, x.T @ (y - p) - weights)
    return np.stack([np.append(mean, 0), np.append(scale, 1), weights])


def with_evidence(docs: DataFrame, model: np.ndarray, evidence: str, text: str = "text") -> DataFrame:
    """Documents with the log-odds that their text alone is good; a text without words has -30."""

    def scan(batches):
        for batch in batches:
            found = text_features(batch.column(batch.schema.get_field_index(text)))
            odds = np.clip((found - model[0, :-1]) / model[1, :-1] @ model[2, :-1] + model[2, -1], -30, 30)
            yield with_array(batch, evidence, pa.array(np.where(found[:, 3] > 0, odds, -30.0)))

    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, T.StructField(evidence, T.DoubleType())]))


def _logit(share: Column) -> Column:
    return F.log(share / (1 - share))


def _strength(groups: DataFrame, prior: str) -> float:
    """Documents that a prior counts for: few if shares differ between groups more than chance explains."""
    chance = F.col(prior) * (1 - F.col(prior))
    spread = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col(prior), 2)).alias("seen"),
        F.sum(chance).alias("chance"),
        F.sum(chance * F.col("n")).alias("whole"),
    ).first()
    if not spread.whole:
        return 1.0
    excess = max(spread.seen - spread.chance, 0.0) / spread.whole
    return min(max(1 / excess - 1, 1.0), 1e6) if excess > 0 else 1e6


def site_shares(evidence: DataFrame) -> DataFrame:
    """(host, path, say) from (host, path, p): what a site adds to the log-odds of its documents.

    Sums are grouped with partial aggregation, so one site may hold most rows.
    """
    paths = staged(evidence.groupBy("host", "path").agg(F.sum("p").alias("good"), F.count("*").alias("n")), "quality")
    total = paths.agg(F.sum("good"), F.sum("n")).first()
    overall = (total[0] + 0.5) / (total[1] + 1) if total[1] else 0.5
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")).withColumn("overall", F.lit(overall))
    weight = _strength(hosts, "overall")
    hosts = staged(hosts.select("host", ((F.col("good") + weight * overall) / (F.col("n") + weight)).alias("host_share")), "quality")
    nested = staged(paths.join(hosts, paths["host"].eqNullSafe(hosts["host"])).drop(hosts["host"]), "quality")
    weight = _strength(nested, "host_share")
    share = (F.col("good") + weight * F.col("host_share")) / (F.col("n") + weight)
    say = _logit(share) - float(np.log(overall / (1 - overall)))
    return staged(nested.select("host", "path", F.greatest(F.lit(-SITE_SAY), F.least(F.lit(SITE_SAY), say)).alias("say")), "quality")


def judged(docs: DataFrame, model: np.ndarray, good: str, host: str = "source", path: str = "lang") -> DataFrame:
    """Documents with a new column ``good``: the probability that each is good."""
    evidence = unused_name([*docs.columns, good], "evidence")
    small = docs.select(F.col(host).alias("host"), F.col(path).alias("path"), "text")
    p = 1 / (1 + F.exp(-F.col("evidence")))
    say = site_shares(with_evidence(small, model, "evidence").select("host", "path", p.alias("p")))
    site, own_say = unused_name([*docs.columns, good, evidence], "site"), unused_name([*docs.columns, good, evidence], "say")
    say = say.select(F.struct("host", "path").alias(site), F.col("say").alias(own_say))
    scored = with_evidence(docs, model, evidence)
    same = F.struct(F.col(host).alias("host"), F.col(path).alias("path")).eqNullSafe(F.col(site))
    total = F.col(evidence) + F.coalesce(F.col(own_say), F.lit(0.0))
    return scored.join(say, same, "left").withColumn(good, 1 / (1 + F.exp(-total))).select(*docs.columns, good)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that are probably good, with all their columns."""
    good = unused_name(docs.columns, "good")
    return judged(docs, train(docs, labels), good).filter(F.col(good) >= LEAST).drop(good)


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the probability that it is good and whether it is kept."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source", "lang")
    model = train(docs, read_table(spark, sf_dir, "labels"))
    return judged(docs, model, "good").select("doc_id", "source", "good", (F.col("good") >= LEAST).alias("kept"))
