"""Turn a raw document table into packed training sequences.

Stages run in order; each reads what the one before it wrote:

1. ``quality``: reject documents that are probably junk.
2. ``near_duplicates``: of every group of near copies keep the one with the smallest id.
3. ``decontamination``: drop documents that hold too much of the benchmark.
4. ``secrets``: replace secrets in the texts by a mark.
5. ``packing``: tokenise and pack what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm import decontamination, minhash, packing, quality, secrets
from layerflow.llm.tables import read_table, staged


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return minhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without secrets, and their new lengths."""
    model = secrets.train(secrets.labelled_samples(docs))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return secrets.redact(docs, model).withColumn("n_chars", length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, packing.tokenizer_file())


STAGES = [
    ("quality", reject_junk),
    ("near_duplicates", drop_copies),
    ("decontamination", decontaminate),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
