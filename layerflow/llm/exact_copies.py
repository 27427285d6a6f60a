"""Exact copies of texts, found by merging sorted runs of digests.

Every partition sorts the digests of its texts into a run and merges equal
ones, keeping the best id and the number of rows. Partitions then exchange
runs in rounds, like the steps of a binomial tree with several children: in
each round, groups of up to ``FAN_IN`` partitions deal their runs out among
themselves by one digit of the digest's place and merge what they receive.
After the last round each digest lies in one run. A text that fills a third of
a corpus shrinks to one entry per run before anything is shuffled.

Texts count as equal when SHA-256, length in bytes and a second hash all
agree, which is verified again at every merge. A NULL text is an empty one.
Rows without an id stay only if no copy has one. Of repeated rows with one id
and text, one stays. Texts of any length take one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.tables import join_groups, read_table, staged

FAN_IN = 16

SAME = ["run", "text_sha256", "n_bytes", "check"]
ENTRY = [*SAME, "doc_id", "row", "group_size"]
ENTRY_TYPE = "run long, text_sha256 string, n_bytes long, check long, doc_id long, row long, group_size long"

# Plain SQL over documents stating which of equal texts stays: the one with the largest id.
LARGEST_ID_STAYS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted entries with equal ones merged: the first stays and stands for all their rows.

    The last entry of a batch waits for the next one, as its copies may go on there.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        columns = [pa.concat_arrays(parts) for parts in zip(*(b.columns for b in [*waiting, batch]), strict=True)]
        differs = reduce(np.logical_or, (np.asarray(pc.not_equal(c[1:], c[:-1])) for c in columns[: len(SAME)]))
        starts = np.flatnonzero(np.concatenate(([True], differs)))
        sizes = np.add.reduceat(np.asarray(columns[-1]), starts)
        merged = pa.RecordBatch.from_arrays([*(c.take(pa.array(starts)) for c in columns[:-1]), pa.array(sizes)], names=ENTRY)
        waiting = [merged.slice(len(merged) - 1)]
        yield merged.slice(0, len(merged) - 1)
    yield from waiting


def _run(entries: DataFrame, largest: bool) -> DataFrame:
    """One sorted, merged run per value of ``run`` in each partition."""
    best = [F.desc_nulls_last("doc_id"), F.desc("row")] if largest else [F.asc_nulls_last("doc_id"), F.asc("row")]
    return entries.select(*ENTRY).sortWithinPartitions(*SAME, *best).mapInArrow(_merged, ENTRY_TYPE)


def merge_runs(entries: DataFrame, partitions: int, largest: bool, fan_in: int) -> DataFrame:
    """One entry per text, from entries spread over ``partitions`` partitions."""
    rounds = next(n for n in range(64) if fan_in**n >= partitions)
    ways = next(n for n in range(1, fan_in + 1) if n**rounds >= partitions)
    runs = _run(entries.withColumn("run", F.spark_partition_id().cast("long")), largest)
    place = F.pmod(F.xxhash64("text_sha256"), F.lit(ways**rounds))
    for unit in (ways**n for n in range(rounds)):
        here, wanted = (F.floor(number / unit) % ways for number in (F.col("run"), place))
        dealt = runs.withColumn("run", F.col("run") + (wanted - here) * unit)
        runs = _run(dealt.repartition(ways**rounds, "run"), largest)
    return runs.drop("run")


def exact_copies(docs: DataFrame, largest: bool = False, fan_in: int = FAN_IN) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of (doc_id, text).

    Of equal texts the row with the smallest id stays, or with ``largest`` the
    one with the largest.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        F.sha2(text, 256).alias("text_sha256"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.xxhash64(text).alias("check"),
    )
    rows = staged(rows, "exact-copies")
    partitions = (rows.select(F.spark_partition_id().alias("at")).agg(F.max("at")).first()[0] or 0) + 1
    merged = merge_runs(rows.withColumn("group_size", F.lit(1).cast("long")), partitions, largest, fan_in)
    same_text = F.concat_ws("-", "text_sha256", "n_bytes", "check").alias("same_text")
    copied = merged.filter("group_size > 1").select(
        same_text, F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), "group_size"
    )
    found = join_groups(rows.select("doc_id", "row", "text_sha256", same_text), staged(copied, "exact-copies"), "same_text", "group_size")
    alone = F.col("group_size").isNull()
    return found.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def exact_copy_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the copy that stays, the one with the largest id."""
    return exact_copies(read_table(spark, sf_dir, "documents"), largest=True)
