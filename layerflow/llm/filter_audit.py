"""How document filters interact: what each removes, in any order and on its own.

Each document gets a mask of the filters that it fails, and documents are
counted by part of the corpus and mask. The rest works on these counts alone:
a walk through all sets of filters in Gray-code order turns one filter on or
off at a time and keeps what is left of the corpus under each set. A step of
an order of filters is the difference between two sets.

A NULL text is an empty one, a NULL language the part ``""``. Documents
without a label count as neither good nor toxic, and a document with several
labels as good or toxic if one says so. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.tables import join_groups, read_table, staged

#: Short, repetitive, shouting, full of symbols, copy of an earlier document.
FILTERS = "ABCDE"
SPACES = " \t\n\v\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def survivors(cells: np.ndarray) -> np.ndarray:
    """What every set of filters leaves: (parts, sets, measures) from (parts, masks, measures).

    Sets and masks are numbers with one bit per filter. Each step of the walk
    toggles one filter and moves only the masks that begin or cease to fail.
    """
    masks = np.arange(cells.shape[1])
    failures = np.zeros(len(masks), np.int64)
    left = cells.sum(axis=1)
    states = np.empty_like(cells)
    states[:, 0] = left
    active = 0
    for step in masks[1:]:
        toggled = step & -step
        fails = masks & toggled > 0
        active ^= toggled
        if active & toggled:
            left = left - cells[:, fails & (failures == 0)].sum(axis=1)
            failures[fails] += 1
        else:
            failures[fails] -= 1
            left = left + cells[:, fails & (failures == 0)].sum(axis=1)
        states[:, active] = left
    return states


def _steps(states: np.ndarray, n_filters: int) -> Iterator[tuple[tuple[int, ...], int, np.ndarray]]:
    """(order, step, figures by part) of every order of the filters."""
    everything = states.shape[1] - 1
    orders = list(permutations(range(n_filters)))
    gone = {}
    for order in orders:
        before = 0
        for which in order:
            after = before | 1 << which
            gone[before, which] = states[:, before] - states[:, after]
            before = after
    shares = np.zeros((n_filters, len(states)), np.int64)
    for order in orders:
        before = 0
        for which in order:
            shares[which] += gone[before, which][:, 0]
            before |= 1 << which
    for order in orders:
        before = 0
        for step, which in enumerate(order, 1):
            removed = gone[before, which]
            before |= 1 << which
            failing = gone[0, which][:, 0]
            unique = states[:, everything ^ 1 << which, 0] - states[:, everything, 0]
            figures = [states[:, before, 0], removed[:, 0], failing - removed[:, 0], unique, removed[:, 1], removed[:, 2]]
            yield order, step, np.stack([*figures, shares[which]])


def audit(masks: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every step of every order of the filters, from rows of (part, mask, good, toxic).

    Bit ``i`` of ``mask`` says that a document fails ``filters[i]``; ``good``
    and ``toxic`` are 0 or 1.
    """
    counts = masks.groupBy("part", "mask").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.zeros((len(batch), 1 << len(filters), 3), np.int64)
            for row, found in enumerate(batch.column(1).to_pylist()):
                for cell in found:
                    cells[row, cell["mask"]] = cell["n"], cell["good"], cell["toxic"]
            for order, step, figures in _steps(survivors(cells), len(filters)):
                name = pa.array(["".join(filters[which] for which in order)] * len(batch))
                number = pa.array([step] * len(batch), pa.int32())
                columns = [batch.column(0), name, number, *(pa.array(row) for row in figures)]
                yield pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in REPORT.split(", ")])

    return parts.mapInArrow(report, REPORT)


def _failures(text: Column, words: Column) -> Column:
    """Bits of the filters that look at one document only."""
    n_words = F.when(words[0] == "", 0).otherwise(F.size(words))
    distinct = F.when(words[0] == "", 0).otherwise(F.size(F.array_distinct(words)))
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    tests = [n_words < 100, 100 * distinct < 80 * n_words, 100 * capitals > 10 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((test.cast("int") * (1 << bit) for bit, test in enumerate(tests)), F.lit(0))


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, good, toxic) of every row of (doc_id, text, lang), for :func:`audit`.

    A document fails as a copy if a row with a smaller id has the same text
    (the same SHA-256), whatever the other filters say about that one.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        text.alias("text"),
        F.split(F.btrim(text, F.lit(SPACES)), r"[\x20\x09-\x0D]+").alias("words"),
    )
    judged = split.select("doc_id", "part", _failures(F.col("text"), F.col("words")).alias("own"), F.sha2("text", 256).alias("digest"))
    judged = staged(judged, "filter-audit")
    copies = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    is_copy = F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False)).cast("int")
    masks = join_groups(judged, staged(copies, "filter-audit"), "digest", "copies").select(
        "doc_id", "part", (F.col("own") + is_copy * 16).alias("mask")
    )
    marks = [F.max((F.col(name) == 1).cast("int")).alias(new) for name, new in (("quality", "good"), ("toxic", "toxic"))]
    known = labels.filter("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*marks)
    return masks.join(known, "doc_id", "left").select("part", "mask", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")))


def filter_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the five filters interact in each language of a corpus."""
    return audit(failure_masks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")))
