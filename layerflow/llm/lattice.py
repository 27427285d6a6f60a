"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected onto eight random directions and decoded to the
nearest point of the E8 lattice, in ``TABLES`` independent tables. A vector is
posted in the cell of its point and looks into the ``PROBES`` nearest cells
around it. Vectors that meet in a cell are compared by cosine in double
precision, so every reported link is real.

Only vectors of the same label are compared. A NULL label, a NULL, empty or
zero vector, and one with NULL or non-finite components link with nothing.
Equal vectors are one class from the start. Links are counted and joined to
components where they are found, never listed: a pair that meets in several
cells counts in the one with the smallest number only. Cells of more than
``BLOCK`` vectors are compared in pairs of blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.components import connected_components
from layerflow.llm.minhash import whole_groups
from layerflow.llm.tables import read_table, staged
from layerflow.llm.words import mix

COSINE = 0.98
TABLES = 6
PROBES = 6
#: Length of a projected unit vector in lattice units, per root of eight directions.
SCALE = 0.7
BLOCK = 2048
#: Pairs whose cells are compared at once.
PAIRS = 1 << 16


def _roots() -> np.ndarray:
    """The 240 shortest vectors of the lattice: the steps from a cell to its neighbours."""
    steps = []
    for a, b in combinations(range(8), 2):
        for signs in product((1.0, -1.0), repeat=2):
            steps.append(np.zeros(8))
            steps[-1][[a, b]] = signs
    steps += [np.array(signs) / 2 for signs in product((1.0, -1.0), repeat=8) if np.prod(signs) > 0]
    return np.array(steps)


ROOTS = _roots()


def _even_point(points: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum."""
    near = np.rint(points)
    rest = points - near
    worst = np.abs(rest).argmax(axis=1)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    near[odd, worst[odd]] += np.where(rest[odd, worst[odd]] < 0, -1, 1)
    return near


def decode(points: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point to each row."""
    whole, half = _even_point(points), _even_point(points - 0.5) + 0.5
    nearer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.where(nearer[:, None], half, whole)


def cells(vectors: np.ndarray, table: int) -> np.ndarray:
    """The lattice points of unit vectors and of the nearest cells around them: (vectors, 1 + PROBES, 8)."""
    directions = np.random.default_rng(1000 + table).standard_normal((vectors.shape[1], 8))
    points = vectors @ directions * SCALE
    centre = decode(points)
    near = np.argsort(-((points - centre) @ ROOTS.T), axis=1)[:, :PROBES]
    return np.concatenate([centre[:, None], centre[:, None] + ROOTS[near]], axis=1)


def _matrix(values: np.ndarray, rows: int) -> np.ndarray:
    """``rows`` vectors of equal lengths that follow each other, scaled to length one."""
    vectors = values.astype(np.float64).reshape(rows, -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cell_numbers(points: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """One number for each lattice point (last axis) of vectors of the given kinds."""
    numbers = np.broadcast_to(kinds[:, None], points.shape[:2])
    for axis in range(points.shape[2]):
        numbers = mix(numbers + (2 * points[:, :, axis]).astype(np.int64).view(np.uint64))
    return numbers.view(np.int64)


def _posted(classes: DataFrame) -> DataFrame:
    """(a, copies, embedding, cells): for each table the number of a class's own cell, then of those it looks into."""

    def post(batches):
        for batch in batches:
            labels, column = batch.column(3).to_pylist(), batch.column(2)
            sizes = np.array([len(v) for v in column])
            found = np.zeros((len(sizes), TABLES, 1 + PROBES), np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                vectors = _matrix(column.take(pa.array(rows)).flatten().to_numpy(), len(rows))
                for table in range(TABLES):
                    names = {label: f"{table}:{size}:{label}".encode() for label in {labels[row] for row in rows}}
                    kinds = {label: int.from_bytes(hashlib.blake2b(name, digest_size=8).digest()) for label, name in names.items()}
                    found[rows, table] = _cell_numbers(cells(vectors, table), np.array([kinds[labels[row]] for row in rows], np.uint64))
            ends = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * TABLES * (1 + PROBES))
            posted = pa.ListArray.from_arrays(ends, pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], posted], names=["a", "copies", "embedding", "cells"])

    vector = classes.schema["embedding"].dataType.simpleString()
    rows = classes.select("first", "copies", "embedding", F.col("label").cast("string").alias("label"))
    return rows.mapInArrow(post, f"a long, copies long, embedding {vector}, cells array<long>")


def _first_meeting(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest number of a cell in which two vectors meet, given the cells of each pair."""
    far = np.iinfo(np.int64).max
    meetings = [
        np.where((own[:, :, :1] == other).any(axis=2), own[:, :, 0], far).min(axis=1) for own, other in ((left, right), (right, left))
    ]
    return np.minimum(*meetings)


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]`` for every i; ``roots`` names each set by its smallest member."""
    while (roots[a] != roots[b]).any():
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _close_pairs(vectors: np.ndarray, own: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the vectors that are close, each pair once; one of a pair has the cell as its own."""
    posted = np.flatnonzero(own)
    step = max(1, (1 << 22) // len(vectors))
    for at in range(0, len(posted), step):
        part = posted[at : at + step]
        a, b = np.nonzero(vectors[part] @ vectors.T >= cosine)
        a = part[a]
        once = (a < b) | ((a > b) & ~own[b])
        a, b = a[once], b[once]
        for start in range(0, len(a), PAIRS):
            yield a[start : start + PAIRS], b[start : start + PAIRS]


def links(classes: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(a, b, others): rows that add up to the links of classes whose cosine is at least ``cosine``.

    The sum of ``others`` over the rows of ``a`` is the number of vectors in
    other classes that it is linked with; the edges (a, b) join exactly what
    the links join.
    """
    posted = staged(_posted(classes), "lattice")
    postings = posted.select("a", F.posexplode("cells").alias("place", "cell")).select("a", "cell", (F.col("place") % (1 + PROBES) == 0).alias("own"))
    sizes = postings.groupBy("cell").agg(F.count("*").alias("n"), F.max("own").alias("used")).filter("n > 1 and used")
    sizes = staged(sizes.select("cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("n_blocks")), "lattice")
    groups = (
        postings.join(sizes, "cell")
        .withColumn("block", F.pmod(F.xxhash64("a"), F.col("n_blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn("group", F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("across", F.col("block") != F.col("other"))
    )

    def compare(batches):
        for table in whole_groups(batches):
            keys, members, own, cell, block, across, copies = (table.column(i).to_numpy() for i in range(7))
            embeddings, posted_in = (table.column(i).combine_chunks() for i in (7, 8))
            values, ends = embeddings.flatten().to_numpy(), np.concatenate(([0], np.cumsum(embeddings.value_lengths().to_numpy())))
            posted_in = posted_in.flatten().to_numpy().reshape(-1, TABLES, 1 + PROBES)
            starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
            roots, others = np.arange(len(keys)), np.zeros(len(keys), np.int64)
            for start, end in zip(starts, np.append(starts[1:], len(keys)), strict=True):
                if end - start < 2 or not own[start:end].any():
                    continue
                vectors = _matrix(values[ends[start] : ends[end]], end - start)
                for a, b in _close_pairs(vectors, own[start:end], cosine):
                    a, b = a + start, b + start
                    counted = (members[a] != members[b]) & (~across[a] | (block[a] != block[b]))
                    a, b = a[counted], b[counted]
                    counted = _first_meeting(posted_in[a], posted_in[b]) == cell[a]
                    a, b = a[counted], b[counted]
                    np.add.at(others, a, copies[b])
                    np.add.at(others, b, copies[a])
                    join_roots(roots, a, b)
            linked = np.flatnonzero(others)
            arrays = members[linked], members[roots[linked]], others[linked]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], names=["a", "b", "others"])

    gathered = groups.join(posted.select("a", "copies", "embedding", "cells"), "a")
    gathered = gathered.select("group", "a", "own", "cell", "block", "across", "copies", "embedding", "cells")
    return gathered.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a long, b long, others long")


def near_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of (vec_id, embedding, label)."""
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label", usable.alias("usable"))
    keyed = staged(rows, "lattice")
    same = ["label", "embedding"]
    classes = keyed.filter("usable").groupBy(same).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    classes = staged(classes, "lattice")
    found = staged(links(classes, cosine), "lattice")
    counts = found.groupBy("a").agg(F.sum("others").alias("others"))
    named = (
        classes.join(counts, classes["first"] == counts["a"], "left")
        .join(connected_components(found, "a", "b"), F.col("first") == F.col("node"), "left")
        .select(
            *same,
            F.lit(True).alias("usable"),
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component"),
        )
    )
    return keyed.join(staged(named, "lattice"), [*same, "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )


def near_vector_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector with its links, its component and whether it is the one to keep."""
    found = near_vectors(read_table(spark, sf_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
