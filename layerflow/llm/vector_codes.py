"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Components are scaled to integers and vectors are cut into equal parts. Every
part position has a codebook, trained by Lloyd's method on all vectors:

1. each part goes to the owner of its nearest entry, a partition named by
   (position, entry, salt);
2. owners replace their entry by the mean of the members that live with them;
3. members are judged again where they live. Those that keep their entry stay
   in their files; only the others are shuffled, to the owner of their new entry.

The salt splits an entry that very many parts choose. Codebooks hold
``entries`` x dimensions integers, whatever the size of the table.

Left out are vectors that are NULL, hold a NULL or non-finite component or
have another length than most (a length that can't be cut into equal parts
never counts). Components beyond +-65,536 count as that, so that distances
are exact in 64 bits. Rows without an id are coded, but don't start a codebook
unless there are too few others. Repeated rows are coded one by one. A table
without usable vectors gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.tables import join_groups, read_table, staged

PARTS = 16
#: At most 256, so that an index fits two hexadecimal digits.
ENTRIES = 64
ROUNDS = 2
#: Integer steps per unit of a component, and the largest integer.
STEPS = 256
LARGEST = 1 << 24
#: Members of one entry that one owner is meant to hold.
OWNER_MEMBERS = 250_000

MEMBER = "position int, entry int, salt int, part array<int>"
OWNER = ["position", "entry", "salt"]


def usable_vectors(vectors: DataFrame, parts: int = PARTS) -> tuple[DataFrame, int]:
    """Rows whose ``embedding`` can be coded, and their number."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    size = F.size("embedding")
    rows = vectors.filter(F.coalesce(finite & (size > 0) & (size % parts == 0), F.lit(False)))
    common = rows.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return (rows.filter(size == common["size"]), common["count"]) if common else (rows, 0)


def _integers(embeddings: pa.Array, parts: int) -> np.ndarray:
    """Scaled components of vectors of one length: (vectors, parts, components of a part)."""
    values = np.floor(np.asarray(embeddings.flatten(), np.float64) * STEPS)
    return np.clip(values, -LARGEST, LARGEST).astype(np.int64).reshape(len(embeddings), parts, -1)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry (the lowest on a tie) and the squared distance."""
    distances = np.zeros((len(parts), len(entries)), np.int64)
    for axis in range(parts.shape[1]):
        distances += (parts[:, axis, None] - entries[:, axis]) ** 2
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(best)), best]


def _first_codebooks(vectors: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids: (positions, entries, components)."""
    order = [F.asc_nulls_last("vec_id"), F.asc("embedding")]
    first = vectors.select("vec_id", "embedding").orderBy(*order).limit(entries).toArrow()
    return _integers(first.column("embedding").combine_chunks(), parts).transpose(1, 0, 2)


def _placed(vectors: DataFrame, codebooks: np.ndarray, salts: int) -> DataFrame:
    """Every part of every vector with its nearest entry and a salt."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = _integers(batch.column(0), len(codebooks))
            for position, entries in enumerate(codebooks):
                best, _ = nearest(cut[:, position], entries)
                yield _members(np.full(len(best), position), best, np.arange(len(best)) % salts, cut[:, position])

    return vectors.select("embedding").mapInArrow(place, MEMBER)


def _members(position: np.ndarray, entry: np.ndarray, salt: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    numbers = [pa.array(values.astype(np.int32)) for values in (position, entry, salt)]
    bounds = pa.array(np.arange(len(parts) + 1, dtype=np.int32) * parts.shape[1])
    lists = pa.ListArray.from_arrays(bounds, pa.array(parts.astype(np.int32).ravel()))
    return pa.RecordBatch.from_arrays([*numbers, lists], names=[*OWNER, "part"])


def _judged(members: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Members with the entry that is nearest now, and whether it is another one."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position, entry, salt = (np.asarray(batch.column(i)) for i in range(3))
            parts = np.asarray(batch.column(3).flatten(), np.int64).reshape(len(batch), -1)
            best = np.empty(len(batch), np.int64)
            for at in np.unique(position):
                here = position == at
                best[here] = nearest(parts[here], codebooks[at])[0]
            columns = _members(position, best, salt, parts).columns
            yield pa.RecordBatch.from_arrays([*columns, pa.array(best != entry)], names=[*OWNER, "part", "moved"])

    return members.mapInArrow(judge, f"{MEMBER}, moved boolean")


def _updated(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means of their members, rounded down; unused entries stay."""
    sums = [F.sum(F.col("part")[axis]) for axis in range(codebooks.shape[2])]
    new = codebooks.copy()
    for position, entry, count, *total in members.groupBy("position", "entry").agg(F.count("*"), *sums).collect():
        new[position, entry] = [value // count for value in total]
    return new


def train(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for the usable rows of (vec_id, embedding): (positions, entries, components)."""
    kept, count = usable_vectors(vectors, parts)
    if not count:
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = _first_codebooks(kept, parts, entries)
    members = None
    for _ in range(rounds):
        if members is None:
            members = staged(_placed(kept, codebooks, 1 + count // OWNER_MEMBERS).repartition(*OWNER), "vector-codes")
        else:
            judged = staged(_judged(members, codebooks), "vector-codes", folders=["moved"])
            arrived = staged(judged.filter("moved").drop("moved").repartition(*OWNER), "vector-codes")
            members = judged.filter("not moved").drop("moved").unionByName(arrived)
        codebooks = _updated(members, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The usable rows with ``code``, two hexadecimal digits a part, and ``error``, their squared distance from it.

    ``embedding`` is dropped; other columns stay.
    """
    kept, _ = usable_vectors(vectors, len(codebooks))
    others = [name for name in vectors.columns if name not in ("embedding", "code", "error")]
    width = 2 * len(codebooks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = _integers(batch.column(len(others)), len(codebooks))
            found = [nearest(cut[:, position], entries) for position, entries in enumerate(codebooks)]
            digits = np.stack([best for best, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            codes = pa.array([digits[at : at + width] for at in range(0, len(digits), width)], pa.string())
            errors = pa.array(sum(distance for _, distance in found))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], codes, errors], names=[*others, "code", "error"])

    fields = vectors.select(*others).schema.add("code", "string").add("error", "long")
    return kept.select(*others, "embedding").mapInArrow(code, fields)


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by position, entry and component."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def vector_code_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The code of every usable vector, its error and the error of all vectors of its label."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding", "label")
    codebooks = train(vectors)
    label = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    coded = staged(encode(vectors, codebooks).select("vec_id", "code", "error", label.alias("label")), "vector-codes")
    totals = coded.groupBy("label").agg(F.try_sum("error").alias("label_error"), F.count("*").alias("members"))
    return join_groups(coded, staged(totals, "vector-codes"), "label", "members").select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )
