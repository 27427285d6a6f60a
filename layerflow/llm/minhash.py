"""Near-duplicate documents by an inverted join of MinHash signatures.

1. Each text becomes its set of word shingles and a signature of ``COORDINATES``
   minimum hashes. Documents with equal sets form one class at once.
2. Classes are posted under (coordinate, value). Two similar texts agree in at
   least ``MATCHES`` coordinates, so it is enough to post each under its first
   ``COORDINATES - MATCHES + 1`` pairs in an order that all share; frequent
   pairs come last in it. Within a posting list whole signatures are compared
   and those with enough matches become candidates.
3. Candidates that hang together meet in one group (large ones in pairs of
   blocks), where links are confirmed on the full sets.

A list or group reports links as a spanning forest, never as all of its pairs.

Words are lower-cased (A-Z) runs of anything but ASCII white space. A text of
fewer words than a shingle is one shingle; one without words, or NULL, has an
empty set and no links. Rows with the same id are one document to the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.llm.components import connected_components
from layerflow.llm.tables import read_table, staged
from layerflow.llm.words import NOT_SPACE, column_words, combine, mix, run_starts

SHINGLE = 5
#: Least similarity of linked texts, in per cent of the union of their sets.
SIMILARITY = 80
COORDINATES = 32
MATCHES = 16
#: A (coordinate, value) pair is frequent when one document in this many has it; at most this many per coordinate are.
FREQUENT = 1000
#: Most documents and shingles in a block; one task compares two blocks at most.
BLOCK_ROWS = 4096
BLOCK_SHINGLES = 4_000_000

_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, words in column_words(column, NOT_SPACE):
        hashes, firsts = combine(words.hashes, size), run_starts(words, size)
        places = np.searchsorted(firsts, words.bounds)
        for row in range(len(words.bounds) - 1):
            n_words = words.bounds[row + 1] - words.bounds[row]
            if n_words >= size:
                yield np.unique(hashes[firsts[places[row] : places[row + 1]]])
            else:
                yield combine(words.hashes[words.bounds[row] : words.bounds[row + 1]], n_words) if n_words else hashes[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over a set."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 8192):
        np.minimum(least, (shingles[at : at + 8192, None] * _SEEDS).min(axis=0), out=least)
    return least


def _sketches(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """doc_id, number of shingles, a 128-bit digest of the set, and the signature."""

    def sketch(batches):
        for batch in batches:
            counts, first, second, signatures = [], [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                counts.append(len(shingles))
                first.append(int(shingles.sum(dtype=np.uint64)) if len(shingles) else 0)
                second.append(int(mix(shingles + np.uint64(1)).sum(dtype=np.uint64)) if len(shingles) else 0)
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array(np.array(first, np.uint64).view(np.int64)),
                    pa.array(np.array(second, np.uint64).view(np.int64)),
                    pa.array(signatures, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "digest_a", "digest_b", "signature"],
            )

    schema = "doc_id long, n_shingles long, digest_a long, digest_b long, signature binary"
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(sketch, schema)


def _posting_keys(column: pa.Array) -> np.ndarray:
    """A positive number for each (coordinate, value) of each signature."""
    values = np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, COORDINATES)
    return (mix(values + _SEEDS) >> np.uint64(2)).astype(np.int64)


def _frequent_keys(classes: DataFrame) -> np.ndarray:
    """(coordinate, value) pairs that many classes share; at most ``FREQUENT`` per coordinate."""

    def count(batches):
        for batch in batches:
            keys, counts = np.unique(_posting_keys(batch.column(0)), return_counts=True)
            often = counts >= max(2, batch.num_rows // FREQUENT)
            yield pa.RecordBatch.from_arrays([pa.array(keys[often]), pa.array(counts[often])], names=["key", "n"])

    least = max(FREQUENT // 10, classes.count() // FREQUENT)
    found = classes.select("signature").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return np.sort(np.array([row.key for row in found.filter(F.col("n") >= least).select("key").collect()], np.int64))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by their first column, regrouped so that no value is cut in two."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table.column(0).to_numpy()
        done = int(np.searchsorted(keys, keys[-1]))
        rest = table.slice(done)
        if done:
            yield table.slice(0, done)
    if rest is not None:
        yield rest


def _groups(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The second column, and where each group of two or more equal first columns starts and ends."""
    keys = table.column(0).to_numpy()
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    ends = np.append(starts[1:], len(keys))
    several = ends - starts > 1
    return table.column(1).to_numpy(), starts[several], ends[several]


def _edges(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(a.copy()), pa.array(b.copy())], names=["a", "b"])


def _forest(size: int, linked) -> Iterator[tuple[int, int]]:
    """Edges that join what ``linked(one, others) -> flags`` joins, found breadth first."""
    left = np.arange(size)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            flags = linked(one, left)
            for other in left[flags]:
                yield int(one), int(other)
            queue.extend(left[flags])
            left = left[~flags]


def _candidates(classes: DataFrame) -> DataFrame:
    """Pairs of classes (a, b) that join all pairs with enough matching coordinates.

    Members of a frequent list are joined to the list itself, under a negative
    number, so that no list has to be gathered whole.
    """
    frequent = classes.sparkSession.sparkContext.broadcast(_frequent_keys(classes))
    prefix = COORDINATES - MATCHES + 1

    def post(batches):
        for batch in batches:
            keys = _posting_keys(batch.column(1))
            short = pa.array([row.tobytes() for row in keys.astype("<u2")], pa.binary())
            often = np.isin(keys, frequent.value)
            order = np.argsort(often, axis=1, kind="stable")[:, :prefix]
            rows = np.repeat(np.arange(len(keys)), prefix)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.take_along_axis(keys, order, 1).ravel()),
                    pa.array(np.take_along_axis(often, order, 1).ravel()),
                    batch.column(0).take(pa.array(rows)),
                    short.take(pa.array(rows)),
                ],
                names=["key", "frequent", "a", "signature"],
            )

    def merge(batches):
        for table in whole_groups(batches):
            members, starts, ends = _groups(table)
            signatures = np.frombuffer(b"".join(table.column(2).to_pylist()), "<u2").reshape(-1, COORDINATES)
            pairs = []
            for start, end in zip(starts, ends, strict=True):
                own = signatures[start:end]

                def similar(one, others, own=own):
                    return (own[others] == own[one]).sum(axis=1) >= MATCHES

                pairs += [(members[start + a], members[start + b]) for a, b in _forest(end - start, similar)]
            yield _edges(pairs)

    postings = staged(
        classes.select("doc_id", "signature").mapInArrow(post, "key long, frequent boolean, a long, signature binary"), "minhash"
    )
    lists = postings.filter("not frequent").select("key", "a", "signature").repartition("key").sortWithinPartitions("key")
    hubs = postings.filter("frequent").select("a", (-1 - F.col("key")).alias("b"))
    return lists.mapInArrow(merge, "a long, b long").unionByName(hubs)


class SharedShingles:
    """Compares one set of a group with many others at once."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(own) for own in sets])
        values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(values), bool)
        self.codes = np.split(codes, np.cumsum(self.sizes)[:-1])
        self.members = np.arange(len(sets))
        self.joined = codes

    def __call__(self, one: int, others: np.ndarray) -> np.ndarray:
        """Which of ``others``, a shrinking selection, are similar enough."""
        if 2 * len(others) < len(self.members):
            self.members, self.joined = others, np.concatenate([self.codes[other] for other in others])
        self.marked[self.codes[one]] = True
        sizes = self.sizes[self.members]
        shared = np.add.reduceat(self.marked[self.joined], np.cumsum(sizes) - sizes, dtype=np.int64)
        shared = shared[np.searchsorted(self.members, others)]
        self.marked[self.codes[one]] = False
        return 100 * shared >= self.percent * (self.sizes[one] + self.sizes[others] - shared)


def _confirmed(docs: DataFrame, candidates: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (a, b) that join all classes linked on their full sets."""
    groups = staged(
        connected_components(candidates, "a", "b").join(classes.select(F.col("doc_id").alias("node"), "n_shingles"), "node"), "minhash"
    )
    n_blocks = F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    blocks = staged(groups.groupBy("component").agg(n_blocks.alias("n_blocks"), F.count("*").alias("n")).filter("n > 1"), "minhash")
    own = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda other: (other != own) | (F.col("n_blocks") == 1))
    places = (
        groups.join(blocks, "component")
        .select("node", "component", own.alias("own"), F.explode(others).alias("other"))
        .select("node", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("group"))
    )

    def gather(batches):
        for batch in batches:
            sets = [own.tobytes() for own in shingle_sets(batch.column(2), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sets, pa.binary())], names=["group", "a", "shingles"])

    def confirm(batches):
        for table in whole_groups(batches):
            members, starts, ends = _groups(table)
            pairs = []
            for start, end in zip(starts, ends, strict=True):
                sets = [np.frombuffer(own.as_py(), np.uint64) for own in table.column(2).slice(start, end - start)]
                pairs += [(members[start + a], members[start + b]) for a, b in _forest(end - start, SharedShingles(sets, percent))]
            yield _edges(pairs)

    texts = docs.join(places, F.col("doc_id") == F.col("node")).select("group", F.col("doc_id").alias("a"), "text")
    sets = texts.mapInArrow(gather, "group long, a long, shingles binary")
    return sets.repartition("group").sortWithinPartitions("group").mapInArrow(confirm, "a long, b long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE, percent: int = SIMILARITY
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row; a component is named by its smallest id."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = staged(_sketches(docs, "doc_id", "text", size), "minhash")
    same_set = ["n_shingles", "digest_a", "digest_b"]
    filled = sketches.filter("n_shingles > 0 and doc_id is not null")
    firsts = staged(filled.groupBy(same_set).agg(F.min("doc_id").alias("first")), "minhash")
    classes = staged(
        filled.join(firsts, same_set).filter("doc_id = first").dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "signature"),
        "minhash",
    )
    links = staged(_confirmed(docs, _candidates(classes), classes, size, percent), "minhash")
    components = connected_components(links, "a", "b")
    named = staged(
        firsts.join(components, firsts["first"] == components["node"], "left").select(
            *same_set, F.coalesce("component", "first").alias("component")
        ),
        "minhash",
    )
    return sketches.join(named, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """Documents without those similar to one with a smaller id; all columns stay."""
    extra = near_duplicates(docs, percent=percent).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
