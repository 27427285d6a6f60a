"""Find and remove benchmark passages in a training corpus.

Benchmark texts are cut into windows of ``WINDOW`` consecutive words (an item
of fewer words is one window). A hash set of the windows is broadcast, every
document is scanned once, and a hit counts only when the words themselves
agree. The benchmark is handled in blocks of at most ``BLOCK_CHARS``
characters, one pass each, so what is broadcast stays bounded however large
the benchmark is. Documents are never shuffled.

Words are runs of ASCII letters and digits and of any character outside
ASCII, with A-Z lower-cased. NULL and empty texts have no words and no hits;
an item without words matches nothing; an item listed twice counts once.
Other columns pass through, whatever their names.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.llm.tables import read_table, staged, unused_name, with_array
from layerflow.llm.words import ALPHANUMERIC, column_words, combine, run_starts

WINDOW = 13
#: A document is contaminated when at least one word in this many is hit.
HIT_SHARE = 20
BLOCK_CHARS = 16_000_000

MARKS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)
_MARKS_ARROW = pa.struct(
    [("n_words", pa.int64()), ("hits", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))]
)

#: Window length -> hash of the window -> (its words, ids of the items that hold it).
Windows = dict[int, dict[int, list[tuple[bytes, list[str]]]]]


def benchmark_windows(items: list[tuple[str | None, str | None]], size: int = WINDOW) -> Windows:
    """The windows of some benchmark items, for scanning."""
    found: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for item_id, text in items:
        for _, words in column_words(pa.array([text], pa.large_string()), ALPHANUMERIC):
            length = min(size, len(words.hashes))
            if length:
                for first, code in enumerate(combine(words.hashes, length).tolist()):
                    found[length][code][words.joined(first, length)].add(item_id)
    return {
        length: {code: [(text, sorted(ids - {None})) for text, ids in texts.items()] for code, texts in codes.items()}
        for length, codes in found.items()
    }


def _runs(flags: np.ndarray) -> list[list[int]]:
    """[start, end) of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return edges.reshape(-1, 2).tolist()


def scan_texts(column: pa.Array, windows: Windows) -> tuple[np.ndarray, dict[int, tuple[list[list[int]], set[str]]]]:
    """Words per text, and for texts with hits their hit words as [start, end) runs and the items found."""
    codes = {length: np.sort(np.array(list(table), np.uint64)) for length, table in windows.items()}
    counts, found = [np.zeros(0, np.int64)], {}
    for row, words in column_words(column, ALPHANUMERIC):
        counts.append(np.diff(words.bounds))
        hit = np.zeros(len(words.hashes), bool)
        items: dict[int, set[str]] = defaultdict(set)
        for length, table in windows.items():
            firsts = run_starts(words, length)
            seen = combine(words.hashes, length)[firsts]
            place = np.minimum(np.searchsorted(codes[length], seen), len(codes[length]) - 1)
            same = np.flatnonzero(codes[length][place] == seen)
            owners = np.searchsorted(words.bounds, firsts[same], "right") - 1
            for first, code, owner in zip(firsts[same].tolist(), seen[same].tolist(), owners.tolist(), strict=True):
                text = words.joined(first, length)
                for known, ids in table[code]:
                    if known == text:
                        hit[first : first + length] = True
                        items[owner].update(ids)
        for owner, ids in items.items():
            found[row + owner] = _runs(hit[words.bounds[owner] : words.bounds[owner + 1]]), ids
    return np.concatenate(counts), found


def _merged(runs: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str | None, str]]]:
    """Benchmark items in blocks of bounded size, streamed through the driver one partition at a time.

    Items without id count, too: their passages are hits that name no item.
    """
    block, chars = [], 0
    rows = benchmark.select(F.col(item_id).cast("string"), text).dropna(subset=[text]).distinct()
    for row in rows.toLocalIterator():
        if block and chars + len(row[1]) > BLOCK_CHARS:
            yield block
            block, chars = [], 0
        block.append((row[0], row[1]))
        chars += len(row[1])
    yield block


def mark_passages(
    docs: DataFrame, benchmark: DataFrame, marks: str, text: str = "text", item_id: str = "item_id", size: int = WINDOW
) -> DataFrame:
    """Documents with a new column ``marks``: number of words, hit words as [start, end) runs, items found."""
    spark = docs.sparkSession
    marked = None
    for block in _blocks(benchmark, item_id, "text"):
        windows = spark.sparkContext.broadcast(benchmark_windows(block, size))
        first_pass = marked is None

        def scan(batches, windows=windows, first_pass=first_pass):
            for batch in batches:
                counts, found = scan_texts(batch.column(batch.schema.get_field_index(text)), windows.value)
                if first_pass:
                    before = [((), ())] * batch.num_rows
                else:
                    before = [(m["hits"], m["items"]) for m in batch.column(batch.num_columns - 1).to_pylist()]
                    batch = batch.select(range(batch.num_columns - 1))
                rows = []
                for row, (n_words, (hits, items)) in enumerate(zip(counts.tolist(), before, strict=True)):
                    if row in found:
                        hits, items = _merged([*hits, *found[row][0]]), sorted({*items, *found[row][1]})
                    rows.append({"n_words": n_words, "hits": hits, "items": items})
                yield with_array(batch, marks, pa.array(rows, _MARKS_ARROW))

        if first_pass:
            marked = docs.mapInArrow(scan, T.StructType([*docs.schema.fields, T.StructField(marks, MARKS)]))
        else:
            marked = staged(marked, "decontamination").mapInArrow(scan, marked.schema)
    return marked


def hit_words(marks: str) -> Column:
    """Number of words inside any benchmark window."""
    return F.aggregate(F.col(marks)["hits"], F.lit(0).cast("long"), lambda n, run: n + run[1] - run[0])


def is_contaminated(marks: str, share: int = HIT_SHARE) -> Column:
    """True when some word is hit and hit words are at least one in ``share``."""
    return (hit_words(marks) > 0) & (share * hit_words(marks) >= F.col(marks)["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, share: int = HIT_SHARE) -> DataFrame:
    """Documents without those that are contaminated; all others stay as they are."""
    marks = unused_name(docs.columns, "marks")
    return mark_passages(docs, benchmark, marks).filter(~is_contaminated(marks, share)).drop(marks)


def cut_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """All documents, their texts without the benchmark passages found in them."""
    marks = unused_name(docs.columns, "marks")

    def cut(batches):
        for batch in batches:
            place = batch.schema.get_field_index(text)
            texts = batch.column(place).to_pylist()
            for row, found in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if found["hits"]:
                    raw = texts[row].encode()
                    words = next(column_words(pa.array([texts[row]]), ALPHANUMERIC))[1]
                    for first, end in reversed(found["hits"]):
                        raw = raw[: words.starts[first]] + raw[words.ends[end - 1] :]
                    texts[row] = raw.decode()
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return mark_passages(docs, benchmark, marks, text).mapInArrow(cut, docs.schema)


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its hit words and a digest of the benchmark items found in it."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    marked = mark_passages(docs, read_table(spark, sf_dir, "benchmark"), "marks")
    items = F.col("marks")["items"]
    return marked.select(
        "doc_id",
        F.col("marks")["n_words"].alias("n_words"),
        hit_words("marks").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(items)), 256).alias("items_sha256"),
        is_contaminated("marks").alias("contaminated"),
    )
