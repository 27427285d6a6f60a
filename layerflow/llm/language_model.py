"""Score texts by a word bigram model with deleted interpolation.

Words are lower-cased (A-Z) runs of anything but ASCII white space; every text
ends with one end token. All words and all pairs of neighbours of the training
documents are counted, however rare.

The probability of a word after another mixes the maximum-likelihood estimates
of the pair and of the word alone with a uniform one. Mixture weights depend
on how frequent the context is. They are learned by expectation-maximisation on
a tenth of the training documents, with the counts of the other nine tenths;
the final counts cover all of them. Held-out documents are only scored.

Counts of frequent words and of frequent pairs, at most ``HEAD_SHARE`` of each,
are broadcast. All other pairs are dealt out in packed arrays, so that a pair
takes a few bytes of a shuffle instead of a row. A pair goes where its rare word
goes, so the task that counts the pair can count that word as well; only pairs
of two rare words are joined to the table of word counts.

A NULL or empty text is the end token alone. Rows may repeat; each is scored by
itself. A row without id trains the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from layerflow.llm.tables import collected, id_remainder, read_table, staged
from layerflow.llm.words import NOT_SPACE, Words, column_words, mix

#: Words and pairs that make up one token in this many are broadcast; all others are dealt out.
HEAD_SHARE = 1_000_000
ADDED = 0.1
START, END = np.uint64(0), np.uint64(1)
#: Estimates are told apart by this many steps for each factor of two when weights are learned.
STEPS = 4
#: Tokens whose pairs are packed at once, and tokens for each task that counts pairs; both bound a task's memory.
BLOCK_TOKENS = 1 << 20
TASK_TOKENS = 4_000_000

#: Pairs bound for one task: how many, and their words, counts and marks as packed integers.
PACK = "part int, size int, before binary, after binary, n binary, mark binary"


class Head(NamedTuple):
    """Hashes of the frequent words in ascending order, from ``START`` and ``END`` on, and their (n, fit)."""

    words: np.ndarray
    counts: np.ndarray


class Model(NamedTuple):
    """Totals, frequent words, frequent pairs with their counts, mixture weights; rare pairs are counted in ``docs``."""

    tokens: int
    distinct: int
    head: Head
    pairs: np.ndarray
    pair_counts: np.ndarray
    weights: np.ndarray
    docs: DataFrame
    counts: DataFrame


class Counted(NamedTuple):
    """Distinct pairs, the pair of each entry, and counts of the pair and both words; ``open`` lacks those of ``before``."""

    codes: np.ndarray
    before: np.ndarray
    group: np.ndarray
    pair: np.ndarray
    context: np.ndarray
    word: np.ndarray
    open: np.ndarray
    rare: np.ndarray


def _token_stream(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each document, and where each document starts."""
    return np.insert(words.hashes, words.bounds[1:], END), words.bounds[:-1] + np.arange(len(words.bounds) - 1)


def _pair_codes(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One hash for two words."""
    return mix(mix(before + np.uint64(1)) ^ after)


def _places(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in the ascending ``known``, and whether it does."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    place = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return place, known[place] == values


def _pairs(column: pa.Array, head: Head) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(before, after, row) of every token, in blocks of whole texts; frequent words are given by their place in ``head``."""
    found, size = [], 0
    for row, words in column_words(column, NOT_SPACE):
        stream, starts = _token_stream(words)
        place, known = _places(head.words, stream)
        after = np.where(known, place.astype(np.uint64), stream)
        before = np.concatenate(([START], after[:-1]))
        before[starts] = START
        found.append((before, after, np.repeat(np.arange(row, row + len(starts)), np.diff(np.append(starts, len(stream))))))
        size += len(stream)
        if size >= BLOCK_TOKENS:
            yield tuple(np.concatenate(part) for part in zip(*found, strict=True))
            found, size = [], 0
    if found:
        yield tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _packed(values: np.ndarray) -> bytes:
    """Integers from 0 on by byte planes, the lowest first, without planes of zeros only."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return planes[: max(1, (int(values.max()).bit_length() + 7) // 8)].tobytes()


def _unpacked(data: pa.Scalar, size: int) -> np.ndarray:
    planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(-1, size)
    values = np.zeros((size, 8), np.uint8)
    values[:, : len(planes)] = planes.T
    return values.view("<u8").ravel()


def _packs(parts: int, frequent: int, before: np.ndarray, after: np.ndarray, *marks: np.ndarray) -> pa.RecordBatch:
    """Deal out pairs by their rare word, the second one first, or by both words if these are frequent."""
    rare_before, rare_after = before >= frequent, after >= frequent
    key = np.where(rare_after, after, np.where(rare_before, before, _pair_codes(before, after)))
    part = (mix(key) >> np.uint64(20)) % np.uint64(parts)
    # Pairs of frequent words have small numbers; apart from the others they pack into fewer bytes.
    group = (part * np.uint64(4) + rare_before * np.uint64(2) + rare_after).astype(np.min_scalar_type(4 * parts))
    order = np.argsort(group, kind="stable")
    group = group[order]
    starts = np.flatnonzero(np.diff(group, prepend=group[:1] + 1)) if len(group) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(group)))
    columns = [[_packed(x) for x in np.split(column[order], starts[1:])] if len(starts) else [] for column in (before, after, *marks)]
    arrays = [pa.array((group[starts] // 4).astype(np.int32)), pa.array(sizes.astype(np.int32)), *(pa.array(x, pa.binary()) for x in columns)]
    return pa.RecordBatch.from_arrays(arrays, names=["part", "size", "before", "after", "n", "mark"])


def _with_nulls(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """The batch with all columns of ``schema``; those it lacks are NULL."""
    columns = [batch.column(f.name).cast(f.type) if f.name in batch.schema.names else pa.nulls(len(batch), f.type) for f in schema]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _entries(batch: pa.RecordBatch) -> list[tuple[np.ndarray, ...]]:
    """(before, after, n, mark) of each pack."""
    columns = [batch.column(name) for name in ("before", "after", "n", "mark")]
    return [tuple(_unpacked(column[i], size) for column in columns) for i, size in enumerate(batch.column("size").to_pylist()) if size]


def _sums(group: np.ndarray, size: int, counts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.bincount(group, part, size) for part in counts], axis=1).astype(np.int64)


def _counted(before: np.ndarray, after: np.ndarray, counts: list[np.ndarray], head: Head) -> Counted:
    """Add up all entries of one task, which holds every entry of its rare pairs and of its rare words as second words."""
    codes, first, group = np.unique(_pair_codes(before, after), return_index=True, return_inverse=True)
    pair = _sums(group, len(codes), counts)
    before, after = before[first], after[first]
    frequent = len(head.words)
    rare_before, rare = before >= frequent, after >= frequent
    words, owner = np.unique(after[rare], return_inverse=True)
    own = _sums(owner, len(words), list(pair[rare].T))

    def of_words(ids: np.ndarray, is_rare: np.ndarray) -> np.ndarray:
        found = np.zeros((len(ids), len(counts)), np.int64)
        found[~is_rare] = head.counts[ids[~is_rare].astype(np.int64), : len(counts)]
        place, known = _places(words, ids[is_rare])
        if len(words):
            found[is_rare] = own[place] * known[:, None]
        return found

    return Counted(codes, before, group, pair, of_words(before, rare_before), of_words(after, rare), rare_before & rare, rare)


def _fits_weights(doc_id: Column) -> Column:
    """Whether a training document serves to learn the weights; independent of which ids are held out."""
    return F.pmod(F.xxhash64(doc_id.cast("string")), F.lit(10)) == 0


def _word_counts(docs: DataFrame) -> DataFrame:
    """(word, n, fit) over (doc_id, text): count in all documents, and in those that fit the weights."""

    def count(batches):
        for batch in batches:
            fits = batch.column(1).to_numpy(zero_copy_only=False)
            for _, after, row in _pairs(batch.column(0), Head(np.zeros(0, np.uint64), np.zeros((0, 2), np.int64))):
                words, group = np.unique(after, return_inverse=True)
                n, fit = _sums(group, len(words), [np.ones(len(row)), fits[row]]).T
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (words.view(np.int64), n, fit)], names=["word", "n", "fit"])

    words = docs.select("text", _fits_weights(F.col("doc_id")).alias("fits")).mapInArrow(count, "word long, n long, fit long")
    return words.groupBy("word").agg(F.sum("n").alias("n"), F.sum("fit").alias("fit"))


def _head(counts: DataFrame, tokens: int) -> Head:
    """The frequent words; ``START`` is as frequent as ``END``, and both always count as frequent."""
    rows = counts.filter((F.col("n") * HEAD_SHARE >= tokens) | (F.col("word") == int(END))).toPandas()
    words = rows.word.to_numpy(np.int64).view(np.uint64)
    found = rows[["n", "fit"]].to_numpy(np.int64)
    ends = found[words == END].sum(axis=0)
    order = np.argsort(words)
    order = order[words[order] != END]
    return Head(np.concatenate(([START, END], words[order])), np.concatenate(([ends, ends], found[order])))


def _with_contexts(found: DataFrame, counts: DataFrame, other_key: str) -> DataFrame:
    """``found`` with the word counts of ``before`` as own_n and own_fit; rows without it are spread by another column."""
    own = counts.select(F.col("word").alias("key"), F.col("n").alias("own_n"), F.col("fit").alias("own_fit"))
    return found.withColumn("key", F.coalesce("before", other_key)).join(own.hint("merge"), "key", "left")


def _counted_pairs(docs: DataFrame, counts: DataFrame, head: Head, tokens: int) -> DataFrame:
    """Pairs of (doc_id, text) that are frequent or fit the weights, with n and fit of the pair and of both words."""
    parts = _tasks(docs.sparkSession, tokens)
    shared = docs.sparkSession.sparkContext.broadcast(head)

    def deal(batches):
        head = shared.value
        for batch in batches:
            fits = batch.column(1).to_numpy(zero_copy_only=False)
            for before, after, row in _pairs(batch.column(0), head):
                _, first, group = np.unique(_pair_codes(before, after), return_index=True, return_inverse=True)
                n, fit = _sums(group, len(first), [np.ones(len(row)), fits[row]]).T
                yield _packs(parts, len(head.words), before[first], after[first], n, fit)

    def count(batches):
        entries = [entry for batch in batches for entry in _entries(batch)]
        if entries:
            before, after, n, fit = (np.concatenate(part) for part in zip(*entries, strict=True))
            entries.clear()
            found = _counted(before, after, [n, fit], shared.value)
            often = found.pair[:, 0] * HEAD_SHARE >= tokens
            kept = np.flatnonzero(often | (found.pair[:, 1] > 0))
            columns = {
                "pair": found.codes[kept].view(np.int64),
                "before": pa.array(found.before[kept].view(np.int64), mask=~found.open[kept]),
                "often": often[kept],
            }
            for name, part in (("", found.pair), ("before_", found.context), ("after_", found.word)):
                columns |= {f"{name}n": part[kept, 0], f"{name}fit": part[kept, 1]}
            yield pa.RecordBatch.from_pydict(columns)

    packs = docs.select("text", _fits_weights(F.col("doc_id")).alias("fits")).mapInArrow(deal, PACK)
    schema = "pair long, before long, often boolean, n long, fit long, before_n long, before_fit long, after_n long, after_fit long"
    found = _with_contexts(packs.repartitionById(parts, "part").mapInArrow(count, schema), counts, "pair")
    sides = {f"before_{x}": F.when(F.col("before").isNull(), F.col(f"before_{x}")).otherwise(F.coalesce(f"own_{x}", F.lit(0))) for x in ("n", "fit")}
    return found.withColumns(sides)


def mixture_weights(level: np.ndarray, estimates: np.ndarray, held: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights per context level that make held-out counts most probable; one row of ``estimates`` per event."""
    weights = np.full((64, estimates.shape[1]), 1 / estimates.shape[1])
    for _ in range(steps):
        parts = weights[level] * estimates
        parts *= (held / parts.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(level, part, 64) for part in parts.T], axis=1) + 0.1
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def _level(context: Column) -> Column:
    """0 for a context that was never seen, else its number of binary digits."""
    return (F.floor(F.log2(context + 0.5)) + 1).cast("int")


def _learned(pairs: DataFrame, tokens: int, distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Frequent pairs, their counts, and mixture weights per level; ``tokens`` and ``distinct`` are those outside the fitting part."""

    def step(share: Column) -> Column:
        return F.when(share > 0, F.round(F.log2(share) * STEPS)).cast("int")

    context = F.col("before_n") - F.col("before_fit")
    events = pairs.groupBy(
        _level(context).alias("level"),
        step((F.col("n") - F.col("fit")) / F.greatest(context, F.lit(1))).alias("pair_step"),
        step((F.col("after_n") - F.col("after_fit")) / F.lit(max(tokens, 1))).alias("single_step"),
        F.when(F.col("often"), F.col("pair")).otherwise(0).alias("code"),
    )
    rows = collected(events.agg(F.sum("fit").alias("times"), F.max("n").alias("n")))
    often = rows[rows.code != 0]
    codes = often.code.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    events = rows[rows.times > 0].groupby(["level", "pair_step", "single_step"], dropna=False).times.sum().reset_index()
    shares = [np.nan_to_num(np.exp2(events[name].to_numpy(float) / STEPS)) for name in ("pair_step", "single_step")]
    estimates = np.column_stack([*shares, np.full(len(events), 1 / (distinct + 1))])
    weights = mixture_weights(events.level.to_numpy(np.int64), estimates, events.times.to_numpy(float))
    weights[0, 0] = 0
    return codes[order], often.n.to_numpy(np.int64)[order], weights / weights.sum(axis=1, keepdims=True)


def _tasks(spark: SparkSession, tokens: int) -> int:
    return max(spark.sparkContext.defaultParallelism, -(-tokens // TASK_TOKENS))


def train(docs: DataFrame, counts: DataFrame) -> Model:
    """Model for (doc_id, text, held_out), given the word counts of the documents that aren't held out."""
    sums = [F.coalesce(F.sum(x), F.lit(0)) for x in ("n", "fit")]
    tokens, fit, distinct, kept = counts.agg(*sums, F.count("*"), F.count_if(F.col("n") > F.col("fit"))).first()
    head = _head(counts, tokens)
    pairs = _counted_pairs(docs.filter("not held_out"), counts, head, tokens)
    return Model(tokens, distinct, head, *_learned(pairs, tokens - fit, kept), docs, counts)


def _logs(model: Model, n: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """log10 of the mixed probability, from counts of the pair, its first and its second word; ``_log`` is the same for columns."""
    own = model.weights[(np.floor(np.log2(context + 0.5)) + 1).astype(np.int64)]
    return np.log10(own[:, 0] * n / np.maximum(context, 1) + own[:, 1] * word / max(model.tokens, 1) + own[:, 2] / (model.distinct + 1))


def _log(model: Model, n: Column, context: Column, word: Column) -> Column:
    own = [F.get(F.array(*map(F.lit, column.tolist())), _level(context)) for column in model.weights.T]
    return F.log10(own[0] * n / F.greatest(context, F.lit(1)) + own[1] * word / max(model.tokens, 1) + own[2] / (model.distinct + 1))


def _marked(docs: DataFrame, model: Model) -> tuple[DataFrame, int]:
    """(text, doc_id, held_out, counted, row) and the number of tasks for its pairs; row 0 is counted, not scored.

    Texts that the model was not trained with are joined by those that it was.
    """
    spark = docs.sparkSession
    marked = docs.select("text", "doc_id", "held_out", (~F.col("held_out")).alias("counted"), (F.monotonically_increasing_id() + 1).alias("row"))
    if docs is model.docs:
        return marked, _tasks(spark, model.tokens)
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    no_id = F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id")
    known = model.docs.filter("not held_out").select("text", no_id, "held_out", F.lit(True).alias("counted"), F.lit(0).cast("long").alias("row"))
    return marked.withColumn("counted", F.lit(False)).unionByName(known), _tasks(spark, model.tokens + size // 4)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, held_out, text) -> doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score."""
    marked, parts = _marked(docs, model)
    shared = docs.sparkSession.sparkContext.broadcast(model._replace(docs=None, counts=None))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sums = f"row long, doc_id {id_type}, held_out boolean, n_tokens long, known long, base double, own double"
    names = [field.split()[0] for field in sums.split(", ")]

    def deal(batches: Iterator[pa.RecordBatch]):
        """Score frequent pairs, one row of sums per text; pack all others."""
        model = shared.value
        frequent = len(model.head.words)
        singles = np.log10(model.head.counts[:, 0] + ADDED)
        for batch in batches:
            counted, rows = (batch.column(i).to_numpy(zero_copy_only=False) for i in (3, 4))
            for before, after, row in _pairs(batch.column(0), model.head):
                place, often = _places(model.pairs, _pair_codes(before, after))
                packs = _packs(parts, frequent, *(x[~often] for x in (before, after, counted[row], rows[row])))
                yield _with_nulls(packs, schema)
                known = after < frequent
                own, base = np.zeros(len(row)), np.zeros(len(row))
                base[known] = singles[after[known].astype(np.int64)]
                context, word = (model.head.counts[x[often].astype(np.int64), 0] for x in (before, after))
                own[often] = _logs(model, model.pair_counts[place[often]], context, word)
                first, size = int(row[0]), int(row[-1] - row[0]) + 1
                seen = known & (model.head.counts[np.where(known, after, 0).astype(np.int64), 0] > 0)
                n, seen, base, own = (np.bincount(row - first, x, size) for x in (np.ones(len(row)), seen, base, own))
                texts = rows[first : first + size]
                ids = [batch.column(i).slice(first, size) for i in (1, 2)]
                columns = [texts % parts, texts, *ids, n.astype(np.int64), seen.astype(np.int64), base, own]
                totals = pa.RecordBatch.from_pydict(dict(zip(["part", *names], columns, strict=True)))
                yield _with_nulls(totals.filter(pa.array(texts > 0)), schema)

    def add_up(batches: Iterator[pa.RecordBatch]):
        """Pass on the sums of texts, and add those of the rare pairs; pairs of two rare words still lack a count."""
        model, entries = shared.value, []
        for batch in batches:
            entries += _entries(batch)
            yield _with_nulls(batch.select(names).filter(batch.column("row").is_valid()), found_schema)
        if not entries:
            return
        before, after, n, rows = (np.concatenate(part) for part in zip(*entries, strict=True))
        entries.clear()
        found = _counted(before, after, [n], model.head)
        pair, context, word = found.pair[:, 0], found.context[:, 0], found.word[:, 0]
        logs = np.where(found.open, 0.0, _logs(model, pair, context, word))
        texts, owner = np.unique(rows, return_inverse=True)
        parts = (found.rare & (word > 0), np.where(found.rare, np.log10(word + ADDED), 0.0), logs)
        known, base, own = (np.bincount(owner, part[found.group], len(texts)) for part in parts)
        some = texts > 0
        columns = {"row": texts.astype(np.int64), "known": known.astype(np.int64), "base": base, "own": own}
        yield _with_nulls(pa.RecordBatch.from_pydict({name: x[some] for name, x in columns.items()}), found_schema)
        still = np.flatnonzero(found.open[found.group] & (rows > 0))
        group = found.group[still]
        columns = {"row": rows[still].astype(np.int64), "before": found.before[group].view(np.int64), "n": pair[group], "after_n": word[group]}
        yield _with_nulls(pa.RecordBatch.from_pydict(columns), found_schema)

    packed, found_ddl = f"{PACK}, {sums}", f"{sums}, before long, n long, after_n long"
    schema, found_schema = (to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (packed, found_ddl))
    dealt = marked.mapInArrow(deal, packed).repartitionById(parts, "part")
    found = _with_contexts(dealt.mapInArrow(add_up, found_ddl), model.counts, "row")
    last = _log(model, F.col("n"), F.coalesce("own_n", F.lit(0)), F.col("after_n"))
    found = found.withColumn("own", F.when(F.col("before").isNull(), F.col("own")).otherwise(last))
    spread = float(np.log10(model.tokens + ADDED * (model.distinct + 1)))
    totals = found.groupBy("row").agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in ("doc_id", "held_out", "n_tokens")),
        *(F.sum(name).alias(name) for name in ("known", "base", "own")),
    )
    return totals.select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.col("known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * spread).alias("base_score"),
        F.col("own").alias("score"),
    )


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its log10 probability; a tenth of the ids is held out of all training."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", (id_remainder(F.col("doc_id"), 10) == 0).alias("held_out")
    )
    counts = staged(_word_counts(docs.filter("not held_out")), "language-model")
    return score(docs, train(docs, counts))
