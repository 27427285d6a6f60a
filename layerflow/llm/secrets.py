"""Find secrets in texts by fixed patterns and by how random a string looks.

Patterns: an assignment to a name such as ``password`` or ``api_key``, access
key ids, and long runs of hexadecimal digits. The method adds strings that no
pattern covers: two first-order character Markov models, one of random
strings and one of ordinary identifiers, are trained from labelled samples,
and a long unbroken string counts as ``random`` when its log-likelihood ratio
is at least ``MIN_RATIO``. If a string as a whole is ordinary, as a long path
is, its parts between ``/`` and ``=`` are judged. Where a pattern covers a part
of a string, the rest of it is judged.

A NULL or empty text has no secrets. Positions are code points, ends are
exclusive. Without any sample of one kind its model is uniform. Other columns
pass through, whatever their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerflow.llm.tables import read_table, staged, with_array
from layerflow.llm.toxicity import maximal_segments
from layerflow.llm.words import document_runs, text_blocks

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_DIGITS = re.compile(r"[0-9a-f]{32,}")
PART = re.compile(rb"[^/=]+")
KINDS = ("assign", "access", "hex", "random")

#: Shortest string that the models judge, and shortest one that serves as a sample of an identifier.
MIN_LENGTH = 20
MIN_SAMPLE = 12
#: Least log-likelihood ratio, in nats, of random string over identifier.
MIN_RATIO = 10.0
#: A string of fewer different symbols is a repetition, not a random string.
MIN_DISTINCT = 8
#: Transitions that the plain frequencies of symbols count for in each context.
FALLBACK = 10.0

SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/="
_CODE = np.full(256, -1, np.int64)
_CODE[list(SYMBOLS)] = np.arange(len(SYMBOLS))
_STATES = len(SYMBOLS) + 1
_HEX_SHAPE = bytes(104 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
_HINTS = (b"passw", b"secret", b"token", b"apikey", b"api_key")

SPANS = T.ArrayType(
    T.StructType(
        [T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
    )
)
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class Span(NamedTuple):
    start: int
    rank: int
    end: int


def pattern_spans(text: str, raw: bytes) -> list[Span]:
    """Matches of the fixed patterns; each pattern runs only where a plain search finds its hint."""
    spans = []
    lowered = raw.lower()
    if any(hint in lowered for hint in _HINTS):
        spans += [Span(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    if b"AKIA" in raw:
        spans += [Span(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    if b"h" * 32 in raw.translate(_HEX_SHAPE):
        spans += [Span(m.start(), 2, m.end()) for m in HEX_DIGITS.finditer(text)]
    return sorted(spans)


def long_strings(column: pa.Array, shortest: int) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    """Each text as bytes with its runs of symbols of at least ``shortest`` bytes, as [start, end) byte pairs."""
    for _, data, offsets in text_blocks(column):
        starts, ends = document_runs(_CODE[data] >= 0, offsets)
        long = ends - starts >= shortest
        starts, ends = starts[long], ends[long]
        places = np.searchsorted(starts, offsets)
        for row in range(len(offsets) - 1):
            base = int(offsets[row])
            own = slice(places[row], places[row + 1])
            yield (
                data[base : offsets[row + 1]].tobytes(),
                list(zip((starts[own] - base).tolist(), (ends[own] - base).tolist(), strict=True)),
            )


def _in_points(raw: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of symbols, in order, with their positions in code points instead of bytes."""
    found, byte, point = [], 0, 0
    for start, end in runs:
        point += len(raw[byte:start].decode(errors="replace"))
        found.append((point, point + end - start))
        byte, point = end, point + end - start
    return found


def labelled_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """Strings of a corpus as training samples: (value, random).

    Values that a fixed pattern marks as secret are random strings; every
    other unbroken string of ``MIN_SAMPLE`` or more symbols is an identifier.
    """

    def samples(batches):
        for batch in batches:
            values, labels = [], []
            for raw, runs in long_strings(batch.column(0), MIN_SAMPLE):
                if not runs:
                    continue
                values += [raw[start:end].decode() for start, end in runs]
                secret = pattern_spans(raw.decode(errors="replace"), raw)
                labels += _begin_inside(_in_points(raw, runs), secret) if secret else [False] * len(runs)
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.string()), pa.array(labels, pa.bool_())], names=["value", "random"])

    # Written before training reads them, so that a task never needs two Python workers at once.
    return staged(docs.select(text).mapInArrow(samples, "value string, random boolean"), "secrets")


def _begin_inside(runs: list[tuple[int, int]], spans: list[Span]) -> list[bool]:
    """Whether each run begins within a span; both are sorted by start."""
    inside, next_span, reach = [], 0, 0
    for start, _ in runs:
        while next_span < len(spans) and spans[next_span].start <= start:
            reach = max(reach, spans[next_span].end)
            next_span += 1
        inside.append(start < reach)
    return inside


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each character transition, from samples (value string, random boolean).

    Transitions are counted on the executors over all samples; at most two
    per pair of symbols reach the driver.
    """

    def transitions(batches):
        counts = np.zeros((2, _STATES, _STATES), np.int64)
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for row, data, offsets in text_blocks(batch.column(0)):
                codes = _CODE[data]
                before = np.concatenate(([_STATES - 1], codes[:-1]))
                before[offsets[:-1][offsets[:-1] < len(data)]] = _STATES - 1
                owner = np.repeat(labels[row : row + len(offsets) - 1], np.diff(offsets)).astype(np.int64)
                known = (codes >= 0) & (before >= 0)
                np.add.at(counts, (owner[known], before[known], codes[known]), 1)
        label, before, after = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x.astype(np.int64)) for x in (label, before, after, counts[label, before, after])],
            names=["label", "before", "after", "n"],
        )

    found = (
        samples.dropna()
        .select("value", "random")
        .mapInArrow(transitions, "label long, before long, after long, n long")
        .groupBy("label", "before", "after")
        .agg(F.sum("n").alias("n"))
    )
    counts = np.zeros((2, _STATES, _STATES - 1))
    for row in found.toLocalIterator():
        counts[row.label, row.before, row.after] += row.n
    # A rarely seen context falls back on how often each symbol occurs at all.
    single = counts.sum(axis=1, keepdims=True) + 0.5
    counts += FALLBACK * single / single.sum(axis=2, keepdims=True)
    logs = np.log(counts / counts.sum(axis=2, keepdims=True))
    return logs[1] - logs[0]


def ratio(value: bytes, model: np.ndarray) -> float:
    """Log-likelihood ratio of random string over identifier."""
    codes = _CODE[np.frombuffer(value, np.uint8)]
    return float(model[np.concatenate(([_STATES - 1], codes[:-1])), codes].sum())


def looks_random(value: bytes, model: np.ndarray) -> bool:
    return len(set(value)) >= MIN_DISTINCT and ratio(value, model) >= MIN_RATIO


def random_parts(value: bytes, model: np.ndarray) -> list[tuple[int, int]]:
    """Where a string looks random: all of it, or else runs of its parts between ``/`` and ``=``."""
    if len(value) < MIN_LENGTH:
        return []
    if looks_random(value, model):
        return [(0, len(value))]
    parts = [m.span() for m in PART.finditer(value)]
    scores = np.array([ratio(value[a:b], model) for a, b in parts])
    found = []
    for first, last, _ in maximal_segments(scores):
        whole = (parts[first][0], parts[last - 1][1])
        for a, b in [whole] if looks_random(value[slice(*whole)], model) else parts[first:last]:
            if b - a >= MIN_LENGTH and looks_random(value[a:b], model):
                found.append((a, b))
    return found


def uncovered(runs: list[tuple[int, int]], spans: list[Span]) -> Iterator[tuple[int, int, int]]:
    """What spans leave of each run, as (number of the run, start, end); both are sorted by start."""
    joined: list[list[int]] = []
    for span in spans:
        if joined and span.start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], span.end)
        else:
            joined.append([span.start, span.end])
    first = 0
    for number, (start, end) in enumerate(runs):
        while first < len(joined) and joined[first][1] <= start:
            first += 1
        at = first
        while at < len(joined) and joined[at][0] < end:
            if joined[at][0] > start:
                yield number, start, joined[at][0]
            start = joined[at][1]
            at += 1
        if start < end:
            yield number, start, end


def _spans(column: pa.Array, model: np.ndarray) -> Iterator[tuple[str, list[Span]]]:
    """Each text with all its secrets, by start, then kind."""
    for raw, runs in long_strings(column, MIN_LENGTH):
        content = raw.decode(errors="replace")
        fixed = pattern_spans(content, raw)
        spans, points = list(fixed), _in_points(raw, runs)
        for number, a, b in uncovered(points, fixed):
            shift = runs[number][0] - points[number][0]
            spans += [Span(a + first, 3, a + last) for first, last in random_parts(raw[a + shift : b + shift], model)]
        yield content, sorted(spans)


def find_secrets(docs: DataFrame, model: np.ndarray, found: str, text: str = "text") -> DataFrame:
    """Documents with a new column ``found``: all secrets as (kind, start, end), by start, then kind."""

    def scan(batches):
        for batch in batches:
            rows = [
                [{"kind": KINDS[s.rank], "start": s.start, "end": s.end} for s in spans]
                for _, spans in _spans(batch.column(batch.schema.get_field_index(text)), model)
            ]
            yield with_array(batch, found, pa.array(rows, _SPANS_ARROW))

    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, T.StructField(found, SPANS)]))


def _hidden(text: str, spans: list[Span], mark: str) -> str:
    """The text with ``mark`` for each group of overlapping spans, which are sorted by start."""
    pieces, done = [], 0
    for span in spans:
        if span.end > done:
            if span.start >= done:
                pieces += [text[done : span.start], mark]
            done = span.end
    return "".join([*pieces, text[done:]])


def redact(docs: DataFrame, model: np.ndarray, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """All documents, each secret in their texts replaced by ``mark``."""

    def hide(batches):
        for batch in batches:
            place = batch.schema.get_field_index(text)
            clean = [_hidden(content, spans, mark) if spans else None for content, spans in _spans(batch.column(place), model)]
            changed = pa.array([content is not None for content in clean], pa.bool_())
            column = pc.replace_with_mask(batch.column(place), changed, pa.array([c for c in clean if c is not None], batch.column(place).type))
            columns = [column if i == place else other for i, other in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(hide, docs.schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its number of secrets by pattern and where all secrets lie."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, train(labelled_samples(docs)), "found")
    by_pattern = F.filter("found", lambda s: s["kind"] != "random")

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(_listed(by_pattern), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )
