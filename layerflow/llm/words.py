"""Words of whole columns of text, found and hashed with array operations.

Operators that need every word of a corpus call these helpers inside
``mapInArrow``: a block of documents is one byte array, so the cost is a few
nanoseconds a byte and memory is bounded by ``BLOCK_BYTES`` or, if longer, by
the longest single document. NULL texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Runs of anything but ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Runs of ASCII letters and digits and of any character outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Words of a block of documents, in order.

    ``bounds[i]:bounds[i + 1]`` are the words of document ``i``; ``starts``
    and ``ends`` are byte positions in ``text``, the lower-cased block, where
    document ``i`` begins at ``offsets[i]``.
    """

    text: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    def owner(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def stems(self, length: int) -> np.ndarray:
        """Hash of the first ``length`` bytes of each word; of the whole word if it is shorter."""
        return _range_hashes(self.sums, self.starts, np.minimum(self.ends, self.starts + length))

    def joined(self, first: int, count: int) -> bytes:
        """``count`` words from word ``first`` on, joined by single spaces."""
        return b" ".join(
            self.text[a:b].tobytes()
            for a, b in zip(self.starts[first : first + count], self.ends[first : first + count], strict=True)
        )


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, bytes, offsets) blocks of whole documents."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    _, offset_buffer, data_buffer = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < length:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(max(length, BLOCK_BYTES), base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if length > 4 * BLOCK_BYTES:
            return tables[0], tables[1]
        _powers = tables[0], tables[1]
    return _powers


def _range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range, wherever it lies, from running sums of the bytes."""
    return mix((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])


def document_runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true bytes; a run never crosses into the next document."""
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads], stops[tails] = inside[heads], inside[tails]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def split_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> Words:
    """Lower-case A-Z and find every run of ``kind`` bytes within each document."""
    text = LOWER[data]
    inside = kind[text]
    starts, ends = document_runs(inside, offsets)
    powers, _ = _power_tables(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers[: len(text)], out=sums[1:])
    return Words(text, offsets, starts, ends, np.searchsorted(starts, offsets), _range_hashes(sums, starts, ends), sums)


def column_words(column: pa.Array, kind: np.ndarray) -> Iterator[tuple[int, Words]]:
    """(first row, words) of each block of a string column."""
    for row, data, offsets in text_blocks(column):
        yield row, split_words(data, offsets, kind)


def combine(hashes: np.ndarray, count: int) -> np.ndarray:
    """Hash of each run of ``count`` consecutive word hashes, across documents too."""
    size = max(0, len(hashes) - count + 1)
    total = np.zeros(size, np.uint64)
    for j in range(count):
        total = total * _STEP + hashes[j : j + size]
    return mix(total + np.uint64(count))


def run_starts(words: Words, count: int) -> np.ndarray:
    """First words of the runs of ``count`` words that stay within one document."""
    size = max(0, len(words.hashes) - count + 1)
    room = np.repeat(words.bounds[1:], np.diff(words.bounds))[:size]
    return np.flatnonzero(np.arange(size) + count <= room)
