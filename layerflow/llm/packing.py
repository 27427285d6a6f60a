"""Pack tokenised documents into training sequences of equal cost.

Documents are taken in groups of about ``GROUP_TOKENS`` tokens, all within one
task and without a shuffle. In a group the total cost of a sequence is
estimated as linear plus quadratic attention cost of its pieces. Documents go,
largest first, to the lowest-cost sequence that still has room; what doesn't
fit there is cut off and placed next. A group fills whole sequences only; its
last tokens wait for the next group, and the last tokens of a task fill
sequences whose lengths are powers of two. So no sequence needs padding.

Every document ends with one end token. A NULL or empty text is a document of
that token alone. Each token lies in exactly one piece. Pieces of one document
may lie in several sequences. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from layerflow.llm.tables import read_table

CAPACITY = 1024
END_TOKEN = 0
GROUP_TOKENS = 1 << 21
#: Cost of a piece of n tokens: n + n * n / BALANCE; both parts are equal at BALANCE tokens.
BALANCE = 1024
#: White space longer than this is left to the slower, exact tokenizer.
LONG_SPACE = re.compile(r"\s{50000}")
#: How byte-level BPE splits a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PACKED = {
    "start": T.LongType(),
    "length": T.LongType(),
    "ids": T.BinaryType(),
    "doc_tokens": T.LongType(),
    "sequence_id": T.LongType(),
    "offset": T.LongType(),
}


class ByteLevelTokenizer:
    """Token ids of a byte-level BPE tokenizer file.

    Merging by rank gives the same ids several times faster than the file's
    own library, which remains in use for texts that the fast one can't split
    and for those that spell out a special token, such as ``<|endoftext|>``.
    """

    def __init__(self, tokenizer_json: str):
        self.exact = Tokenizer.from_str(tokenizer_json)
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(256) if byte not in printable]
        byte_of = {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}
        vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
        self.special = {token["content"] for token in json.loads(tokenizer_json)["added_tokens"]}
        ranks = {bytes(map(byte_of.get, token)): rank for token, rank in vocabulary.items() if token not in self.special}
        self.fast = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        if any(token in text for token in self.special) or (len(text) >= 50_000 and LONG_SPACE.search(text)):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


@lru_cache(maxsize=1)
def load_tokenizer(tokenizer_json: str) -> ByteLevelTokenizer:
    """One tokenizer per worker process, kept between its tasks."""
    return ByteLevelTokenizer(tokenizer_json)


def piece_cost(tokens: int) -> float:
    """Linear plus quadratic cost of attending within a piece."""
    return tokens + tokens * tokens / BALANCE


def fill(lengths: list[int], rooms: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Place documents in sequences: (document, first token, tokens, sequence, offset).

    ``lengths`` must add up to at least the ``rooms`` of all sequences; tokens
    that remain when every sequence is full are left out.
    """
    waiting = [(-length, document, 0) for document, length in enumerate(lengths) if length]
    heapq.heapify(waiting)
    open_sequences = [(0.0, sequence) for sequence in range(len(rooms))]
    free = list(rooms)
    placed = []
    while open_sequences:
        cost, sequence = heapq.heappop(open_sequences)
        negative, document, first = heapq.heappop(waiting)
        tokens = min(-negative, free[sequence])
        placed.append((document, first, tokens, sequence, rooms[sequence] - free[sequence]))
        free[sequence] -= tokens
        if free[sequence]:
            heapq.heappush(open_sequences, (cost + piece_cost(tokens), sequence))
        if tokens < -negative:
            heapq.heappush(waiting, (negative + tokens, document, first + tokens))
    return placed


def powers_of_two(tokens: int) -> list[int]:
    """The powers of two that add up to a number, largest first."""
    return [1 << bit for bit in reversed(range(tokens.bit_length())) if tokens >> bit & 1]


def pack(
    docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece: doc_id and the columns of ``PACKED``.

    ``start`` is the number of the document's tokens before the piece, ``ids``
    holds its token ids as little-endian unsigned 32-bit numbers, and
    ``offset`` is its place in the sequence. ``capacity`` is a power of two.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_field = docs.schema[doc_id]

    def packed(batches):
        tokenizer = load_tokenizer(shared.value)
        sequences = TaskContext.get().partitionId() << 33
        # Tokens not yet packed: id of the document, its ids, tokens of it packed before, all its tokens.
        waiting: list[tuple[object, bytes, int, int]] = []
        held = 0

        def rows(last: bool) -> pa.RecordBatch:
            nonlocal waiting, held, sequences
            rooms = [capacity] * (held // capacity) + (powers_of_two(held % capacity) if last else [])
            lengths = [len(ids) // 4 for _, ids, _, _ in waiting]
            columns: list[list] = [[] for _ in range(7)]
            used = [0] * len(waiting)
            for document, first, tokens, sequence, offset in fill(lengths, rooms):
                name, ids, before, total = waiting[document]
                used[document] = first + tokens
                piece = ids[4 * first : 4 * (first + tokens)]
                for column, value in zip(
                    columns, (name, before + first, tokens, piece, total, sequences + sequence, offset), strict=True
                ):
                    column.append(value)
            sequences += len(rooms)
            waiting = [
                (name, ids[4 * n :], before + n, total)
                for n, (name, ids, before, total) in zip(used, waiting, strict=True)
                if 4 * n < len(ids)
            ]
            held = sum(len(ids) // 4 for _, ids, _, _ in waiting)
            kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names=names
            )

        names = [doc_id, *PACKED]
        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for name, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.array([*tokenizer.encode(text.as_py()), END_TOKEN], "<u4").tobytes()
                waiting.append((name.as_py(), ids, 0, len(ids) // 4))
                held += len(ids) // 4
                if held >= GROUP_TOKENS:
                    yield rows(last=False)
        if held:
            yield rows(last=True)

    schema = T.StructType([id_field, *(T.StructField(name, kind) for name, kind in PACKED.items())])
    return docs.select(doc_id, text).mapInArrow(packed, schema)


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file, by default from the folder named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    pieces = pack(read_table(spark, sf_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
