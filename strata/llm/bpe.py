"""Byte-pair encoding over a contiguous array of adjacent ranks, and decoding.

A word is held as its part boundaries and, beside them, the merge rank of each
pair of neighbouring parts. The smallest rank is found by scanning the array,
its boundary is deleted, and the ranks on both sides are refreshed. For the
short words of ordinary text this beats any heap; very long words use one, as
scanning them again and again would take quadratic time.
"""

from __future__ import annotations

import heapq
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import map_batches
from strata.llm.vocabulary import END, Memo, Vocabulary, pair

# Parts above which a word's merges are found with a heap.
LONG_WORD = 256
# Distinct chunks and words whose ids a task remembers.
KNOWN_CHUNKS = 400_000
KNOWN_WORDS = 200_000
NEVER = 1 << 60


def symbols(word: str, vocabulary: Vocabulary) -> list[int]:
    """Ids of the single characters of a word; a final end mark belongs to the last one."""
    ids = vocabulary.ids
    if word[-1] == END:
        return [*map(ids.__getitem__, word[:-2]), ids[word[-2:]]]
    return [*map(ids.__getitem__, word)]


def merge_short(parts: list[int], vocabulary: Vocabulary) -> list[int]:
    """Tokens after all merges, found by scanning the array of adjacent ranks.

    Entry i of the array is the boundary between parts i and i + 1, with the
    rank of deleting it.
    """
    rank, merged = vocabulary.joins.get, vocabulary.merged
    near = [rank(a << 24 | b, NEVER) for a, b in zip(parts, parts[1:])]
    while near and (least := min(near)) != NEVER:
        i = near.index(least)
        parts[i] = token = merged[least]
        del parts[i + 1], near[i]
        if i < len(near):
            near[i] = rank(token << 24 | parts[i + 1], NEVER)
        if i:
            near[i - 1] = rank(parts[i - 1] << 24 | token, NEVER)
    return parts


def merge_long(parts: list[int], vocabulary: Vocabulary) -> list[int]:
    """The same tokens as :func:`merge_short`, in n log n time."""
    n, joins = len(parts), vocabulary.joins
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(joins[p], i, p) for i, p in enumerate(map(pair, parts, parts[1:])) if p in joins]
    heapq.heapify(heap)
    while heap:
        rank, i, found = heapq.heappop(heap)
        j = after[i]
        if parts[i] < 0 or j >= n or pair(parts[i], parts[j]) != found:
            continue  # one of the two was merged since
        parts[i], parts[j], after[i] = vocabulary.merged[rank], -1, after[j]
        if after[i] < n:
            before[after[i]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] < n and (p := pair(parts[left], parts[after[left]])) in joins:
                heapq.heappush(heap, (joins[p], left, p))
    return [p for p in parts if p >= 0]


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Encodes texts to packed token ids and decodes them."""

    def __init__(self, definition: str):
        self.vocabulary = Vocabulary(definition)
        self._words = Memo(self._word, KNOWN_WORDS)
        self._chunks = Memo(self._chunk, KNOWN_CHUNKS)
        self._names = self.vocabulary.names

    def _word(self, word: str) -> bytes:
        merge = merge_short if len(word) <= LONG_WORD else merge_long
        return packed(merge(symbols(word + END, self.vocabulary), self.vocabulary))

    def _chunk(self, chunk: str) -> bytes:
        return b"".join(
            self._words[word] if special is None else packed([special])
            for word, special in self.vocabulary.words(chunk)
        )

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers, one after the other."""
        return b"".join(map(self._chunks.__getitem__, self.vocabulary.chunks(text or "")))

    def decode(self, packed: bytes) -> str:
        """Token texts joined by spaces, end marks and special tokens included."""
        return " ".join(map(self._names.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=1)
def known_encoder(definition: str) -> Encoder:
    """The worker process's encoder, which keeps the words it knows from task to task."""
    return Encoder(definition)


def encode_texts(df: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's token ids and the text decoded from them.

    Returns ``id_col``, ``n_tokens``, ``tokens`` (ids as packed little-endian
    unsigned 32-bit integers, the layout of token shards) and ``decoded``. A
    null or empty text gives no tokens and an empty decoded text; repeated rows
    are encoded each on their own; other columns are not read. Texts of any
    length are encoded whole, without added special tokens.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file

    def build():
        encoder = known_encoder(shared.value)

        def encode(batch: pa.RecordBatch) -> dict[str, object]:
            tokens = [encoder.encode(text) for text in batch.column(1).to_pylist()]
            return {
                "__id": batch.column(0),
                "n_tokens": [len(t) // 4 for t in tokens],
                "tokens": tokens,
                "decoded": [encoder.decode(t) for t in tokens],
            }

        return encode

    kind = df.schema[id_col].dataType.simpleString()
    rows = df.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text"))
    schema = f"__id {kind}, n_tokens bigint, tokens binary, decoded string"
    return map_batches(rows, schema, build).withColumnRenamed("__id", id_col)
