"""Removes benchmark passages from training text.

The windows of all benchmark items form a hash set that every task holds. Each
document's words are mapped to the benchmark's word numbers, the rolling hash
of every window is looked up in the set, and hits are verified word by word.
Documents are never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import map_batches

WINDOW = 10
# Most benchmark text that is broadcast at once, in bytes. A larger benchmark is
# scanned in parts of this size, one pass over the documents for each.
PART_BYTES = 64 << 20

# Bytes of UTF-8 text that belong to words: digits, letters and everything
# beyond ASCII. A-Z becomes a-z, every other byte a space.
_FOLD = bytes(
    b | 0x20 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)
_WORD = re.compile(rb"[^ ]+")


def words(text: bytes) -> list[bytes]:
    """Folded words of a UTF-8 text."""
    return text.translate(_FOLD).split()


class Windows:
    """Every window of the benchmark items, found by rolling hash."""

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        self.number: dict[bytes, int] = {}
        self.owners: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(dict)
        for item, text in items:
            numbers = [self.number.setdefault(w, len(self.number) + 1) for w in words(text)]
            if numbers:
                length = min(size, len(numbers))
                for at in range(len(numbers) - length + 1):
                    self.owners[length].setdefault(tuple(numbers[at : at + length]), set()).add(item)
        self.hashes = {
            length: np.unique(np.concatenate([self._rolling(np.array(w), length) for w in found]))
            for length, found in self.owners.items()
        }

    @staticmethod
    def _rolling(numbers: np.ndarray, length: int) -> np.ndarray:
        """A hash of each window of ``length`` numbers."""
        mixed, n = numbers.astype(np.uint64), len(numbers) - length + 1
        total = np.zeros(n, np.uint64)
        for i in range(length):
            total = total * np.uint64(0x9E3779B97F4A7C15) + mixed[i : i + n]
        return total

    def find(self, text: bytes) -> tuple[np.ndarray, set[str]]:
        """For each word, whether it lies in a benchmark window; and the items found."""
        found = words(text)
        numbers = np.fromiter(map(self.number.get, found, repeat(0)), np.int64, len(found))
        hit, items = np.zeros(len(found), bool), set()
        # Only runs of words that the benchmark knows can hold a window.
        edges = np.flatnonzero(np.diff(np.concatenate([[0], numbers > 0, [0]])))
        starts, ends = edges[::2], edges[1::2]
        for length, hashes in self.hashes.items():
            for start, end in zip(starts[(long := ends - starts >= length)].tolist(), ends[long].tolist()):
                rolled = self._rolling(numbers[start:end], length)
                place = np.minimum(np.searchsorted(hashes, rolled), len(hashes) - 1)
                for at in (np.flatnonzero(hashes[place] == rolled) + start).tolist():
                    owners = self.owners[length].get(tuple(numbers[at : at + length].tolist()))
                    if owners:
                        hit[at : at + length] = True
                        items |= owners
        return hit, items


def spans(text: bytes, hit: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges of the runs of hit words, from the first word's start to the last one's end."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
    if not len(edges):
        return []
    places = [m.span() for m in _WORD.finditer(text.translate(_FOLD))]
    return [(places[a][0], places[b - 1][1]) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def without(text: bytes, cut: list[tuple[int, int]]) -> bytes:
    """The text with byte ranges removed."""
    starts, ends = [0, *(end for _, end in cut)], [*(start for start, _ in cut), len(text)]
    return b"".join(text[a:b] for a, b in zip(starts, ends))


def _parts(benchmark: DataFrame, item_col: str, text_col: str, most: int):
    """Items in lists of at most ``most`` bytes of text (or one item)."""
    rows = benchmark.filter(F.col(text_col).isNotNull() & F.col(item_col).isNotNull())
    part, held = [], 0
    for item, text in rows.select(F.col(item_col).cast("string"), F.col(text_col)).toLocalIterator():
        data = text.encode()
        if part and held + len(data) > most:
            yield part
            part, held = [], 0
        part.append((item, data))
        held += len(data)
    yield part


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Benchmark passages in each document.

    Returns, for each row of ``documents``: ``id_col``, ``n_words``, ``n_hit``
    (words inside any benchmark window), ``items`` (ids with a window in the
    document, sorted as strings) and ``clean_text``, the text without the runs
    of hit words. An item shorter than ``window`` words is one window. Null and
    wordless texts have no words and no hits; null items are left out; repeated
    rows are judged each on their own; other columns are not read.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    between = f"__id {kind}, __text binary, __hit binary, __items array<string>"
    report = f"__id {kind}, n_words bigint, n_hit bigint, items array<string>, clean_text string"
    rows = documents.select(
        F.col(id_col).alias("__id"),
        F.col(text_col).cast("binary").alias("__text"),
        F.lit(b"").alias("__hit"),
        F.array().cast("array<string>").alias("__items"),
    )
    parts = _parts(benchmark, item_col, item_text_col, part_bytes)
    part, following = next(parts), next(parts, None)
    while following is not None:
        # Written between passes, so that a task holds one part at a time.
        rows = map_batches(rows, between, _scan(rows, part, window, last=False)).checkpoint()
        part, following = following, next(parts, None)
    return map_batches(rows, report, _scan(rows, part, window, last=True)).withColumnRenamed("__id", id_col)


def _scan(rows: DataFrame, part: list[tuple[str, bytes]], window: int, last: bool):
    """The pass over the documents for one part of the benchmark; the last one reports."""
    shared = rows.sparkSession.sparkContext.broadcast(part)

    def build():
        windows = Windows(shared.value, window)

        def scan(batch: pa.RecordBatch) -> dict[str, object]:
            texts, hits, items = batch.column(1).to_pylist(), [], []
            for text, before, known in zip(texts, batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                hit, new = windows.find(text or b"")
                if before:
                    hit |= np.unpackbits(np.frombuffer(before, np.uint8), count=len(hit)).astype(bool)
                hits.append(hit)
                items.append(sorted({*known} | new))
            if not last:
                bits = [np.packbits(hit).tobytes() for hit in hits]
                return {"__id": batch.column(0), "__text": batch.column(1), "__hit": bits, "__items": items}
            clean = [t if t is None else without(t, spans(t, hit)).decode() for t, hit in zip(texts, hits)]
            return {
                "__id": batch.column(0),
                "n_words": [len(hit) for hit in hits],
                "n_hit": [int(hit.sum()) for hit in hits],
                "items": items,
                "clean_text": clean,
            }

        return scan

    return build
