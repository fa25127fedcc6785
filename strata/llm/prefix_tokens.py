"""Exact token counts of every prefix of a text, by dynamic programming.

Byte-pair merges have a useful property: a list of tokens is the encoding of
its text exactly when every two neighbours are the encoding of theirs. So the
last token of a prefix follows from the last tokens of shorter prefixes, and a
table of last tokens and counts grows by one entry per character. The stored
counts then say how many tokens a text has when it is cut after any character,
and where it must end to fit a budget, without encoding anything again.
"""

from __future__ import annotations

import sys
import unicodedata
from array import array
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import map_batches
from strata.llm.bpe import merge_short, symbols
from strata.llm.vocabulary import END, SEPARATOR_CONTROLS, Memo, Vocabulary

# Results that a task remembers: by chunk of text, by word, by pair of tokens.
KNOWN_CHUNKS = 400_000
KNOWN_WORDS = 200_000
KNOWN_PAIRS = 400_000
# Takes the place of the token before a word's first.
START = 0xFFFFFF
# Endings that are one word as a whole, but two when their last letter is missing.
CONTRACTIONS = ("'re", "'ve", "'ll")

_SPACE = np.array([chr(c).isspace() and chr(c) not in SEPARATOR_CONTROLS for c in range(0x3001)] + [False])


def _composed(text: str) -> str:
    return unicodedata.normalize("NFC", text)


def _character_ends(text: str) -> list[int]:
    """Where each character ends in the normalised bytes of a text without white space.

    Characters that combine into one end together.
    """
    lower = text.lower()
    if len(lower) == len(text) and unicodedata.is_normalized("NFC", text):
        return list(accumulate(len(c.encode()) for c in lower))
    parts = [""]
    for c in text:
        if unicodedata.combining(c) or _composed(parts[-1] + c) != _composed(parts[-1]) + _composed(c):
            parts[-1] += c
        else:
            parts.append(c)
    ends = accumulate(sum(len(c.lower().encode()) for c in _composed(part)) for part in parts)
    return [end for end, part in zip(ends, parts) for _ in part]


class PrefixCounter:
    """Token counts of texts and their prefixes for one vocabulary."""

    def __init__(self, definition: str):
        self.vocabulary = Vocabulary(definition)
        ids = self.vocabulary.ids
        self._text = {i: token for token, i in ids.items()}
        self._longest = max(map(len, ids))
        # Find every token that ends at a place: inside a word, and closing it.
        self._inner, self._closing = Automaton(), Automaton()
        for token, i in ids.items():
            plain = token.removesuffix(END)
            (self._closing if token.endswith(END) else self._inner).add_word(plain, (i, len(plain)))
        self._inner.make_automaton()
        self._closing.make_automaton()
        self._stable = Memo(self._is_stable, KNOWN_PAIRS)
        self._words = Memo(self.word_counts, KNOWN_WORDS)
        self._chunks = Memo(self._chunk, KNOWN_CHUNKS)

    def _is_stable(self, neighbours: int) -> bool:
        """Whether encoding the joined text of two neighbours gives them back."""
        tokens = [t for t in (neighbours >> 24, neighbours & 0xFFFFFF) if t != START]
        text = "".join(map(self._text.__getitem__, tokens))
        return merge_short(symbols(text, self.vocabulary), self.vocabulary) == tokens

    def _table(self, word: str) -> tuple[list[int], list[int]]:
        """The last token, and the number of tokens, of every prefix inside a word."""
        last, count, stable, done = [START] * (len(word) + 1), [0] * (len(word) + 1), self._stable, 0
        for at, (token, size) in self._inner.iter(word):
            if at >= done and stable[last[at + 1 - size] << 24 | token]:
                done = at + 1
                last[done], count[done] = token, count[done - size] + 1
        return last, count

    def word_counts(self, word: str) -> list[int]:
        """Tokens of every prefix of a byte-level word, each closed where it ends."""
        last, count = self._table(word)
        closed = [0] * (len(word) + 1)
        for at, (token, size) in self._closing.iter(word):
            if not closed[at + 1] and self._stable[last[at + 1 - size] << 24 | token]:
                closed[at + 1] = count[at + 1 - size] + 1
        if not closed[-1]:
            raise ValueError(f"the vocabulary has no token that ends {word!r}")
        if word in CONTRACTIONS:
            closed[2] = closed[1] + self._words[word[1]][1]
        return closed

    def _plain(self, text: str) -> list[int]:
        """Tokens up to each character of a text without white space and special tokens."""
        counts = [0]
        for word, _ in self.vocabulary.words(text):
            before = counts[-1]
            counts += [before + n for n in self._words[word][1:]] if before else self._words[word][1:]
        if text.isascii():
            return counts[1:]
        ends = _character_ends(text)
        ends[-1] = len(counts) - 1
        return [counts[end] for end in ends]

    def _chunk(self, chunk: str) -> bytes:
        """Tokens up to each character of a text without white space.

        A special token that is cut short is ordinary text, and joins what stands before it.
        """
        counts, before, start = [], 0, 0
        for found in self.vocabulary.specials(chunk):
            whole = self._plain(chunk[start : found.start()])
            cut = self._plain(chunk[start : found.end() - 1])
            counts += [before + n for n in whole + cut[len(whole) :]]
            before += (whole[-1] if whole else 0) + 1
            counts.append(before)
            start = found.end()
        rest = self._plain(chunk[start:])
        return array("i", counts + [before + n for n in rest] if before else rest).tobytes()

    def text_counts(self, text: str | None) -> np.ndarray:
        """Tokens of the text up to each of its characters."""
        if not text:
            return np.empty(0, np.int32)
        chunks = self.vocabulary.chunks(text)
        counts = np.frombuffer(b"".join(map(self._chunks.__getitem__, chunks)), np.intc)
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        totals = counts[np.cumsum(sizes) - 1]
        counts = counts + np.repeat(np.cumsum(totals) - totals, sizes)
        codes = np.frombuffer(text.encode(f"utf-32-{sys.byteorder[0]}e"), np.uint32)
        place = np.cumsum(~_SPACE[np.minimum(codes, len(_SPACE) - 1)])
        return np.concatenate([[0], counts])[place].astype(np.int32)


@lru_cache(maxsize=1)
def known_counter(definition: str) -> PrefixCounter:
    """The worker process's counter, which keeps the words it knows from task to task."""
    return PrefixCounter(definition)


def count_prefixes(df: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token counts of each text's prefixes: ``id_col``, ``n_bytes``, ``prefix_tokens``.

    ``prefix_tokens`` has one entry per character: the tokens of the text when
    it is cut after it. A cut inside a letter and the marks that combine with it
    counts as one after them. The last entry is the count of the whole text; a
    null or empty text has an empty array. Repeated rows are counted each on
    their own, other columns are not read, and texts of any length are counted
    whole.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file

    def build():
        counter = known_counter(shared.value)

        def count(batch: pa.RecordBatch) -> dict[str, object]:
            counts = [counter.text_counts(text) for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, counts)]).astype(np.int32)
            return {
                "__id": batch.column(0),
                "n_bytes": batch.column(2),
                "prefix_tokens": pa.ListArray.from_arrays(ends, np.concatenate(counts)),
            }

        return count

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
    rows = df.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text"), size.alias("__size"))
    kind = df.schema[id_col].dataType.simpleString()
    counted = map_batches(rows, f"__id {kind}, n_bytes bigint, prefix_tokens array<int>", build)
    return counted.withColumnRenamed("__id", id_col)


def total(prefix_tokens: str | Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(prefix_tokens, F.lit(-1)), F.lit(0)).cast("bigint")


def tokens_before(prefix_tokens: str, n_chars: int) -> Column:
    """Tokens of the text when it is cut to ``n_chars`` characters."""
    return total(F.slice(prefix_tokens, 1, n_chars))


def chars_within(prefix_tokens: str, budget: int) -> Column:
    """Length of the longest start of the text that fits into ``budget`` tokens."""
    # Counts can fall again where a word becomes complete, so the last one that fits is sought.
    fits = F.reverse(F.transform(prefix_tokens, lambda n: n <= budget))
    cut = F.when(F.array_contains(fits, True), F.size(prefix_tokens) - F.array_position(fits, True) + 1).otherwise(0)
    return F.when(total(prefix_tokens) <= budget, F.size(prefix_tokens)).otherwise(cut).cast("bigint")
