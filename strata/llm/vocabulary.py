"""Vocabulary of a byte-pair encoder whose words carry an end mark.

The definition is the JSON text of a ``tokenizers`` file: token ids, ranked
merges, a mark that ends each word, special tokens, and rules that normalise a
text and split it into words. The rules are applied by that library; merging
is left to the encoders built on this class.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from pathlib import Path

from tokenizers import Tokenizer

# Stands for the end mark inside words; byte-level words never contain it.
END = "\x00"

# Characters at which Python's ``str.split`` splits although the tokenizer's
# white space does not include them.
SEPARATOR_CONTROLS = ("\x1c", "\x1d", "\x1e", "\x1f")
_LETTERS = re.compile(r"([!-/:-@\[-`{-~]*)([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u0148\u014a-\u024f]+)([!-&(-/:-@\[-`{-~]*)")
_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def read_definition(path: str) -> str:
    """The definition's text; pass it on to executors, which may not see the file."""
    return Path(path).read_text(encoding="utf-8")

# Byte-level words show each byte as a character: printable ones as themselves,
# the others as those from U+0100 on.
_SHOWN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LEVEL = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}


def pair(left: int, right: int) -> int:
    """One number for two neighbouring tokens."""
    return left << 24 | right


class Vocabulary:
    """Ids, merges and word splitting of one definition.

    ``joins`` gives the rank of merging two neighbouring tokens, ``merged`` the
    token that comes out, by rank.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix or model.get("dropout") or spec.get("decoder"):
            raise ValueError("expected a byte-pair vocabulary with an end-of-word mark and no decoder")

        def marked(token: str) -> str:
            return token.removesuffix(suffix) + END if token.endswith(suffix) else token

        self.ids = {marked(token): i for token, i in model["vocab"].items()}
        merges = [[marked(t) for t in (m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        self.joins = {pair(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [self.ids[a + b] for a, b in merges]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: token for token, i in (model["vocab"] | self.special).items()}
        self._special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        library = Tokenizer.from_str(definition)
        self._normalise = library.normalizer.normalize_str
        self._split = library.pre_tokenizer.pre_tokenize_str
        self._simple = Memo(lambda c: [w for w, _ in self._split(self._normalise(c))], 1 << 10)

    def chunks(self, text: str) -> list[str]:
        """The text's parts between white space; no word reaches across it."""
        if any(c in text for c in SEPARATOR_CONTROLS):
            return [c for c in _SPACE.split(text) if c]
        return text.split()

    def specials(self, chunk: str) -> Iterator[re.Match]:
        """The special tokens in a chunk."""
        return self._special.finditer(chunk)

    def words(self, chunk: str) -> list[tuple[str, int | None]]:
        """Normalised byte-level words of a chunk; special tokens come with their id."""
        words, start = [], 0
        for found in self.specials(chunk):
            words += [(w, None) for w in self._plain(chunk[start : found.start()])]
            words.append((found[0], self.special[found[0]]))
            start = found.end()
        return words + [(w, None) for w in self._plain(chunk[start:])]

    def _plain(self, text: str) -> list[str]:
        """Words of a text without special tokens.

        A run of letters is one word under every rule set of this kind, and the
        letters up to U+024F are in composed form, so ordinary words need only
        lower case; the marks around them are few and remembered.
        """
        if (found := _LETTERS.fullmatch(text)) and text[found.start(2) - 1 : found.start(2)] != "'":
            before, letters, after = found.groups()
            word = letters.lower()
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(_BYTE_LEVEL)
            return [*(self._simple[before] if before else ()), word, *(self._simple[after] if after else ())]
        return [word for word, _ in self._split(self._normalise(text))] if text else []


class Memo(dict):
    """Results of a function by argument; once full, new results are not kept.

    Frequent words come early in any sample of text, so the first entries are
    the useful ones and memory stays bounded however large the corpus is.
    """

    def __init__(self, function: Callable, most: int):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key):
        value = self.function(key)
        if len(self) < self.most:
            self[key] = value
        return value
