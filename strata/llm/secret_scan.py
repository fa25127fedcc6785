"""Finds credentials, and links weak parts that only together make one.

Assignments, access-key ids and long hexadecimal strings are reported wherever
they stand. Other parts say little alone: an account name, a random-looking
string, a service address. They are joined by interval inside a scope, which is
a paragraph, and a weak string is reported only where an identifier or address
that complements it stands in the same one.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import add_from_text

KINDS = ("assign", "access", "hex", "linked")
# Bits per character from which a string of letters and digits looks random.
RANDOM_BITS = 3.5

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Weak parts. A candidate has upper- and lower-case letters and digits.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}+(?![A-Za-z0-9+/_=-])")
_IDENTIFIER = re.compile(r"""\b(?:client_?id|access_?key(?:_?id)?|account|user(?:name)?|login)["']?\x20*[:=]""", re.I | re.A)
_ENDPOINT = re.compile(
    r"""\b(?:[a-z][a-z0-9+.]{1,15}://[^\s"'<>]+|(?:host|endpoint|server|url)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]+)""",
    re.I | re.A,
)
_SCOPE_END = re.compile(r"\n\s*\n")

Span = tuple[int, str, int]  # start, kind, end


def strong_spans(text: str) -> list[Span]:
    """Credentials that need no company."""
    found = [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]


def looks_random(value: str) -> bool:
    """Whether a string mixes cases and digits and has much information per character."""
    if not (any(c.isdigit() for c in value) and any(c.isupper() for c in value) and any(c.islower() for c in value)):
        return False
    counts = Counter(value).values()
    return -sum(n / len(value) * math.log2(n / len(value)) for n in counts) >= RANDOM_BITS


def linked_spans(text: str, strong: list[Span]) -> Iterator[Span]:
    """Weak candidates with a complementary part in their scope."""
    taken = sorted((start, end) for start, _, end in strong)
    weak = []
    for m in _CANDIDATE.finditer(text):
        at = bisect_left(taken, (m.end(), 0)) - 1
        if looks_random(m[0]) and (at < 0 or taken[at][1] <= m.start()):
            weak.append(m.span())
    if not weak:
        return
    partners = sorted(
        [m.span() for part in (_IDENTIFIER, _ENDPOINT) for m in part.finditer(text)]
        + [(start, end) for start, kind, end in strong if kind == "access"]
    )
    starts, borders = [start for start, _ in partners], [m.start() for m in _SCOPE_END.finditer(text)]
    for start, end in weak:
        scope = bisect_right(borders, start)
        first = bisect_left(starts, borders[scope - 1]) if scope else 0
        last = bisect_right(starts, borders[scope]) if scope < len(borders) else len(partners)
        if any(partners[i][1] <= start or partners[i][0] >= end for i in range(first, last)):
            yield start, "linked", end


def secret_spans(text: str | None) -> list[Span]:
    """All spans by start, then kind in the order of ``KINDS``."""
    if not text:
        return []
    strong = strong_spans(text)
    return sorted([*strong, *linked_spans(text, strong)], key=lambda s: (s[0], KINDS.index(s[1])))


def redacted(text: str | None, found: list[Span], mark: str = "[SECRET]") -> str | None:
    """The text with every run of overlapping spans replaced by ``mark``."""
    if not found:
        return text
    parts, done = [], 0
    for start, _, end in found:
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_secrets(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with ``secrets`` and ``redacted_text`` added.

    ``secrets`` lists start, kind and end (in characters, end exclusive). Null
    and empty texts have none; repeated rows are scanned each on their own; all
    columns stay as they are; texts of any length are scanned whole.
    """

    def build():
        def scan(texts: list[str | None]) -> dict[str, object]:
            found = [secret_spans(text) for text in texts]
            return {
                "secrets": [[{"start": a, "kind": k, "end": b} for a, k, b in spans] for spans in found],
                "redacted_text": [redacted(text, spans) for text, spans in zip(texts, found)],
            }

        return scan

    spans = "array<struct<start: bigint, kind: string, end: bigint>>"
    return add_from_text(df, text_col, {"secrets": spans, "redacted_text": "string"}, build)


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    """The spans of the given kinds, in their order."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))
