"""Personal data by patterns, and unseen identifiers by bootstrapped contexts.

E-mail addresses, IP addresses, payment cards and phone numbers have a form of
their own. They also teach where identifiers stand: the words in front of them
become lexical patterns. Patterns and the identifier-like strings they occur
with form a graph, and both sides are scored in turns: a pattern is as reliable
as the identifiers it leads to, an unknown string as the patterns it follows.
Strings found that way teach further patterns, until no new one is reliable.
Strings behind reliable patterns are reported, whatever their form.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import map_batches
from strata.llm.staging import staged

KINDS = ("email", "ip", "card", "phone", "context")
# Scoring turns at least, and the score from which a pattern or a string counts as personal.
TURNS = 3
RELIABLE = 0.8
# Distinct identifiers, known or found, that a pattern needs, and the doubt added to its score,
# so that words met once or twice prove nothing.
LEAST_FOUND = 5
DOUBT = 1.0

_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# An identifier has a digit and at least six letters, digits or joining marks.
_IDENTIFIER = re.compile(
    r"(?<![\w@.+-])(?<![\w.-]/)(?=[A-Za-z0-9])(?=[A-Za-z._/-]*+[0-9])[A-Za-z0-9]++(?:[._/-]++[A-Za-z0-9]++)*(?![\w@-])", re.A
)
LEAST_LENGTH = 6
_BEFORE = re.compile(r"([^\W\d_]+)\W{1,3}([^\W\d_]+)[\s:=#.\"'(]{1,4}\Z")

Span = tuple[int, int]


def emails(text: str) -> list[Span]:
    """Addresses, found from their @ outwards, so that long words cost nothing."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, done))
        at = text.find("@", max(at + 1, done))
    return found


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def formed(text: str) -> list[tuple[str, int, int]]:
    """Data recognised by form: kind, start and end, by kind and then start."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups())]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def contexts(text: str, known: list[tuple[str, int, int]]) -> list[dict[str, object]]:
    """Identifiers, known and possible ones, with the two words in front of them."""
    taken = sorted((start, end) for _, start, end in known)
    places = [(start, end, True) for start, end in taken]
    free = 0
    for m in _IDENTIFIER.finditer(text):
        while free < len(taken) and taken[free][1] <= m.start():
            free += 1
        if len(m[0]) >= LEAST_LENGTH and (free == len(taken) or taken[free][0] >= m.end()):
            places.append((*m.span(), False))
    found = []
    for start, end, seed in places:
        if before := _BEFORE.search(text, max(0, start - 60), start):
            pattern = f"{before[1]} {before[2]}".lower()
            found.append({"start": start, "end": end, "value": text[start:end], "pattern": pattern, "seed": seed})
    return found


def _scanned(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def build():
        digit = re.compile("[0-9@]")

        def scan(batch: pa.RecordBatch) -> dict[str, object]:
            texts = [t if t and digit.search(t) else "" for t in batch.column(1).to_pylist()]
            known = [formed(t) for t in texts]
            return {
                "__id": batch.column(0),
                "row": batch.column(2),
                "known": [[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in known],
                "contexts": [contexts(t, spans) for t, spans in zip(texts, known)],
            }

        return scan

    kind = df.schema[id_col].dataType.simpleString()
    rows = df.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text"), F.monotonically_increasing_id().alias("row"))
    known = "array<struct<kind: string, start: bigint, end: bigint>>"
    near = "array<struct<start: bigint, end: bigint, value: string, pattern: string, seed: boolean>>"
    return map_batches(rows, f"__id {kind}, row bigint, known {known}, contexts {near}", build)


def reliable_patterns(edges: DataFrame) -> DataFrame:
    """Patterns that lead to personal identifiers, from distinct ``pattern``, ``value``, ``seed``.

    A known identifier scores 1. Another string starts at 0 and then takes the
    mean score of the patterns it follows, without those that have no score
    yet. A pattern takes the mean score of its strings, lowered by ``DOUBT``,
    once ``LEAST_FOUND`` of them count as personal. A pattern that was reliable
    in one turn stays so. After ``TURNS``, a turn that adds none is the last.
    """
    scores, reliable, turn = edges.withColumn("score", F.col("seed").cast("double")), None, 0
    while True:
        patterns = scores.groupBy("pattern").agg(
            (F.sum("score") / (F.count(F.lit(1)) + DOUBT)).alias("trust"),
            F.sum((F.col("score") >= RELIABLE).cast("bigint")).alias("found"),
        )
        patterns = staged(patterns.filter(F.col("found") >= LEAST_FOUND).select("pattern", "trust"), "patterns")
        added, turn = patterns.filter(F.col("trust") >= RELIABLE), turn + 1
        if reliable is not None:
            added = added.join(reliable, "pattern", "left_anti")
        added = staged(added, "reliable")
        reliable = added if reliable is None else reliable.union(added)
        if turn >= TURNS and added.isEmpty():
            return reliable
        values = edges.join(patterns, "pattern").groupBy("value").agg(F.avg("trust").alias("mean"))
        score = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("mean", F.lit(0.0)))
        scores = edges.join(values, "value", "left").withColumn("score", score)


def find_personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in each text: ``id_col`` and ``found`` (kind, start, end).

    Spans are ordered by kind, as in ``KINDS``, and start; places count
    characters, end exclusive. Null and empty texts have none; repeated rows
    are searched each on their own but teach once; other columns are not read;
    texts of any length are searched whole.
    """
    scanned = staged(_scanned(df, id_col, text_col), "personal")
    places = scanned.select("row", F.explode("contexts").alias("c")).select("row", "c.*")
    patterns = reliable_patterns(places.select("pattern", "value", "seed").distinct())
    unseen = places.filter(~F.col("seed")).join(patterns, "pattern")
    span = F.struct(F.lit("context").alias("kind"), "start", "end")
    added = unseen.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("added"))
    found = F.concat("known", F.coalesce("added", F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")))
    return scanned.join(added, "row", "left").select(F.col("__id").alias(id_col), found.alias("found"))
