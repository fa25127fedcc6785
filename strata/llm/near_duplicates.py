"""Near duplicates by MinHash with sequential Bayesian verification.

Texts are sets of word shingles. Equal sets are collapsed first, so a text
copied a million times is compared once. Sets whose signatures agree in a whole
band share a bucket; each member of a bucket is a candidate with a leader of
it, never with every other member. A candidate's signature is compared batch by
batch and dropped as soon as the posterior chance that the pair is similar
enough falls below the chosen miss probability. Survivors are confirmed on
their full sets. Then every member of a bucket that still holds several groups
meets those of the other groups, except where an exact bound on the shingles
they can have in common rules the pair out.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import map_batches
from strata.llm.components import components
from strata.llm.staging import staged
from strata.llm.vocabulary import Memo
from strata.operators.enrich import sized_broadcast

SHINGLE_WORDS = 5
SIMILARITY = 0.75
# 40 bands of 6 hashes: a pair at the threshold shares no band once in 2,500, and
# pairs that only have a passage in common rarely share one.
BANDS, BAND_ROWS = 40, 6
HASHES = BANDS * BAND_ROWS
# Chance of dropping a pair that is similar enough, at each look at its signature.
MISS = 1e-4
BATCH = 40

_LOWER = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b for b in range(256))
_KNOWN_WORDS = 300_000
_random = np.random.default_rng(20240101)
_PLACES = _random.integers(1 << 62, size=SHINGLE_WORDS + 1, dtype=np.uint64) | np.uint64(1)
_SLOPES = _random.integers(1 << 32, size=HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(1 << 32, size=HASHES, dtype=np.uint32)


class Shingles:
    """Sets of hashed word shingles."""

    def __init__(self) -> None:
        self._word = Memo(xxhash.xxh64_intdigest, _KNOWN_WORDS).__getitem__

    def of(self, text: bytes | None) -> np.ndarray:
        """Distinct 64-bit shingle hashes in order; one for a text of fewer words than a shingle."""
        words = (text or b"").translate(_LOWER).split()
        if not words:
            return np.empty(0, np.uint64)
        hashes = np.fromiter(map(self._word, words), np.uint64, len(words))
        size = min(SHINGLE_WORDS, len(words))
        mixed = np.full(len(words) - size + 1, _PLACES[-1] * np.uint64(size), np.uint64)
        for i in range(size):
            mixed += hashes[i : i + len(mixed)] * _PLACES[i]
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def signature(shingles: np.ndarray) -> bytes:
    """The low 16 bits of the smallest hash of the set under each of the hash functions."""
    if not len(shingles):
        return b""
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 1024):
        np.minimum(low, (short[start : start + 1024, None] * _SLOPES + _SHIFTS).min(0), out=low)
    return low.astype("<u2").tobytes()


def least_matches(similarity: float = SIMILARITY, miss: float = MISS) -> dict[int, int]:
    """For each number of compared hashes, the fewest equal ones that keep a pair alive.

    Below it, the chance that the true similarity reaches the threshold, given
    the matches and a uniform prior, is under ``miss``.
    """
    grid = np.linspace(0.0005, 0.9995, 1000)
    alive = {}
    for seen in range(BATCH, HASHES + 1, BATCH):
        for equal in range(seen + 1):
            weight = equal * np.log(grid) + (seen - equal) * np.log1p(-grid)
            weight = np.exp(weight - weight.max())
            if weight[grid >= similarity].sum() >= miss * weight.sum():
                alive[seen] = equal
                break
    return alive


def _sketches(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Size, fingerprint and signature of each row's shingle set."""

    def build():
        shingles = Shingles()

        def sketch(batch: pa.RecordBatch) -> dict[str, object]:
            sets = [shingles.of(text) for text in batch.column(1).to_pylist()]
            return {
                "__id": batch.column(0),
                "size": [len(s) for s in sets],
                "print": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "signature": [signature(s) for s in sets],
            }

        return sketch

    rows = df.select(F.col(id_col).cast("bigint").alias("__id"), F.col(text_col).cast("binary").alias("__text"))
    return map_batches(rows, "__id bigint, size bigint, print binary, signature binary", build)


def _sets(df: DataFrame, id_col: str, text_col: str, nodes: DataFrame) -> DataFrame:
    """Full shingle sets of the texts whose id is in ``nodes``."""

    def build():
        shingles = Shingles()
        return lambda batch: {
            "node": batch.column(0),
            "shingles": [shingles.of(text).view(np.int64) for text in batch.column(1).to_pylist()],
        }

    rows = df.select(F.col(id_col).cast("bigint").alias("node"), F.col(text_col).cast("binary").alias("__text"))
    return map_batches(rows.join(sized_broadcast(nodes), "node", "left_semi"), "node bigint, shingles array<bigint>", build)


def _plausible(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs that no look at their signatures rules out."""
    least = least_matches()

    def build():
        def compare(batch: pa.RecordBatch) -> dict[str, object]:
            left, right = (
                np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u2").reshape(-1, HASHES) for i in (2, 3)
            )
            alive, equal = np.arange(len(left)), np.zeros(len(left), int)
            for seen, fewest in least.items():
                step = slice(seen - BATCH, seen)
                equal = equal + (left[alive, step] == right[alive, step]).sum(1)
                keep = equal >= fewest
                alive, equal = alive[keep], equal[keep]
            return {"node": batch.column(0).take(pa.array(alive)), "leader": batch.column(1).take(pa.array(alive))}

        return compare

    signatures = classes.select("node", "signature")
    leaders = classes.select(F.col("node").alias("leader"), F.col("signature").alias("other"))
    both = pairs.join(signatures, "node").join(leaders, "leader").select("node", "leader", "signature", "other")
    return map_batches(both, "node bigint, leader bigint", build)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose full sets are similar enough."""
    percent = round(100 * SIMILARITY)
    other = sets.select(F.col("node").alias("leader"), F.col("shingles").alias("others"))
    common = F.size(F.array_intersect("shingles", "others"))
    return (
        pairs.join(sets, "node")
        .join(other, "leader")
        .withColumn("common", common)
        .filter(100 * F.col("common") >= percent * (F.size("shingles") + F.size("others") - F.col("common")))
        .select("node", "leader")
    )


def _meetings(classes: DataFrame) -> DataFrame:
    """Every member of a bucket that several nodes share: ``bucket``, ``node``, and the smallest node there.

    A node is in one bucket per band, named by that band's piece of its signature.
    """
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")
    piece = F.substring("signature", F.col("band") * 2 * BAND_ROWS + 1, F.lit(2 * BAND_ROWS))
    members = classes.select("node", "signature", band).select("node", F.xxhash64("band", piece).alias("bucket"))
    leaders = members.groupBy("bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
    leaders = staged(leaders.filter("leader < last").drop("last"), "leaders")
    return members.join(leaders, "bucket")


def _contested(meetings: DataFrame, groups: DataFrame) -> DataFrame:
    """Every node, with its group, that shares a bucket with a node of another group."""
    named = meetings.join(groups, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("group"))
    shared = named.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    return named.join(shared.filter("low < high").select("bucket"), "bucket").select("node", "group").distinct()


def _rarest(sets: DataFrame) -> DataFrame:
    """The rarest shingles of each set, with their places in its order from rare to frequent.

    Sets that are similar enough have one of them in common, as the others are
    too few for the overlap that the threshold asks for. Shingles of one set
    only take a place but meet nothing, so they are left out.
    """
    every = sets.select("node", "group", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    repeated = every.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    ranked = every.join(repeated, "shingle").groupBy("node", "group", "size")
    ranked = ranked.agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("ranked"))
    ranked = ranked.withColumn("own", F.col("size") - F.size("ranked"))
    overlap = F.expr(f"cast((size * {round(100 * SIMILARITY)} + 99) div 100 as int)")
    ranked = ranked.withColumn("first", F.col("size") - overlap + 1 - F.col("own")).filter("first > 0")
    place = F.posexplode(F.slice("ranked", F.lit(1), F.col("first"))).alias("place", "found")
    return ranked.select("node", "group", "size", "ranked", place).select(
        "node", "group", "size", (F.size("ranked") - F.col("place") - 1).alias("rest"), "found.shingle"
    )


def _remaining_candidates(sets: DataFrame) -> DataFrame:
    """All pairs of sets in different groups, but for those that cannot be similar enough.

    A pair has at least one end outside the group that holds most sets with the
    shingle, so the sets of that group never meet each other.
    """
    percent = round(100 * SIMILARITY)
    rare = staged(_rarest(sets), "rarest")
    held = rare.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle")
    held = held.agg(F.max_by("group", F.struct("n", "group")).alias("most"), F.count(F.lit(1)).alias("groups"))
    met = rare.join(held.filter("groups > 1").drop("groups"), "shingle")
    a, b = met.filter("group <> most").alias("a"), met.alias("b")
    pairs = a.join(
        b,
        F.expr(
            "a.shingle = b.shingle AND a.group <> b.group AND (b.group = b.most OR a.node > b.node) AND "
            f"100 * least(a.size, b.size) >= {percent} * greatest(a.size, b.size) AND "
            f"{100 + percent} * (1 + least(a.rest, b.rest)) >= {percent} * (a.size + b.size)"
        ),
    )
    # Shingles in common: those met, and at most what follows the last of them.
    most = F.count(F.lit(1)) + F.least(F.min("a.rest"), F.min("b.rest"))
    ends = [F.greatest("a.node", "b.node").alias("node"), F.least("a.node", "b.node").alias("leader")]
    pairs = pairs.groupBy(*ends).agg(most.alias("common"), F.first(F.col("a.size") + F.col("b.size")).alias("sizes"))
    return pairs.filter(f"{100 + percent} * common >= {percent} * sizes").select("node", "leader")


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of texts linked by a similarity of at least ``SIMILARITY``.

    Returns, for each row of ``df``: ``id_col``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (the
    row has that id). Null, empty and blank texts are alone, with no shingles.
    Rows that repeat an id are taken as texts of one document, which ties their
    groups together; a null id takes part as a copy but never names a group.
    Other columns are not read.
    """
    sketches = staged(_sketches(df, id_col, text_col), "sketches")
    filled = sketches.filter("size > 0")
    classes = staged(
        filled.groupBy("print")
        .agg(F.min("__id").alias("node"), F.first("signature").alias("signature"))
        .filter("node IS NOT NULL"),
        "classes",
    )
    meetings = staged(_meetings(classes), "meetings")
    pairs = meetings.filter("node <> leader").select("node", "leader").distinct()
    found = staged(_plausible(pairs, classes), "candidates")
    nodes = found.select("node").union(found.select("leader")).distinct()
    groups = components(_confirmed(found, _sets(df, id_col, text_col, nodes)))
    contested = staged(_contested(meetings, groups), "contested")
    sets = staged(_sets(df, id_col, text_col, contested.select("node")).join(contested, "node").dropDuplicates(["node"]), "sets")
    links = _confirmed(staged(_remaining_candidates(sets), "remaining"), sets.select("node", "shingles"))
    groups = components(groups.union(links))
    names = classes.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("__group"))
    result = sketches.join(names, "print", "left")
    component = F.coalesce(F.when(F.col("size") > 0, F.col("__group")), F.col("__id"))
    return result.select(
        F.col("__id").alias(id_col),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("__id")).alias("kept"),
    )
