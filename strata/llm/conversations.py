"""Repair of chat transcripts at the least total cost.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. Every way to make one out of the turns at hand is a path through
a lattice of (turns used, last role kept): a turn is kept, given another role or
deleted, or an empty one is inserted. Two searches, from the start and from the
end, settle places of the lattice in order of cost until no cheaper way can
come; of all crossings that cost the same, the one whose record of edits comes
first in the alphabet is taken.

Long conversations are cut into blocks of turns. Each block is solved for every
pair of roles it may begin and end with, and the blocks are then put together.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import map_batches, ship_library
from strata.llm.order import numbered
from strata.llm.staging import staged

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST = 1, 2, 5
# What a turn costs that breaks off and is not deleted.
TRUNCATED_COST = 5
BLOCK = 512

_BLANKS = " \t\n\x0b\x0c\r"
# Which role may follow: nothing kept yet, system, user, assistant.
FIRST, SYSTEM, USER, ASSISTANT = range(4)
_FOLLOWS = {FIRST: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
_SOUND_ENDS = (FIRST, ASSISTANT)
_NAMES = {"u": "user", "a": "assistant"}


def _turn_edits(role: str, fault: str) -> list[tuple[int, str, int, int]]:
    """Edits of one turn: cost, letter, and the last role before and after."""
    edits = [(DELETE_COST, DELETE, last, last) for last in _FOLLOWS]
    if fault not in "bd":
        more = TRUNCATED_COST if fault == "t" else 0
        for last, follows in _FOLLOWS.items():
            edits += [(more, KEEP, last, new) for name, new in follows.items() if name == role]
            edits += [(more + REROLE_COST, REROLE, last, new) for name, new in follows.items() if name in _NAMES]
    return edits


_EDITS = {(role, fault): _turn_edits(role, fault) for role in "sua?" for fault in "-bdt"}
_INSERTS = [(INSERT_COST, INSERT, last, new) for last, follows in _FOLLOWS.items() for name, new in follows.items() if name in _NAMES]


@lru_cache(100_000)
def least_edits(roles: str, faults: str, start: int = FIRST, ends: tuple[int, ...] = _SOUND_ENDS) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from role ``start`` to one of ``ends``, if any do.

    ``roles`` has the first letter of each turn's role, ``?`` for any but s, u
    and a; ``faults`` says which turns are (b)lank, (d)uplicate or (t)runcated.
    Entries of both heaps are ordered by cost, then by turns used: an edit that
    costs nothing uses a turn, so all that lead to a place come before it.
    """
    size = len(roles)
    ahead, back = [(0, 0, "", start)], [(0, 0, "", end) for end in ends]
    reached, left = {}, {}
    best = (0, "") if not size and start in ends else None
    while ahead and back and (best is None or ahead[0][0] + back[0][0] <= best[0]):
        forward = ahead[0][0] <= back[0][0]
        cost, used, letters, last = heapq.heappop(ahead if forward else back)
        own, other = (reached, left) if forward else (left, reached)
        at = used if forward else size - used
        if (at, last) in own:
            continue
        own[at, last] = cost, letters
        turn = at if forward else at - 1
        steps = [(1, e) for e in _EDITS[roles[turn], faults[turn]]] if 0 <= turn < size else []
        for took, (price, letter, before, after) in [*steps, *((0, e) for e in _INSERTS)]:
            if last != (before if forward else after):
                continue
            place = (at + took, after) if forward else (at - took, before)
            if place in other:
                rest, others = other[place]
                whole = letters + letter + others if forward else others + letter + letters
                best = min(best or (cost + price + rest, whole), (cost + price + rest, whole))
            if forward:
                heapq.heappush(ahead, (cost + price, used + took, letters + letter, after))
            else:
                heapq.heappush(back, (cost + price, used + took, letter + letters, before))
    return best


def _block_ways(roles: str, faults: str, first: bool, only: bool) -> list[dict]:
    """The cheapest edits of a block for each role it may follow and each it may end with."""
    if only:
        pairs = [(FIRST, _SOUND_ENDS)]
    else:
        pairs = [(start, (end,)) for start in ([FIRST] if first else _FOLLOWS) for end in _FOLLOWS]
    found = [(start, ends[-1], least_edits(roles, faults, start, ends)) for start, ends in pairs]
    return [{"start": s, "end": e, "cost": way[0], "letters": way[1]} for s, e, way in found if way]


def _joined(blocks: list[dict]) -> tuple[int, list[str]]:
    """Cost and letters per block of the cheapest edits of a whole conversation."""
    ways = {FIRST: (0, "", ())}
    for block in blocks:
        after = {}
        for way in block["ways"]:
            if way["start"] in ways:
                cost, letters, parts = ways[way["start"]]
                new = (cost + way["cost"], letters + way["letters"], (parts, way["letters"]))
                after[way["end"]] = min(after.get(way["end"], new), new, key=lambda w: w[:2])
        ways = after
    cost, _, parts = min((ways[end] for end in _SOUND_ENDS if end in ways), key=lambda w: w[:2])
    pieces = []
    while parts:
        parts, piece = parts
        pieces.append(piece)
    return cost, pieces[::-1]


def _new_roles(letters: str, roles: str, last: int) -> tuple[list[str | None], int]:
    """For each letter the role it gives a turn, none if the turn keeps its own or goes."""
    given, turn = [], 0
    for letter in letters:
        role = None
        if letter in (REROLE, INSERT):
            role = next(name for name in _FOLLOWS[last] if name in _NAMES)
        if letter != DELETE:
            last = _FOLLOWS[last][role or roles[turn]]
        turn += letter != INSERT
        given.append(role and _NAMES[role])
    return given, last


_WAYS = "array<struct<start:int,end:int,cost:bigint,letters:string>>"
_BLOCKS = "array<struct<letters:string,given:array<string>>>"


def _solved(blocks: DataFrame) -> DataFrame:
    """Each block with its ``ways``."""

    def build():
        def solve(batch: pa.RecordBatch) -> dict[str, object]:
            rows = zip(*[batch.column(name).to_pylist() for name in ("roles", "faults", "block", "blocks")])
            ways = [_block_ways(roles, faults, block == 0, count == 1) for roles, faults, block, count in rows]
            return {"conversation": batch.column("conversation"), "block": batch.column("block"),
                    "roles": batch.column("roles"), "faults": batch.column("faults"), "ways": ways}

        return solve

    kind = blocks.schema["conversation"].dataType.simpleString()
    return map_batches(blocks, f"conversation {kind}, block bigint, roles string, faults string, ways {_WAYS}", build)


def _repairs(conversations: DataFrame) -> DataFrame:
    """Faults, cost and edits of each conversation from its solved blocks."""

    def build():
        def repair(batch: pa.RecordBatch) -> dict[str, object]:
            out = {name: [] for name in ("blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits")}
            for blocks in batch.column("parts").to_pylist():
                roles, faults = ("".join(b[name] for b in blocks) for name in ("roles", "faults"))
                for name in ("blank", "duplicate", "truncated"):
                    out[name].append(faults.count(name[0]))
                out["illegal"].append(sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])))
                cost, pieces = _joined(blocks)
                edits, last = [], FIRST
                for block, letters in zip(blocks, pieces):
                    given, last = _new_roles(letters, block["roles"], last)
                    edits.append({"letters": letters, "given": given})
                for name, value in (("cost", cost), ("audit", "".join(pieces)), ("edits", edits)):
                    out[name].append(value)
            return {"conversation": batch.column("conversation"), **out}

        return repair

    kind = conversations.schema["conversation"].dataType.simpleString()
    counts = "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint"
    return map_batches(conversations, f"conversation {kind}, {counts}, audit string, edits {_BLOCKS}", build)


def repair_conversations(
    df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and the turns of the repaired ones.

    The report has ``id_col``; ``gaps`` (turn numbers missing between the first
    and the last); the turns that are ``blank``, ``duplicate`` (role and text
    came before) or ``truncated`` (no sentence mark at the end), each under its
    first fault; ``illegal`` (neighbours whose roles may not follow each other);
    and the ``cost`` and letters (``audit``) of the cheapest repair. The turns
    have ``id_col``, ``block`` and ``step`` (their order), ``edit``, and role and
    text. Blank and duplicate turns are always deleted.

    Turns are taken by number, null first, and those with the same number by
    role and text. A null role or text counts as empty, and rows without an id
    as one conversation. An empty table gives no rows; other columns are not read.
    """
    turns = df.select(
        F.struct(F.col(id_col).alias("id")).alias("conversation"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    turns = staged(numbered(turns, ["conversation"], ["turn", "role", "text"]), "turns")
    # The first turn of each kind, found by a combining count: however often a
    # turn repeats, only its first place moves.
    said = F.sha2(F.concat_ws("\n", "role", "text").cast("binary"), 256)
    fresh = turns.groupBy("conversation", said.alias("said")).agg(F.min("place").alias("place"))
    judged = turns.join(fresh.select("conversation", "place", F.lit(True).alias("fresh")), ["conversation", "place"], "left")
    end = F.right(F.rtrim("text", F.lit(_BLANKS)), F.lit(1))
    fault = (
        F.when(end == "", "b").when(F.col("fresh").isNull(), "d").when(~end.isin(".", "!", "?"), "t").otherwise("-")
    )
    initial = F.left("role", F.lit(1))
    code = F.struct("place", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("role"), fault.alias("fault"))
    codes = F.sort_array(F.collect_list(code))
    blocks = judged.groupBy("conversation", F.expr(f"place div {BLOCK}").alias("block")).agg(codes.alias("codes"))
    blocks = staged(
        blocks.select("conversation", "block", F.array_join("codes.role", "").alias("roles"), F.array_join("codes.fault", "").alias("faults")),
        "blocks",
    )
    span = turns.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"),
        F.expr(f"max(place) div {BLOCK} + 1").alias("blocks"),
    )
    span = staged(span, "spans")
    solved = _solved(blocks.join(span.select("conversation", "blocks"), "conversation"))
    parts = F.sort_array(F.collect_list(F.struct("block", "roles", "faults", "ways")))
    repairs = staged(_repairs(solved.groupBy("conversation").agg(parts.alias("parts"))), "repairs")
    report = repairs.join(span, "conversation").select(
        F.col("conversation.id").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )
    edits = repairs.select("conversation", F.posexplode("edits").alias("block", "edits"))
    edits = edits.select("conversation", "block", "edits.letters", F.posexplode("edits.given").alias("step", "given"))
    # A letter's turn is the one after those that the letters before it used up.
    used = F.length(F.translate(F.left("letters", F.col("step")), INSERT, ""))
    edits = edits.select(
        "conversation", "block", "step", "given", F.substring("letters", F.col("step") + 1, F.lit(1)).alias("edit"),
        (F.col("block") * BLOCK + used).cast("bigint").alias("used"),
    ).filter(F.col("edit") != DELETE)
    edits = edits.withColumn("place", F.when(F.col("edit") != INSERT, F.col("used")))
    kept = edits.join(turns.select("conversation", "place", "role", "text"), ["conversation", "place"], "left")
    repaired = kept.select(
        F.col("conversation.id").alias(id_col), "block", "step", "edit",
        F.coalesce("given", "role").alias(role_col), F.coalesce("text", F.lit("")).alias(text_col),
    )
    return report, repaired


def transcript_digests(
    turns: DataFrame, id_col: str = "conv_id", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """SHA-256 of each repaired conversation, written as lines of ``role:text``.

    A hash runs over its text from front to back, so the turns of a
    conversation pass through one task, in order and a few at a time.
    """
    ship_library(turns.sparkSession.sparkContext)
    kind = turns.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, None
        done = lambda: pa.RecordBatch.from_pydict({"id": pa.array([now[0]], ids), "sha256": pa.array([running.hexdigest()], pa.string())})
        for batch in batches:
            ids = batch.schema.field(0).type
            for own, line in zip(*[batch.column(i).to_pylist() for i in (0, 1)]):
                if now != (own,):
                    if now is not None:
                        yield done()
                    now, running = (own,), hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
        if now is not None:
            yield done()

    line = F.concat(role_col, F.lit(":"), text_col).alias("line")
    ordered = turns.select(F.col(id_col).alias("id"), "block", "step", line).repartition("id").sortWithinPartitions("id", "block", "step")
    return ordered.select("id", "line").mapInArrow(run, f"id {kind}, sha256 string").withColumnRenamed("id", id_col)
