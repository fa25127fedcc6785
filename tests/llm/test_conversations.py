"""Repairs of conversations against a search through all of them."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from strata.llm import conversations as repair
from strata.session import shared_root

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def every_repair(roles, faults):
    """The cheapest edits by role at the end, over all edits of one turn after the other."""

    def with_inserts(ways):
        for _ in range(3):
            for last, (cost, letters) in list(ways.items()):
                for role in set(FOLLOWS[last]) - {"s"}:
                    ways[role] = min(ways.get(role, (1e9, "")), (cost + 5, letters + "I"))
        return ways

    ways = with_inserts({"": (0, "")})
    for own, fault in zip(roles, faults):
        after = {}
        for last, (cost, letters) in ways.items():
            options = [(last, 2, "D")]
            if fault not in "bd":
                more = 5 * (fault == "t")
                options += [(own, more, "K")] * (own in FOLLOWS[last])
                options += [(role, more + 1, "R") for role in FOLLOWS[last] if role != "s"]
            for role, price, letter in options:
                after[role] = min(after.get(role, (1e9, "")), (cost + price, letters + letter))
        ways = with_inserts(after)
    return min(ways[last] for last in ("", "a") if last in ways)


def test_least_edits_match_the_plain_search():
    draw = random.Random(3)
    for _ in range(3000):
        size = draw.randrange(12)
        roles, faults = "".join(draw.choices("suuaa?", k=size)), "".join(draw.choices("---bdt", k=size))
        assert repair.least_edits(roles, faults) == every_repair(roles, faults)


def test_blocks_give_the_same_repair_as_the_whole():
    draw = random.Random(4)
    for _ in range(300):
        size = draw.randrange(5, 14)
        roles, faults = "".join(draw.choices("suuaa?", k=size)), "".join(draw.choices("---bdt", k=size))
        cuts = range(0, size, 4)
        blocks = [{"ways": repair._block_ways(roles[i : i + 4], faults[i : i + 4], i == 0, False)} for i in cuts]
        cost, pieces = repair._joined(blocks)
        assert (cost, "".join(pieces)) == every_repair(roles, faults)


# Made-up chat turns: (conv_id, turn, role, text, an extra column whose name clashes).
TURNS = [
    (1, 0, "system", "Be brief.", 1), (1, 1, "user", "Hi?", 1), (1, 2, "assistant", "Hello.", 1),
    (2, 0, "user", "One?", 1), (2, 1, "user", "Two.", 1), (2, 1, "user", "Two.", 1), (2, 5, "assistant", " \n", 1),
    (3, None, None, None, None),
    (4, None, "assistant", "Cut off", None), (4, 2, "tool", "Done!\n", None),
    (None, 3, "user", "Whose?", 2),
]
SCHEMA = "conv_id long, turn long, role string, text string, place int"


@pytest.fixture(scope="module")
def repaired(spark):
    shared_root(spark)
    return repair.repair_conversations(spark.createDataFrame(TURNS, SCHEMA))


def test_report(repaired):
    got = {r.conv_id: tuple(r)[1:] for r in repaired[0].collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 0, 2, 5, "KRDD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 1, 1, 4, "DD"),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }


def test_repaired_turns_and_digests(repaired):
    turns = repaired[1]
    lines = {}
    for r in sorted(turns.collect(), key=lambda r: (str(r.conv_id), r.block, r.step)):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {1: ["system:Be brief.", "user:Hi?", "assistant:Hello."], 2: ["user:One?", "assistant:Two."]}
    digests = {r.conv_id: r.sha256 for r in repair.transcript_digests(turns).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}


def test_long_conversation_is_repaired_across_blocks(spark):
    """Made-up turns of one conversation over several blocks, with every fifth turn given to the wrong side."""
    size = 3 * repair.BLOCK + 7
    turn = F.col("id")
    role = F.when((turn % 2 == 0) | (turn % 5 == 0), "user").otherwise("assistant")
    turns = spark.range(size).select(F.lit(9).alias("conv_id"), turn.alias("turn"), role.alias("role"), F.concat(turn.cast("string"), F.lit(".")).alias("text"))
    report, repaired = repair.repair_conversations(turns)
    roles = "".join("u" if i % 2 == 0 or i % 5 == 0 else "a" for i in range(size))
    row = report.first()
    assert (row.cost, row.audit) == every_repair(roles, "-" * size)
    kept = [r.role[0] for r in repaired.orderBy("block", "step").collect()]
    assert "".join(kept) == "ua" * (len(kept) // 2)


def test_no_turns_give_no_rows(spark):
    report, turns = repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.isEmpty() and turns.isEmpty() and repair.transcript_digests(turns).isEmpty()
