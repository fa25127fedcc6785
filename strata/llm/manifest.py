"""A Merkle tree over the rows of a dataset, with a proof for every row.

The rows of each group form a tree of their own; the tops of these trees form
one more, whose top stands for the dataset. A parent's children are spread into
one column per slot by conditional aggregates: all columns joined and hashed
give the parent, all but a child's own column are its siblings. A row's hash,
its siblings up to the top and the top itself prove that the row is unchanged,
without any other row.

Rows of one subtree of ``LEVELS`` levels are next to each other, so a pass over
the tree moves them once and climbs all these levels in place. However large a
group is, no task needs more than one such subtree at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.order import numbered
from strata.llm.staging import staged

FANOUT = 2
LEVELS = 10


def digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, as lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def leaf_hash(*values: Column) -> Column:
    """Hash of one row: each value as text with its length in bytes before it, nulls as ``-``.

    Lengths keep rows apart whose values only differ in where one ends.
    """
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def folded(leaf: Column, path: Column) -> Column:
    """The top that follows from a row's hash and its path; any change of the row changes it."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def proof(path: Column) -> Column:
    """One hash over all siblings of a path, level by level and from left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def _climbed(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` with their ancestor ``LEVELS`` levels up (``above``) and the steps to it.

    A tree with one node left has reached its top and grows no further.
    """
    width = fanout**LEVELS
    place = lambda level: F.expr(f"place div {fanout**level}L")
    rows = nodes.withColumns({"block": F.expr(f"place div {width}L"), "above": F.col("node")}).repartition("tree", "block")
    rows = rows.withColumn("last", F.max("place").over(Window.partitionBy("tree", "block")))
    steps = []
    for level in range(LEVELS):
        family = Window.partitionBy("tree", "block", place(level + 1))
        own = place(level) % fanout
        rows = rows.withColumns({f"slot{s}": F.max(F.when(own == s, F.col("above"))).over(family) for s in range(fanout)})
        slots = [F.col(f"slot{s}") for s in range(fanout)]
        more = (F.col("block") > 0) | (F.col("last") >= fanout**level)
        before = F.concat_ws("", *[F.when(own > s, slot) for s, slot in enumerate(slots)])
        after = F.concat_ws("", *[F.when(own < s, slot) for s, slot in enumerate(slots)])
        steps.append(f"step{level}")
        rows = rows.withColumns(
            {
                steps[-1]: F.when(more, F.struct(before.alias("before"), after.alias("after"))),
                "above": F.when(more, digest(F.concat_ws("", *slots))).otherwise(F.col("above")),
            }
        ).drop(*[f"slot{s}" for s in range(fanout)])
    return rows.withColumn("steps", F.array_compact(F.array(*steps))).drop("last", *steps)


def _layers(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """``nodes`` and their ancestors after every pass, up to the tops of all trees."""
    layers = [nodes]
    while True:
        climbed = _climbed(layers[-1].select("tree", "place", "node"), fanout)
        parents = climbed.groupBy("tree", F.col("block").alias("place")).agg(F.max("above").alias("node"))
        layers.append(staged(parents, "nodes"))
        if layers[-1].filter("place > 0").isEmpty():
            return layers


def _with_paths(layers: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """The lowest layer with what ``tops`` holds for its tree, and the path from each node to the very top."""
    found = tops.withColumn("block", F.lit(0).cast("bigint"))
    for nodes in reversed(layers[:-1]):
        above = found.withColumnRenamed("path", "rest")
        found = _climbed(nodes, fanout).drop("above").join(above, ["tree", "block"]).drop("block")
        found = found.withColumn("path", F.concat("steps", "rest")).drop("steps", "rest")
        lower = found.withColumnRenamed("place", "block").drop("node")
        found, lowest = lower, found
    return lowest


def merkle_manifest(
    rows: DataFrame, leaf_col: str = "leaf", id_col: str = "doc_id", group_col: str = "lang", fanout: int = FANOUT
) -> DataFrame:
    """Every row with ``subroot``, ``root`` and its ``path`` from the leaf to the root.

    ``leaf_col`` holds each row's hash. Groups are ordered by name, in bytes and
    null first, and a group's rows by id, null first; rows that repeat an id are
    ordered by hash, so the same rows always give the same root. ``path`` has a
    step for every level, with the siblings ``before`` and ``after`` the node as
    joined hex. Every column of ``rows`` comes back unchanged, except that those
    named like a new column are replaced. No rows give no rows.
    """
    # As a struct, the name of the null group is a key like any other.
    tree, whole = F.struct(F.col(group_col).cast("string")), F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    packed = rows.select(tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("node"), whole.alias("row"))
    layers = _layers(numbered(packed, ["tree"], ["id", "node"]).drop("id"), fanout)
    groups = numbered(layers[-1].select(F.lit("").alias("all"), F.col("tree").alias("group"), "node"), ["all"], ["group"])
    upper = _layers(groups.withColumnRenamed("all", "tree"), fanout)
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    top = upper[-1].select("tree", F.col("node").alias("root"), nothing.alias("path"))
    subroots = _with_paths(upper, top, fanout).select(F.col("group").alias("tree"), F.col("node").alias("subroot"), "root", "path")
    found = _with_paths(layers, subroots, fanout)
    new = ["subroot", "root", "path"]
    return found.select(*[F.col(f"row.`{c}`") for c in rows.columns if c not in new], *new)
