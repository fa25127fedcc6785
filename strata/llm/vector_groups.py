"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random
projection. Vectors close to a split go to both sides, so near duplicates are
seldom parted, and where one tree parts them another does not. All vectors of a
leaf are compared with each other, by their exact cosine.

Equal vectors are collapsed first and count as often as they occur. A pair that
several leaves hold is counted in one of them only, so links are summed up
without listing pairs. What lies too close together to be split, however many
vectors that are, is compared in pairs of equal parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import map_batches, ship_library
from strata.llm.components import components
from strata.llm.staging import staged
from strata.operators.enrich import sized_broadcast

SIMILARITY = 0.95
TREES = 6
# Vectors compared with each other in one step.
LEAF = 1_000
# Half the width of the overlap at a split, in standard deviations of how far a
# random projection moves two vectors apart that are just similar enough. At 0.5
# a split parts one such pair in fifty.
SPILL = 0.5
# Splits of one pass over the vectors, and vectors that its medians come from.
DEPTH, SAMPLE = 8, 4_096
PASSES = 5


def unit(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to norm 1 in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _projected(rows: np.ndarray, tree: int, level: int) -> tuple[np.ndarray, float]:
    """Projections for ``DEPTH`` levels of a tree, and the overlap at a split."""
    size = rows.shape[1]
    axes = np.random.default_rng([tree, level]).standard_normal((size, DEPTH))
    return rows @ (axes / np.linalg.norm(axes, axis=0)), SPILL * np.sqrt(2 * (1 - SIMILARITY) / size)


def split_points(rows: np.ndarray, total: int, tree: int, level: int) -> np.ndarray:
    """Medians of a subtree, by node (children of n: 2n and 2n + 1); NaN where it ends.

    ``rows`` is a sample of ``total`` vectors. A node is not split if it is
    small enough, or if most of its vectors would go to both sides.
    """
    values, spill = _projected(rows, tree, level)
    points, held = np.full(1 << DEPTH, np.nan), {1: np.arange(len(rows))}
    for depth in range(DEPTH):
        for node in range(1 << depth, 2 << depth):
            own = held.pop(node, ())
            if len(own) * total <= LEAF / 2 * len(rows):
                continue
            at = values[own, depth]
            middle = np.median(at)
            if (np.abs(at - middle) <= spill).mean() <= 0.5:
                points[node] = middle
                held[2 * node], held[2 * node + 1] = own[at <= middle + spill], own[at >= middle - spill]
    return points


def leaves_of(rows: np.ndarray, points: np.ndarray, tree: int, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and the nodes they end in; a row near a split ends in several."""
    values, spill = _projected(rows, tree, level)
    row, node, ended = np.arange(len(rows)), np.ones(len(rows), int), []
    for depth in range(DEPTH):
        middle = points[node]
        ends = np.isnan(middle)
        ended.append((row[ends], node[ends]))
        row, node, middle = row[~ends], node[~ends], middle[~ends]
        at = values[row, depth]
        left, right = at <= middle + spill, at >= middle - spill
        row, node = np.r_[row[left], row[right]], np.r_[2 * node[left], 2 * node[right] + 1]
    rows_ended, nodes = zip(*ended, (row, node))
    return np.concatenate(rows_ended), np.concatenate(nodes)


def _subtrees(members: DataFrame, level: int) -> DataFrame:
    """Split points of every cell, from a sample of its vectors."""

    def grow(key: tuple, table: pa.Table) -> pa.Table:
        cell, table = key[0].as_py(), table.combine_chunks()
        vectors = unit(table.column("vector").chunk(0))
        points = split_points(vectors, table.column("vectors")[0].as_py(), table.column("tree")[0].as_py(), level)
        return pa.table({"cell": pa.array([cell], pa.int64()), "points": pa.array([points], pa.list_(pa.float64()))})

    draw = F.pmod(F.xxhash64("node", "cell"), F.lit(1 << 30)) * F.col("vectors")
    return members.filter(draw < SAMPLE * (1 << 30)).groupBy("cell").applyInArrow(grow, "cell bigint, points array<double>")


def _descended(members: DataFrame, level: int) -> DataFrame:
    """The cells below ``cell`` that each vector falls in."""

    def build():
        def descend(batch: pa.RecordBatch) -> dict[str, object]:
            cells, trees = batch.column("cell").to_numpy(), batch.column("tree").to_numpy()
            nodes, found = batch.column("node").to_numpy(), {"node": [], "tree": [], "cell": []}
            for cell in np.unique(cells):
                own = np.flatnonzero(cells == cell)
                tree, points = int(trees[own[0]]), batch.column("points")[int(own[0])].values.to_numpy()
                row, leaf = leaves_of(unit(batch.column("vector").take(pa.array(own))), points, tree, level)
                found["node"].append(nodes[own[row]])
                found["tree"].append(np.full(len(row), tree, np.int32))
                found["cell"].append(cell * (2 << DEPTH) + leaf)
            return {name: np.concatenate(parts) if parts else [] for name, parts in found.items()}

        return descend

    return map_batches(members, "node bigint, tree int, cell bigint", build)


def _forest(vectors: DataFrame) -> DataFrame:
    """Every vector with the leaves it falls in, as ``node`` and ``cell``, and ``vectors``, the size of the leaf."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    # Vectors of different lengths have no cosine, so they start in different cells.
    cells = vectors.select("node", tree, (F.size("vector").cast("bigint") * TREES + F.col("tree")).alias("cell"))
    done = None
    for turn in range(PASSES + 1):
        sizes = staged(cells.groupBy("cell").agg(F.count(F.lit(1)).alias("vectors")), "leaves")
        cells = cells.join(sized_broadcast(sizes), "cell")
        large = F.col("vectors") > LEAF
        if turn == PASSES or sizes.filter(large).isEmpty():
            break
        members = cells.filter(large).join(vectors.select("node", "vector"), "node")
        subtrees = staged(_subtrees(members, turn).filter(~F.isnan(F.col("points")[1])), "subtrees")
        split = subtrees.select("cell")
        ended = cells.join(sized_broadcast(split), "cell", "left_anti").select("node", "cell", "vectors")
        done = ended if done is None else done.union(ended)
        # Few cells are split early on, when each holds many vectors.
        members = members.select("node", "tree", "cell", "vector").join(sized_broadcast(subtrees, 10_000), "cell")
        cells = staged(_descended(members, turn), "cells")
    last = cells.select("node", "cell", "vectors")
    return last if done is None else done.union(last)


def local_links(vectors: np.ndarray, copies: np.ndarray, others: list[np.ndarray], cell: int, cut: int | None = None):
    """For vectors of one leaf: links counted here, and the first vector each hangs together with.

    ``others`` has the leaves of each vector; a pair is counted in the first leaf
    that both are in. With ``cut``, only vectors before it are compared with
    those from it on.
    """
    near = vectors @ vectors.T >= SIMILARITY
    np.fill_diagonal(near, False)
    if cut is not None:
        near[:cut, :cut] = near[cut:, cut:] = False
    linked = np.flatnonzero(near.any(1))
    near = near[np.ix_(linked, linked)]
    earlier = [others[i][others[i] < cell] for i in linked]
    names, place = np.unique(np.concatenate([*earlier, np.empty(0, np.int64)]), return_inverse=True)
    held = np.zeros((len(linked), len(names)), np.float32)
    held[np.repeat(np.arange(len(linked)), [len(e) for e in earlier]), place] = 1
    links = (near & (held @ held.T == 0)) @ copies[linked]
    first = np.arange(len(linked))
    while len(linked):
        least = np.minimum(first, np.where(near, first, len(first)).min(1))
        if (least == first).all():
            break
        first = least
    return linked, links, linked[first] if len(linked) else linked


def _links(vectors: DataFrame, leaves: DataFrame) -> DataFrame:
    """``node``, links found in a leaf, and ``leader``, a node it is linked with there, directly or not."""

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        cell, a, b = (k.as_py() for k in key)
        table = table.sort_by([("part", "ascending"), ("node", "ascending")]).combine_chunks()
        nodes, parts = table.column("node").to_numpy(), table.column("part").to_numpy()
        others = [np.asarray(x.values) for x in table.column("cells")]
        cut = None if a == b else int((parts == a).sum())
        rows, links, first = local_links(unit(table.column("vector").chunk(0)), table.column("copies").to_numpy(), others, cell, cut)
        return pa.table({"node": nodes[rows], "links": links.astype(np.int64), "leader": nodes[first]})

    ship_library(vectors.sparkSession.sparkContext)
    cells = F.collect_list(F.struct("cell", "vectors")).alias("leaves")
    rows = vectors.join(leaves.groupBy("node").agg(cells), "node")
    rows = rows.select("node", "copies", "vector", F.col("leaves.cell").alias("cells"), F.explode("leaves").alias("leaf"))
    parts = F.ceil(F.col("leaf.vectors") / LEAF).cast("int")
    rows = rows.select("node", "copies", "vector", "cells", "leaf.cell", parts.alias("parts"), F.pmod(F.xxhash64("node"), parts).cast("int").alias("part"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    rows = rows.select("*", other).withColumns({"a": F.least("part", "other"), "b": F.greatest("part", "other")}).drop("other", "parts")
    return rows.groupBy("cell", "a", "b").applyInArrow(compare, "node bigint, links bigint, leader bigint")


def vector_groups(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``SIMILARITY``.

    Returns, for each row of ``df``: ``id_col``; ``n_links`` (other vectors it
    is linked with directly); ``component_id`` (the smallest id reachable over
    links) and ``kept`` (the row has that id). Vectors that are null, empty or
    zero or hold null or non-finite values, vectors of different lengths, and
    rows without an id are not linked. Rows that repeat an id count as a vector
    each. Other columns are not read.
    """
    value = F.col(vector_col)
    sound = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    # Two hashes, as one of 64 bits is not enough to tell billions of vectors apart.
    rows = df.select(
        F.col(id_col).cast("bigint").alias("id"), F.xxhash64(value).alias("print"), F.xxhash64(F.reverse(value)).alias("mirror"),
        F.when(sound & F.col(id_col).isNotNull(), value).alias("vector"),
    )
    prints = ["print", "mirror"]
    classes = rows.filter("vector IS NOT NULL").groupBy(*prints).agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")
    )
    # Rows that repeat an id with different vectors still need a node for each.
    classes = staged(classes.withColumn("name", F.col("node")).withColumn("node", F.xxhash64(*prints)), "vectors")
    found = staged(_links(classes.select("node", "copies", "vector"), _forest(classes)), "links")
    names = classes.select("node", "name")
    leaders = names.toDF("leader", "other")
    edges = found.select("node", "leader").distinct().join(names, "node").join(leaders, "leader").select("name", "other")
    groups = components(edges)
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = classes.join(counted, "node", "left").join(groups.toDF("name", "component"), "name", "left")
    classes = classes.select(
        *prints, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "name").alias("component")
    )
    result = rows.select("id", *prints, F.col("vector").isNotNull().alias("sound")).join(classes, prints, "left")
    component = F.coalesce(F.when(F.col("sound"), F.col("component")), F.col("id"))
    return result.select(
        F.col("id").alias(id_col),
        F.coalesce(F.when(F.col("sound"), F.col("links")), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
