"""Exact nearest vectors by inner product, pruned a block at a time.

Vectors lie in blocks of consecutive ids. Each block knows the largest and the
smallest value of every term, which bounds the score any of its vectors can
reach with a query. Blocks are visited from the highest bound down; their
vectors are scored, and a query is finished as soon as the next bound falls
below its k-th best score. No vector is skipped that could still enter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.batches import ship_library

BLOCK = 256
# Vectors and queries that meet in one task.
VECTORS_PER_TASK, QUERIES_PER_TASK = 8_192, 8_192
LEAST = np.iinfo(np.int64).min


def _matrix(rows: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as a matrix; shorter ones are filled with zeros."""
    rows = rows.combine_chunks()
    sizes = np.diff(rows.offsets.to_numpy())
    filled = np.zeros((len(rows), width), np.int64)
    filled[np.arange(width) < sizes[:, None]] = rows.flatten().to_numpy()
    return filled


def _exact(vectors: np.ndarray, queries: np.ndarray) -> type:
    """The fastest number type in which every inner product is exact."""
    largest = float(np.abs(vectors.astype(float)).max(initial=0)) * float(np.abs(queries.astype(float)).max(initial=0))
    return next((kind for kind, most in ((np.float32, 2**24), (np.float64, 2**53)) if largest * vectors.shape[1] < most), np.int64)


def best_of(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """The ``k`` best positions and scores for each query; ids must be in order.

    Ties go to the smaller id, and a vector is no answer to the query of its
    own id. Places without an answer have the score ``LEAST``.
    """
    kind = _exact(vectors, queries)
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    starts = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, 1, kind="stable")
    scores = np.full((len(queries), k), LEAST)
    places = np.full((len(queries), k), len(ids))
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        block = order[active, turn]
        active = active[bounds[active, block] >= scores[active, -1]]
        block = order[active, turn]
        for b in np.unique(block):
            rows = active[block == b]
            span = slice(starts[b], starts[b] + BLOCK)
            found = (queries[rows] @ vectors[span].T).astype(np.int64)
            found[query_ids[rows, None] == ids[None, span]] = LEAST
            better = found.max(1) >= scores[rows, -1]
            rows, found = rows[better], found[better]
            at = np.broadcast_to(np.arange(len(ids))[span], found.shape)
            both, where = np.concatenate([scores[rows], found], 1), np.concatenate([places[rows], at], 1)
            best = np.lexsort((where, -(both + 1)), axis=1)[:, :k]
            scores[rows], places[rows] = np.take_along_axis(both, best, 1), np.take_along_axis(where, best, 1)
    return places, scores


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both sides have two columns: an id, and an array of integers. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; fewer rows where
    there are fewer vectors. Ties go to the smaller id. Rows with a null id,
    array or element take no part; arrays of different lengths are compared as
    if the shorter one ended in zeros; a repeated vector is an answer each time.
    """
    sides = []
    for side in (queries, vectors):
        name, values = side.columns
        rows = side.select(F.col(name).cast("bigint").alias("id"), F.col(values).cast("array<bigint>").alias("v"))
        sides.append(rows.filter(F.col("id").isNotNull() & F.forall("v", lambda x: x.isNotNull())))
    # A grid of tasks: each holds one share of the vectors and one of the queries.
    rows, columns = (max(1, -(-side.count() // most)) for side, most in zip(sides, (QUERIES_PER_TASK, VECTORS_PER_TASK)))
    # Both sides name its cells by the same type: equal numbers of different types
    # are dealt to different tasks, where they would not meet.
    one = lambda n, *salt: F.pmod(F.xxhash64("id", *salt), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = sides[0].select("id", "v", one(rows).alias("r"), every(columns).alias("c"))
    held = sides[1].select("id", "v", every(rows).alias("r"), one(columns, F.lit(1)).alias("c"))

    def search(ask: pa.Table, have: pa.Table) -> pa.Table:
        have = have.sort_by("id")
        if not len(ask) or not len(have):
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        width = max(int(np.diff(t["v"].combine_chunks().offsets.to_numpy()).max()) for t in (ask, have))
        ids, asking = have["id"].to_numpy(), ask["id"].to_numpy()
        places, scores = best_of(ids, _matrix(have["v"], width), asking, _matrix(ask["v"], width), k)
        real = scores != LEAST
        return pa.table(
            {"query_id": np.repeat(asking, k)[real.ravel()], "vec_id": ids[places[real]], "score": scores[real]}
        )

    ship_library(queries.sparkSession.sparkContext)
    near = asked.groupBy("r", "c").cogroup(held.groupBy("r", "c")).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
