"""Connected components of a table of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one edge only, to a node that has none itself."""
    ends = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("component", F.lit(0), F.lit(1))
    )
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1 AND up > 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` has two columns of node ids. Each pass first ties every node's
    larger neighbours to its smallest one, then its smaller neighbours; the
    passes grow with the logarithm of the longest chain. No node's neighbours
    are ever gathered in one place. Smallest nodes themselves are not listed.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
    edges = staged(edges.filter("node > component").distinct(), "links")
    while not _settled(edges):
        both = edges.union(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.first("node")).alias("least"))
        large = (
            both.join(least, "node")
            .filter("component > node")
            .select(F.col("component").alias("node"), F.col("least").alias("component"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node").select(
            F.explode(F.array(F.struct("node", "least"), F.struct(F.col("component").alias("node"), "least"))).alias("e")
        )
        edges = small.select(F.col("e.node").alias("node"), F.col("e.least").alias("component"))
        edges = staged(edges.filter("node > component").distinct(), "links")
    return edges
