"""Dimension enrichment with a size-checked broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows; a larger
# one is joined with a shuffle instead.
BROADCAST_MAX_ROWS = 1_000_000


def sized_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the side turns out to be large; past the bound the join falls back to a
    shuffle (adaptive execution may still broadcast it at run time if it is
    small in bytes).
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def enrich_left(
    df: DataFrame,
    dim: DataFrame,
    left_key: str,
    right_key: str,
    cols: Sequence[str],
    broadcast: bool = True,
) -> DataFrame:
    """Left outer equi-join to a dimension, keeping every left row.

    Unmatched and null keys survive with null attributes; a repeated
    dimension key yields one output row per matching dimension row.
    """
    right = dim.select(F.col(right_key).alias("__dim_key"), *[F.col(c) for c in cols])
    if broadcast:
        right = sized_broadcast(right)
    joined = df.join(right, df[left_key] == right["__dim_key"], "left")
    return joined.select(*[df[c] for c in df.columns], *[right[c] for c in cols])


def key_repeats(dim: DataFrame, key: str = "LocationID") -> DataFrame:
    """Keys occurring more than once, with their row count."""
    return (
        dim.groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


class RepeatedKeyError(ValueError):
    """A dimension key occurs more than once where uniqueness was required."""


def assert_unique_keys(dim: DataFrame, key: str = "LocationID") -> None:
    """Raise ``RepeatedKeyError`` naming the repeated keys, if any."""
    repeated = sorted(r[key] for r in key_repeats(dim, key).collect())
    if repeated:
        raise RepeatedKeyError(f"{key} values repeated in the lookup: {repeated}")
