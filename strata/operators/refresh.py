"""Incremental refresh of reporting tables after a merge.

A report of counts and means is rebuilt from an additive state per group
(trip count, fare in cents). A merge changes only the trips whose key was
revised, so the new state is the old state minus those trips' old rows plus
their merged rows; the report derived from it equals a full rebuild over the
merged table while reading only the changed trips twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.money import cents, mean_half_up


def additive_state(trips: DataFrame, groups: Mapping[str, Column], sign: int = 1) -> DataFrame:
    """Per group: signed trip count and signed fare cents."""
    return trips.groupBy(*[expr.alias(name) for name, expr in groups.items()]).agg(
        (F.count(F.lit(1)) * sign).alias("trips"),
        (F.coalesce(F.sum(cents("fare_amount")), F.lit(0)) * sign).alias("fare_cents"),
    )


def refreshed_state(state: DataFrame, replaced: DataFrame, added: DataFrame, groups: Mapping[str, Column]) -> DataFrame:
    """Apply a merge to an additive state: ``replaced`` rows leave it, ``added`` rows join it."""
    changes = additive_state(replaced, groups, -1).unionByName(additive_state(added, groups, 1))
    merged = state.unionByName(changes).groupBy(*groups).agg(
        F.sum("trips").alias("trips"), F.sum("fare_cents").alias("fare_cents")
    )
    return merged.filter(F.col("trips") > 0)


def report_from_state(state: DataFrame, names: list[str]) -> DataFrame:
    """Counts and exact means from an additive state."""
    return state.select(
        *names,
        F.col("trips").cast("bigint").alias("total_trips"),
        mean_half_up("fare_cents", "trips").alias("avg_fare"),
    )
