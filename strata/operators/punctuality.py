"""Stop arrivals of transit vehicles against their schedule and their predictions.

The update feed repeats rows, revises arrivals and spells its status in several
ways. An arrival counts once, as the latest update states it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.money import pct_half_up
from strata.operators.vehicles import route_key

BAND_MINUTES = 5


def _status(name: str) -> Column:
    return F.upper(F.trim("status")) == name


def _micros(col: str) -> Column:
    return F.unix_micros(F.col(col).cast("timestamp"))


def latest_arrivals(updates: DataFrame) -> DataFrame:
    """``call_id``, ``arrived_at`` and the update that states it (``feed_ts``, ``update_id``) of every call that was served.

    The update published last counts, ties to the largest ``update_id``. Taking
    the latest of earlier results and new updates gives the latest of all.
    """
    seen = updates.filter(_status("ARRIVED") & F.col("arrival_ts").isNotNull())
    last = F.max(F.struct("feed_ts", "update_id", "arrival_ts")).alias("last")
    return seen.groupBy("call_id").agg(last).select("call_id", F.col("last.arrival_ts").alias("arrived_at"), "last.feed_ts", "last.update_id")


def actual_arrivals(updates: DataFrame) -> DataFrame:
    """``call_id`` and ``arrived_at`` of every call that was served."""
    return latest_arrivals(updates).select("call_id", "arrived_at")


def arrival_counts(calls: DataFrame, *groups: str, early_minutes: int = 1, late_minutes: int = 5) -> DataFrame:
    """Planned, arrived, early, on-time and late calls per group.

    ``calls`` has ``planned_arrival`` and ``arrived_at``, null if the call was not
    served. A call exactly at a limit is on time.
    """
    arrived, planned = F.col("arrived_at"), F.col("planned_arrival")
    early = arrived < planned - F.make_dt_interval(mins=F.lit(early_minutes))
    late = arrived > planned + F.make_dt_interval(mins=F.lit(late_minutes))
    return calls.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("planned_calls"),
        F.count("arrived_at").alias("arrived_calls"),
        F.count_if(early).alias("early_calls"),
        F.count_if(~early & ~late).alias("on_time_calls"),
        F.count_if(late).alias("late_calls"),
    )


def with_share(counts: DataFrame) -> DataFrame:
    """Counts of calls with ``on_time_pct``, null where nothing arrived."""
    return counts.withColumn("on_time_pct", pct_half_up("on_time_calls", "arrived_calls"))


def on_time_performance(
    schedule: DataFrame, updates: DataFrame, early_minutes: int = 1, late_minutes: int = 5
) -> DataFrame:
    """Per normalised route: planned, arrived, early, on-time and late calls.

    A call exactly at a limit is on time. ``on_time_pct`` is null for a route
    on which nothing arrived; calls without a route form a group of their own.
    """
    calls = schedule.select("call_id", route_key().alias("route_id"), "planned_arrival")
    served = calls.join(actual_arrivals(updates), "call_id", "left")
    return with_share(arrival_counts(served, "route_id", early_minutes=early_minutes, late_minutes=late_minutes))


def prediction_errors(updates: DataFrame) -> DataFrame:
    """Mean error of predicted arrivals per five-minute band of their lead.

    The lead is the time from a prediction's publication to the actual arrival.
    The error is positive if the vehicle came sooner than predicted.
    """
    predicted = updates.filter(_status("PREDICTED") & F.col("arrival_ts").isNotNull())
    predicted = predicted.select("update_id", "call_id", "arrival_ts", "feed_ts").distinct()
    both = predicted.join(actual_arrivals(updates), "call_id").filter("feed_ts < arrived_at")
    band = F.floor((_micros("arrived_at") - _micros("feed_ts")) / (BAND_MINUTES * 60_000_000)) * BAND_MINUTES
    error = (_micros("arrival_ts") - _micros("arrived_at")) / 1e6
    return both.groupBy(band.cast("bigint").alias("lead_from_min")).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg(error).alias("mean_error_s"),
        F.avg(F.abs(error)).alias("mean_abs_error_s"),
    )
