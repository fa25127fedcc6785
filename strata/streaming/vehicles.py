"""Streaming vehicle-report operators.

Event time is the reading time ``vehicle_ts`` read as a UTC instant; reports
re-published in later polls share a ``report_id`` and are kept once, with
de-duplication state bounded by the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.vehicles import route_key, usable_position


def with_event_time(reports: DataFrame) -> DataFrame:
    return reports.withColumn("event_ts", F.col("vehicle_ts").cast("timestamp"))


def unique_reports(reports: DataFrame, delay: str = "2 hours") -> DataFrame:
    """One row per report_id among on-time rows; values kept as landed."""
    return (
        with_event_time(reports)
        .withWatermark("event_ts", delay)
        .dropDuplicatesWithinWatermark(["report_id"])
    )


def route_windows(reports: DataFrame, size: str = "10 minutes", delay: str = "2 hours") -> DataFrame:
    """Distinct vehicles and reports per route per tumbling window, emitted once final.

    Reports without a route or at the 0.0/0.0 placeholder are left out;
    route ids are trimmed and upper-cased. Re-published reports are dropped
    first, so counting rows counts distinct reports; vehicles are counted as
    a per-window set, bounded by the fleet on that route.
    """
    rows = usable_position(reports.filter(F.col("route_id").isNotNull())).withColumn("route_id", route_key())
    deduped = unique_reports(rows, delay)
    agg = deduped.groupBy(F.window("event_ts", size).alias("w"), F.col("route_id")).agg(
        F.size(F.collect_set("vehicle_id")).cast("bigint").alias("vehicles"),
        F.count(F.lit(1)).alias("reports"),
    )
    return agg.select(F.col("w.start").alias("window_start"), "route_id", "vehicles", "reports")


def write_latest(latest: DataFrame, table_path: str) -> None:
    """Replace the latest-position table with the state's full per-vehicle result.

    Each micro-batch's output is the complete table derived from the state
    store, so a batch replayed after a crash rewrites the same rows.
    """
    latest.write.mode("overwrite").parquet(table_path)
