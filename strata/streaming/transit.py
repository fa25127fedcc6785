"""Transit feeds through three layers, as running streams.

Vehicle reports and arrival updates are landed raw, split into usable and
rejected rows with a reason, and kept up to date as latest positions and route
punctuality. Arrivals are revised by later updates and may come late or out of
order; what is stored is always the latest state of each call, so neither the
order of files nor a restart changes a table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.punctuality import arrival_counts, latest_arrivals, with_share
from strata.operators.vehicles import first_publication, label_reports, latest_positions, route_key
from strata.plans.loads import LOAD
from strata.session import pin_utc
from strata.sources.layers import Layers
from strata.sources.replace import finish_replacement, replace_partitions
from strata.streaming.medallion import batch_name, finish
from strata.streaming.trips import start_available

TRANSIT_TABLES = (
    ("bronze", "reports_raw"),
    ("bronze", "updates_raw"),
    ("silver", "reports_clean"),
    ("silver", "reports_rejected"),
    ("silver", "stop_arrivals"),
    ("silver", "updates_rejected"),
    ("gold", "latest_positions"),
    ("gold", "route_punctuality"),
)
# Calls by route and planned date, which the routes' figures are summed up from.
PUNCTUALITY_STATE = "punctuality_state"
UNKNOWN_CALL = "unknown_call"


def store_reports(layers: Layers, load: str, landed: DataFrame) -> None:
    """Add vehicle reports to the raw, clean and rejected tables; repeating it changes nothing.

    A report published again states the same reading time, so only the stored
    dates that the load has readings of are searched for it.
    """
    spark, own = landed.sparkSession, F.col(LOAD) == load
    layers.put(landed.withColumn(LOAD, F.lit(load)), "bronze", "reports_raw", [LOAD], gather=False)
    labelled = label_reports(layers.read(spark, "bronze", "reports_raw").filter(own))
    layers.put(labelled.filter("reject_reason IS NOT NULL"), "silver", "reports_rejected", [LOAD])
    usable = first_publication(labelled.filter("reject_reason IS NULL").drop("reject_reason"))
    usable = usable.withColumn("report_date", F.to_date("vehicle_ts"))
    if layers.exists(spark, "silver", "reports_clean"):
        dates = [r["report_date"] for r in usable.select("report_date").distinct().collect()]
        stored = layers.read(spark, "silver", "reports_clean").filter(F.col("report_date").isin(dates) & ~own)
        usable = usable.join(stored.select("report_id"), "report_id", "left_anti")
    layers.put(usable, "silver", "reports_clean", ["report_date", LOAD])


def _calls(schedule: DataFrame) -> DataFrame:
    return schedule.select("call_id", route_key().alias("route_id"), "planned_arrival", F.to_date("planned_arrival").alias("planned_date"))


def prepare_punctuality(layers: Layers, schedule: DataFrame) -> None:
    """Create the tables of arrivals and of punctuality, in which nothing has arrived yet."""
    spark, calls = schedule.sparkSession, _calls(schedule)
    finish_replacement(spark, layers, "silver", "stop_arrivals", "planned_date")
    unserved = calls.withColumns({"arrived_at": F.lit(None).cast("timestamp_ntz"), "feed_ts": F.lit(None).cast("timestamp_ntz"), "update_id": F.lit(None).cast("bigint")})
    if not layers.exists(spark, "silver", "stop_arrivals"):
        layers.put(unserved.limit(0), "silver", "stop_arrivals", ["planned_date"])
    if not layers.exists(spark, "gold", PUNCTUALITY_STATE):
        layers.put(arrival_counts(unserved, "planned_date", "route_id"), "gold", PUNCTUALITY_STATE, ["planned_date"])


def store_updates(layers: Layers, load: str, landed: DataFrame, schedule: DataFrame) -> None:
    """Add arrival updates to the raw and rejected tables and revise the arrivals they are about.

    Only the planned dates that the load has arrivals of are read and written.
    Repeating it changes nothing, as the latest of each call's updates counts.
    """
    spark, own = landed.sparkSession, F.col(LOAD) == load
    layers.put(landed.withColumn(LOAD, F.lit(load)), "bronze", "updates_raw", [LOAD], gather=False)
    updates = layers.read(spark, "bronze", "updates_raw").filter(own)
    calls = _calls(schedule)
    unknown = updates.join(calls.select("call_id"), "call_id", "left_anti").withColumn("reject_reason", F.lit(UNKNOWN_CALL))
    layers.put(unknown, "silver", "updates_rejected", [LOAD])
    found = latest_arrivals(updates).join(calls, "call_id")
    finish_replacement(spark, layers, "silver", "stop_arrivals", "planned_date")
    stored = layers.read(spark, "silver", "stop_arrivals")
    dates = [r["planned_date"] for r in found.select("planned_date").distinct().collect()]
    touched = F.col("planned_date").isin(dates)
    both = stored.filter(touched).unionByName(found)
    last = F.max(F.struct("feed_ts", "update_id", "arrived_at")).alias("last")
    keys = ["call_id", "route_id", "planned_arrival", "planned_date"]
    merged = both.groupBy(*keys).agg(last).select(*keys, "last.*")
    if dates:
        replace_partitions(merged, layers, "silver", "stop_arrivals", "planned_date", lambda rows: rows.hint("rebalance", "planned_date"))
    arrived = layers.read(spark, "silver", "stop_arrivals").filter(touched).select("call_id", "arrived_at")
    counts = arrival_counts(calls.filter(touched).join(arrived, "call_id", "left"), "planned_date", "route_id")
    layers.put(counts, "gold", PUNCTUALITY_STATE, ["planned_date"])
    state = layers.read(spark, "gold", PUNCTUALITY_STATE)
    sums = [F.sum(c).alias(c) for c in state.columns if c not in ("planned_date", "route_id")]
    layers.write(with_share(state.groupBy("route_id").agg(*sums)), "gold", "route_punctuality")


def run_transit(reports: DataFrame, updates: DataFrame, schedule: DataFrame, layers: Layers, checkpoint: str) -> None:
    """Work off both feeds into their eight tables.

    Running it again on the same checkpoint goes on where it stopped. The latest
    position of each vehicle is a running maximum in the state store, one entry
    per vehicle, from which the table is written anew with every batch.
    """
    spark = pin_utc(reports.sparkSession)
    layers.create(spark)
    prepare_punctuality(layers, schedule)
    usable = label_reports(reports).filter("reject_reason IS NULL")
    sinks = {
        "reports": (reports, "append", lambda rows, batch: store_reports(layers, batch_name(batch), rows)),
        "positions": (latest_positions(usable), "complete", lambda rows, _: layers.write(rows, "gold", "latest_positions")),
        "updates": (updates, "append", lambda rows, batch: store_updates(layers, batch_name(batch), rows, schedule)),
    }
    finish(
        [
            start_available(rows.writeStream.outputMode(mode).foreachBatch(sink), os.path.join(checkpoint, name))
            for name, (rows, mode, sink) in sinks.items()
        ]
    )
