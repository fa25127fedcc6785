"""Hourly trip counts per zone that are published early and corrected later.

A window is published once a trip arrives that was picked up well after its end.
Trips that come later still are kept in a table of their own and amend the
window. Each micro-batch adds the counts of its own trips as a small state, and
a window is always the sum of its states, so neither the order in which trips
arrive nor a replayed batch changes a count, and no old trip is read again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import cents, mean_half_up
from strata.plans.loads import LOAD, store_trips
from strata.plans.pipeline import CLEAN_KEY, DEFAULT_SOURCE
from strata.session import pin_utc
from strata.sources.layers import Layers
from strata.sources.lineage import add_lineage
from strata.streaming.medallion import batch_name, finish
from strata.streaming.trips import PERIOD_END, PERIOD_START, start_available

DELAY = dt.timedelta(hours=2)
WINDOWS, STATE, PROGRESS, LATE = "zone_windows", "zone_window_state", "window_progress", "trips_late"


def _published(limit: dt.datetime | None) -> Column:
    """Whether a window had been published when the latest pickup less the delay was ``limit``."""
    return F.lit(False) if limit is None else F.col("window_end") <= F.lit(limit)


def _limit(latest: dt.datetime | None) -> dt.datetime | None:
    return None if latest is None else latest - DELAY


def store_windows(layers: Layers, load: str, landed: DataFrame) -> None:
    """Land a micro-batch in all layers and publish or amend the windows that it concerns.

    Only the dates of its trips and those of newly published windows are
    written. A far-off pickup outside the period publishes nothing.
    """
    store_trips(layers, load, landed, CLEAN_KEY)
    spark = landed.sparkSession
    start = F.date_trunc("hour", "pickup_ts")
    trips = layers.read(spark, "silver", "trips_clean").filter(F.col(LOAD) == load)
    trips = trips.withColumns({"window_start": start, "window_end": start + F.expr("INTERVAL 1 HOUR")})
    earlier = None
    if layers.exists(spark, "gold", PROGRESS):
        earlier = layers.read(spark, "gold", PROGRESS).filter(F.col(LOAD) < load).agg(F.max("latest_pickup")).first()[0]
    timely = trips.filter(F.col("pickup_date").between(F.lit(PERIOD_START), F.lit(PERIOD_END)))
    seen = timely.agg(F.greatest(F.max("pickup_ts"), F.lit(earlier).cast("timestamp")).alias("latest_pickup"))
    layers.put(seen.withColumn(LOAD, F.lit(load)), "gold", PROGRESS, [LOAD])
    latest = layers.read(spark, "gold", PROGRESS).filter(F.col(LOAD) == load).first()["latest_pickup"]

    was, now = _published(_limit(earlier)), _published(_limit(latest))
    layers.put(trips.filter(was), "silver", LATE, [LOAD])
    keys = ["window_start", "window_end", "PULocationID"]
    own = trips.groupBy("pickup_date", *keys).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(cents("fare_amount")).alias("fare_cents"), F.count_if(was).alias("late_trips")
    )
    layers.put(own.withColumn(LOAD, F.lit(load)), "gold", STATE, ["pickup_date", LOAD])
    state = layers.read(spark, "gold", STATE)
    concerned = (F.col(LOAD) == load) | (now & ~was)
    if earlier is not None:
        # Windows of older dates were published before, unless this batch amends them.
        concerned = concerned & ((F.col(LOAD) == load) | (F.col("pickup_date") >= F.lit(_limit(earlier).date() - dt.timedelta(days=1))))
    dates = [r["pickup_date"] for r in state.filter(concerned).select("pickup_date").distinct().collect()]
    windows = state.filter(F.col("pickup_date").isin(dates)).groupBy("pickup_date", *keys).agg(
        F.sum("trips").alias("total_trips"), F.sum("fare_cents").alias("fare_cents"), F.sum("late_trips").alias("amended_trips")
    )
    windows = windows.withColumns({"avg_fare": mean_half_up("fare_cents", "total_trips"), "published": now}).drop("fare_cents")
    layers.put(windows, "gold", WINDOWS, ["pickup_date"])


def run_windows(stream: DataFrame, layers: Layers, checkpoint: str, source_label: str = DEFAULT_SOURCE) -> None:
    """Work off the trip stream; running it again on the same checkpoint goes on where it stopped."""
    layers.create(pin_utc(stream.sparkSession))
    sink = add_lineage(stream, source_label).writeStream.foreachBatch(lambda rows, batch: store_windows(layers, batch_name(batch), rows))
    finish([start_available(sink, os.path.join(checkpoint, "windows"))])


def zone_hours(spark: SparkSession, layers: Layers) -> DataFrame:
    """All windows as they stand: trips, mean fare, trips that amended them, and whether they are published."""
    spark.catalog.refreshTable(layers.name("gold", WINDOWS))
    return layers.read(spark, "gold", WINDOWS).drop("pickup_date")
