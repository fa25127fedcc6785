"""Whole layer flows as running streams.

Every micro-batch is one load: its rows go to a partition of their own in each
table, named after the batch, so a batch that is replayed after a stop replaces
its own rows and no others. The source's progress is in the checkpoint. Tables
can be read at any time, by name or from their folders.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.enrich import sized_broadcast
from strata.plans.loads import LOAD, store_trips
from strata.plans.pipeline import CLEAN_KEY, DEFAULT_SOURCE, run_together
from strata.session import pin_utc
from strata.sources.layers import Layers
from strata.sources.lineage import add_lineage
from strata.streaming.trips import clean_stream, hourly_windows, start_available, zone_windows

TRIP_TABLES = (
    ("bronze", "trips_raw"),
    ("silver", "trips_clean"),
    ("silver", "trips_rejected"),
    ("gold", "trips_by_window"),
    ("gold", "demand_by_zone_window"),
)


def batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:09d}"


def finish(queries: Sequence) -> None:
    """Wait for all queries; if one fails, stop the others and raise."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def stored(layers: Layers, table: str) -> Callable[[DataFrame, int], None]:
    """Puts the rows of each micro-batch into a gold table."""
    return lambda rows, batch: layers.put(rows.withColumn(LOAD, F.lit(batch_name(batch))), "gold", table, [LOAD])


def run_trips(stream: DataFrame, zones: DataFrame, layers: Layers, checkpoint: str, source_label: str = DEFAULT_SOURCE) -> None:
    """Work off the trip stream into its five tables.

    One query lands raw, clean and rejected trips, so that a trip is clean or
    rejected as soon as it is landed. It compares trips with those stored, not
    with state behind a watermark, so a repeat counts once and a late trip is
    kept however late it comes. Two queries emit hourly windows once they are
    final; zone windows get the zone's name and borough as they are written, one
    row for each matching lookup row. Running it again on the same
    checkpoint goes on where it stopped.
    """
    spark = pin_utc(stream.sparkSession)
    layers.create(spark)
    clean = clean_stream(stream)
    names = sized_broadcast(zones.select(F.col("LocationID").alias("PULocationID"), "Zone", "Borough"))
    named = zone_windows(clean).join(names, "PULocationID", "left")
    named = named.select("window_start", "window_end", "PULocationID", "Zone", "Borough", "total_trips")
    sinks = {
        "trips": (add_lineage(stream, source_label), lambda rows, batch: store_trips(layers, batch_name(batch), rows, CLEAN_KEY)),
        "trips_by_window": (hourly_windows(clean), stored(layers, "trips_by_window")),
        "demand_by_zone_window": (named, stored(layers, "demand_by_zone_window")),
    }
    finish([start_available(rows.writeStream.foreachBatch(sink), os.path.join(checkpoint, name)) for name, (rows, sink) in sinks.items()])


def table_counts(spark: SparkSession, layers: Layers, tables: Sequence[tuple[str, str]]) -> DataFrame:
    """Layer, name and rows of each table as stored now."""

    def count(layer: str, table: str) -> tuple[str, str, int]:
        # The streams wrote in sessions of their own.
        spark.catalog.refreshTable(layers.name(layer, table))
        return layer, table, layers.read(spark, layer, table).count()

    found = run_together(*[lambda t=t: count(*t) for t in tables])
    return spark.createDataFrame(found, "layer string, table_name string, row_count bigint")
