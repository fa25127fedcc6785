"""Streaming jobs over a folder of landed tables.

Each job reads its table from ``data_dir`` as a file stream, runs until every
available file is processed (``availableNow``), and returns what its sinks
hold. Sinks and checkpoints go to a new folder under the session's shared
checkpoint root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.operators.vehicles import latest_positions
from strata.plans import pipeline
from strata.session import fresh_dir, pin_utc
from strata.sources.files import read_table
from strata.sources.layers import Layers
from strata.streaming import amendments, corrections, medallion, transit
from strata.streaming import trips as st
from strata.streaming import vehicles as sv
from strata.streaming.sources import CORRECTION_SCHEMA, file_stream, trip_stream, update_stream, vehicle_stream

TRIP_FILES = "trip_records*.parquet"
VEHICLE_FILES = "vehicle_positions*.parquet"
# Files per micro-batch: a backlog of landed files is worked off in bounded
# batches, each committed to the checkpoint, instead of one giant batch. The
# watermark moves once per batch, so fewer files make late rows fall out sooner.
FILES_PER_TRIGGER = 1000


def _workdir(spark: SparkSession, label: str) -> str:
    pin_utc(spark)
    return fresh_dir(spark, label)


def streaming_trip_cleanse(spark: SparkSession, data_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Clean and rejected sinks of the trip stream, read back together."""
    work = _workdir(spark, "stream-cleanse")
    clean_path, rejected_path = os.path.join(work, "clean"), os.path.join(work, "rejected")
    st.stream_cleanse(trip_stream(spark, data_dir, TRIP_FILES, files_per_trigger), clean_path, rejected_path, os.path.join(work, "cp"))
    clean = spark.read.parquet(clean_path)
    rejected = spark.read.parquet(rejected_path)
    return rejected.unionByName(clean.select(*rejected.columns))


def stream_trip_dedup(spark: SparkSession, data_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Clean trip stream with repeated trips dropped, de-duplication state bounded by the watermark."""
    work = _workdir(spark, "stream-dedup")
    out = os.path.join(work, "out")
    deduped = st.stream_dedup(st.clean_stream(trip_stream(spark, data_dir, TRIP_FILES, files_per_trigger)))
    st.run_available(deduped.writeStream.format("parquet").outputMode("append"), os.path.join(work, "cp"), out)
    return spark.read.parquet(out)


def stream_hourly_windows(spark: SparkSession, data_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Trips and exact mean fare per one-hour pickup window, each window emitted once final."""
    work = _workdir(spark, "stream-hourly")
    out = os.path.join(work, "out")
    windows = st.hourly_windows(st.clean_stream(trip_stream(spark, data_dir, TRIP_FILES, files_per_trigger)))
    st.run_available(windows.writeStream.format("parquet").outputMode("append"), os.path.join(work, "cp"), out)
    return spark.read.parquet(out)


def stream_zone_windows(spark: SparkSession, data_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Finalised (window, zone) counts from the stream, named from the lookup.

    The windowed counts are a stream sink; the lookup join runs on the
    finalised rows, a few per zone and window.
    """
    work = _workdir(spark, "stream-zones")
    out = os.path.join(work, "out")
    windows = st.zone_windows(st.clean_stream(trip_stream(spark, data_dir, TRIP_FILES, files_per_trigger)))
    st.run_available(windows.writeStream.format("parquet").outputMode("append"), os.path.join(work, "cp"), out)
    return st.name_zone_windows(spark.read.parquet(out), read_table(spark, data_dir, "zone_lookup"))


def streaming_medallion_run(spark: SparkSession, data_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Carry the trip stream through all layers; rows per table once all input is consumed."""
    work = _workdir(spark, "stream-medallion")
    layers = Layers(prefix=os.path.basename(work).replace("-", "_"), root=os.path.join(work, "tables"))
    stream = trip_stream(spark, data_dir, TRIP_FILES, files_per_trigger)
    medallion.run_trips(stream, read_table(spark, data_dir, "zone_lookup"), layers, os.path.join(work, "cp"))
    return medallion.table_counts(spark, layers, medallion.TRIP_TABLES)


def transit_medallion_run(spark: SparkSession, data_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Carry vehicle reports and arrival updates through all layers; rows per table once all input is consumed."""
    work = _workdir(spark, "transit-medallion")
    layers = Layers(prefix=os.path.basename(work).replace("-", "_"), root=os.path.join(work, "tables"))
    reports = vehicle_stream(spark, data_dir, VEHICLE_FILES, files_per_trigger)
    updates = update_stream(spark, data_dir, max_files_per_trigger=files_per_trigger)
    transit.run_transit(reports, updates, read_table(spark, data_dir, "stop_schedule"), layers, os.path.join(work, "cp"))
    return medallion.table_counts(spark, layers, transit.TRANSIT_TABLES)


def window_amendment_run(spark: SparkSession, data_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Hourly trips and mean fare per zone, published while the stream runs and amended by late trips."""
    work = _workdir(spark, "window-amendments")
    layers = Layers(prefix=os.path.basename(work).replace("-", "_"), root=os.path.join(work, "tables"))
    amendments.run_windows(trip_stream(spark, data_dir, TRIP_FILES, files_per_trigger), layers, os.path.join(work, "cp"))
    return amendments.zone_hours(spark, layers).select("window_start", "window_end", "PULocationID", "total_trips", "avg_fare")


def correction_stream_run(spark: SparkSession, data_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Merge the stream of corrections into the tables of a full run; clean and rejected trips per date."""
    work = _workdir(spark, "correction-stream")
    layers = Layers(prefix=os.path.basename(work).replace("-", "_"), root=os.path.join(work, "tables"))
    run = pipeline.PipelineConfig(
        landing=os.path.join(data_dir, TRIP_FILES), zones=os.path.join(data_dir, "zone_lookup*.parquet"), zones_format="parquet",
        layers=layers, rejected_by="pickup_date",
    )
    pipeline.run_pipeline(spark, run)
    changes = file_stream(spark, data_dir, CORRECTION_SCHEMA, "trip_corrections*.parquet", files_per_trigger)
    corrections.run_corrections(changes, pipeline.load_zones(spark, run), layers, os.path.join(work, "cp"))
    return corrections.daily_trips(spark, layers)


def stream_late_trips(spark: SparkSession, data_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Clean trips that arrived after their hourly window had closed, with the watermark that closed it.

    The watermark moves between micro-batches, so nothing is late within one.
    The number of trips set aside is the result's row count.
    """
    work = _workdir(spark, "stream-late")
    late = os.path.join(work, "late")
    clean = st.clean_stream(trip_stream(spark, data_dir, TRIP_FILES, files_per_trigger))
    st.split_late(spark, clean, os.path.join(work, "on_time"), late, os.path.join(work, "cp"))
    return spark.read.parquet(late).drop("batch_id")


def vehicle_report_ingest(spark: SparkSession, data_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Vehicle reports appended to a reports table, each report kept once."""
    work = _workdir(spark, "vehicle-ingest")
    out = os.path.join(work, "reports")
    reports = sv.unique_reports(vehicle_stream(spark, data_dir, VEHICLE_FILES, files_per_trigger)).drop("event_ts")
    st.run_available(reports.writeStream.format("parquet").outputMode("append"), os.path.join(work, "cp"), out)
    return spark.read.parquet(out)


def route_activity_windows(spark: SparkSession, data_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Distinct vehicles and reports per route per ten-minute window of reading time."""
    work = _workdir(spark, "route-windows")
    out = os.path.join(work, "out")
    windows = sv.route_windows(vehicle_stream(spark, data_dir, VEHICLE_FILES, files_per_trigger))
    st.run_available(windows.writeStream.format("parquet").outputMode("append"), os.path.join(work, "cp"), out)
    return spark.read.parquet(out)


def vehicle_latest_position(spark: SparkSession, data_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Latest usable position per vehicle, kept up to date from the report stream.

    The per-vehicle maximum is a streaming aggregate whose state (one row per
    vehicle) is checkpointed; every micro-batch upserts its reports into that
    state and rewrites the table from it.
    """
    work = _workdir(spark, "latest-position")
    table = os.path.join(work, "latest")
    latest = latest_positions(vehicle_stream(spark, data_dir, VEHICLE_FILES, files_per_trigger))
    writer = latest.writeStream.outputMode("complete").foreachBatch(lambda df, _: sv.write_latest(df, table))
    st.run_available(writer, os.path.join(work, "cp"))
    return spark.read.parquet(table)


__all__ = [
    "correction_stream_run",
    "route_activity_windows",
    "stream_hourly_windows",
    "stream_late_trips",
    "stream_trip_dedup",
    "stream_zone_windows",
    "streaming_medallion_run",
    "streaming_trip_cleanse",
    "transit_medallion_run",
    "vehicle_latest_position",
    "vehicle_report_ingest",
    "window_amendment_run",
]
