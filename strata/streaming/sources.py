"""Streaming file sources with explicit schemas.

A file stream must declare its schema up front (no inference per file), and
picks up only files it has not recorded in its checkpoint, so a restarted
query neither rereads nor skips a landed file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Column layout of the landed trip feed.
TRIP_SCHEMA = (
    "trip_id bigint, VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, Airport_fee double"
)

# Column layout of later revisions of trips: the whole trip, after what identifies the revision.
CORRECTION_SCHEMA = TRIP_SCHEMA.replace("trip_id bigint", "correction_id bigint, trip_id bigint, corrected_at timestamp_ntz")

# Column layout of the landed transit vehicle reports.
VEHICLE_SCHEMA = (
    "report_id bigint, vehicle_id string, route_id string, trip_ref string, latitude double, "
    "longitude double, bearing double, speed_mps double, occupancy_status string, "
    "vehicle_ts timestamp_ntz, feed_ts timestamp_ntz"
)

# Column layout of the landed arrival updates.
UPDATE_SCHEMA = (
    "update_id bigint, call_id bigint, vehicle_id string, status string, arrival_ts timestamp_ntz, feed_ts timestamp_ntz"
)


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    pattern: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``pattern``.

    A folder that matches counts with the part files inside it.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(os.path.join(folder, pattern))


def trip_stream(
    spark: SparkSession, folder: str, pattern: str = "trip_records*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    return file_stream(spark, folder, TRIP_SCHEMA, pattern, max_files_per_trigger)


def vehicle_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "vehicle_positions*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    return file_stream(spark, folder, VEHICLE_SCHEMA, pattern, max_files_per_trigger)


def update_stream(
    spark: SparkSession, folder: str, pattern: str = "arrival_updates*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    return file_stream(spark, folder, UPDATE_SCHEMA, pattern, max_files_per_trigger)
