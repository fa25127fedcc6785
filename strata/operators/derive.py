"""Typed time columns derived from the landed wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.time import duration_minutes, instant

TYPED_COLUMNS = ("pickup_ts", "dropoff_ts", "pickup_date", "trip_duration_min")


def normalize_times(
    df: DataFrame, start: str = "tpep_pickup_datetime", end: str = "tpep_dropoff_datetime"
) -> DataFrame:
    """Add ``pickup_ts``, ``dropoff_ts`` (instants) and ``pickup_date``; keep the originals."""
    return df.withColumns(
        {
            "pickup_ts": instant(start),
            "dropoff_ts": instant(end),
            "pickup_date": F.to_date(instant(start)),
        }
    )


def add_duration(df: DataFrame, start: str = "pickup_ts", end: str = "dropoff_ts") -> DataFrame:
    """Add ``trip_duration_min``; it may be zero, negative or fractional."""
    return df.withColumn("trip_duration_min", duration_minutes(start, end))


def typed_trips(df: DataFrame) -> DataFrame:
    """Every raw trip row plus the four typed columns; no row is dropped.

    All four columns are one projection, so they stay inside the scan's
    whole-stage code generation.
    """
    pickup = instant("tpep_pickup_datetime")
    dropoff = instant("tpep_dropoff_datetime")
    return df.withColumns(
        {
            "pickup_ts": pickup,
            "dropoff_ts": dropoff,
            "pickup_date": F.to_date(pickup),
            "trip_duration_min": duration_minutes(pickup, dropoff),
        }
    )
