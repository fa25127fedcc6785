"""Hourly demand forecasts from whole weeks of history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hourly_pickups(clean: DataFrame, start: dt.datetime, end: dt.datetime, key: str = "PULocationID") -> DataFrame:
    """Trips per zone and hour picked up from ``start`` up to but excluding ``end`` (UTC)."""
    pickup, first, last = F.col("tpep_pickup_datetime"), *[F.lit(str(t)).cast("timestamp_ntz") for t in (start, end)]
    inside = clean.filter((pickup >= first) & (pickup < last))
    return inside.groupBy(key, F.date_trunc("hour", "pickup_ts").alias("hour_start")).agg(F.count(F.lit(1)).alias("trips"))


def zone_forecast(hourly: DataFrame, start: dt.datetime, weeks: int, days: int = 7, key: str = "PULocationID") -> DataFrame:
    """Predicted and actual trips per zone and hour for ``days`` days from ``start``.

    A zone's mean at an hour of day, over the ``weeks`` weeks before ``start``,
    is scaled by how the whole city's demand at that hour differs between
    weekdays. A single zone has too few trips to learn its own week from.
    Trips from ``start`` on only fill ``actual_trips``. Zones without past
    trips have no rows.
    """
    first = F.lit(str(start)).cast("timestamp")
    last = F.lit(str(start + dt.timedelta(days=days, hours=-1))).cast("timestamp")
    weekday, hour = F.dayofweek("hour_start").alias("weekday"), F.hour("hour_start").alias("hour")
    past = hourly.filter(F.col("hour_start") < first).select(key, weekday, hour, "trips")

    means = past.groupBy(key, "hour").agg((F.sum("trips") / (7 * weeks)).alias("mean"))
    city = past.groupBy("weekday", "hour").agg(F.sum("trips").alias("trips"))
    scale = 7 * F.col("trips") / F.sum("trips").over(Window.partitionBy("hour"))
    city = city.select("weekday", "hour", scale.alias("scale"))

    hours = F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    grid = past.select(key).distinct().select(key, hours).select("*", weekday, hour)
    predicted = F.coalesce(F.col("mean") * F.col("scale"), F.lit(0.0))
    return (
        grid.join(means, [key, "hour"], "left")
        .join(city, ["weekday", "hour"], "left")
        .join(hourly.filter(F.col("hour_start") >= first), [key, "hour_start"], "left")
        .select(key, "hour_start", F.coalesce("trips", F.lit(0)).alias("actual_trips"), predicted.alias("predicted_trips"))
    )
