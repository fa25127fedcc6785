"""The demand forecast against its yardstick: each zone's past mean at the hour of day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.forecast import zone_forecast
from strata.plans import batch

from tablecompare import duck_for

MEANS = """
SELECT PULocationID, hour(tpep_pickup_datetime) AS h, count(*) / 84.0 FROM (SELECT DISTINCT * FROM trip_records)
WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
  AND epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime)) BETWEEN 1 AND 10799
  AND tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-03-25'
GROUP BY 1, 2"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_forecast_is_as_good_as_the_hourly_mean(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    means = {(z, h): m for z, h, m in duck_for(path).sql(MEANS).fetchall()}
    rows = batch.zone_demand_forecast(spark, path).withColumn("h", F.hour("hour_start")).collect()
    zones = {z for z, _ in means}
    assert len(rows) == 168 * len(zones) and {r["PULocationID"] for r in rows} == zones
    plain = [means.get((r["PULocationID"], r["h"]), 0.0) for r in rows]
    error = sum((r["actual_trips"] - r["predicted_trips"]) ** 2 for r in rows)
    assert error <= 1.05 * sum((r["actual_trips"] - m) ** 2 for r, m in zip(rows, plain))
    assert sum(r["predicted_trips"] for r in rows) == pytest.approx(sum(plain), rel=0.01)


def test_later_trips_change_no_prediction(spark):
    start = dt.datetime(2024, 1, 8)
    schema = "PULocationID int, hour_start timestamp, trips bigint"
    past = spark.sql("SELECT 1 AS PULocationID, TIMESTAMP '2024-01-03 05:00:00' AS hour_start, 7L AS trips")
    later = spark.sql("SELECT 1 AS PULocationID, TIMESTAMP '2024-01-10 05:00:00' AS hour_start, 900L AS trips")
    alone = {r["hour_start"]: r for r in zone_forecast(past, start, 1).collect()}
    both = {r["hour_start"]: r for r in zone_forecast(past.union(later), start, 1).collect()}
    assert {h: r["predicted_trips"] for h, r in alone.items()} == {h: r["predicted_trips"] for h, r in both.items()}
    assert sum(r["actual_trips"] for r in alone.values()) == 0 and sum(r["actual_trips"] for r in both.values()) == 900
    assert sum(r["predicted_trips"] for r in alone.values()) == pytest.approx(7)
    assert zone_forecast(spark.createDataFrame([], schema), start, 1).isEmpty()
