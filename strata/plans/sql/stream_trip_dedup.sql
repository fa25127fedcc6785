-- One row per trip of the clean in-period trip stream (copies of a trip are identical), read as one batch.
WITH typed AS (
  SELECT *, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
         CAST(tpep_pickup_datetime AS DATE) AS pickup_date, (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_min
  FROM trip_records
)
SELECT DISTINCT * FROM typed
WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100 AND trip_duration_min > 0 AND trip_duration_min < 180 AND pickup_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
