-- Clean trips per pickup zone and the share of them billed at rate code 2.
WITH typed AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_min
  FROM trip_records
), clean AS (
  SELECT DISTINCT * FROM typed
  WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
    AND trip_duration_min > 0 AND trip_duration_min < 180
), counts AS (
  SELECT PULocationID, count(*) AS total_trips, count(*) FILTER (RatecodeID = 2) AS flat_rate_trips FROM clean GROUP BY 1
)
SELECT *, ((20000 * flat_rate_trips + total_trips) // (2 * total_trips))::DOUBLE / 100 AS flat_rate_pct FROM counts
