-- Largest and smallest clean fare.
WITH typed AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_min
  FROM trip_records
), clean AS (
  SELECT DISTINCT * FROM typed
  WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
    AND trip_duration_min > 0 AND trip_duration_min < 180
)
SELECT max(fare_amount) AS max_fare, min(fare_amount) AS min_fare FROM clean
