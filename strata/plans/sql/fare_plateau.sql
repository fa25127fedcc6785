-- Change in exact mean fare from the next lower distance bucket; flat within one dollar.
WITH typed AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_min
  FROM trip_records
), clean AS (
  SELECT DISTINCT * FROM typed
  WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
    AND trip_duration_min > 0 AND trip_duration_min < 180
), b AS (
  SELECT floor(trip_distance)::BIGINT AS distance_bucket,
         (2 * sum(round(fare_amount * 100)::BIGINT) + count(*)) // (2 * count(*)) AS cents
  FROM clean GROUP BY 1
), d AS (
  SELECT distance_bucket, cents, cents - lag(cents) OVER (ORDER BY distance_bucket) AS diff FROM b
)
SELECT distance_bucket, cents::DOUBLE / 100 AS avg_fare, diff::DOUBLE / 100 AS fare_change,
       coalesce(abs(diff) <= 100, false) AS flat
FROM d ORDER BY 1
