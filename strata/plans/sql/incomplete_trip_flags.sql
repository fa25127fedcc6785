-- Clean trips with never-null flags for missing or zero passengers and unknown rate code.
WITH typed AS (
  SELECT *, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
         CAST(tpep_pickup_datetime AS DATE) AS pickup_date, (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_min
  FROM trip_records
), clean AS (SELECT DISTINCT * FROM typed WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100 AND trip_duration_min > 0 AND trip_duration_min < 180)
SELECT *, passenger_count IS NULL AS passenger_count_missing,
       coalesce(passenger_count = 0, false) AS passenger_count_zero,
       coalesce(RatecodeID = 99, false) AS ratecode_unknown,
       passenger_count IS NULL OR coalesce(passenger_count = 0, false) OR coalesce(RatecodeID = 99, false) AS is_incomplete
FROM clean
