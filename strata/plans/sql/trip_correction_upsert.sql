-- Clean trips after merging each trip's latest correction (dropped when it fails the rules).
WITH typed AS (
  SELECT *, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
         CAST(tpep_pickup_datetime AS DATE) AS pickup_date, (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_min
  FROM trip_records
), clean AS (SELECT DISTINCT * FROM typed WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100 AND trip_duration_min > 0 AND trip_duration_min < 180),
latest AS (
  SELECT * EXCLUDE (rn, correction_id, corrected_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY corrected_at DESC, correction_id DESC) AS rn
    FROM trip_corrections) WHERE rn = 1
), revised AS (
  SELECT *, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
         CAST(tpep_pickup_datetime AS DATE) AS pickup_date, (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_min
  FROM latest
)
SELECT * FROM clean WHERE trip_id NOT IN (SELECT trip_id FROM latest)
UNION ALL
SELECT * FROM revised WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100 AND trip_duration_min > 0 AND trip_duration_min < 180
