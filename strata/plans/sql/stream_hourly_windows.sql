-- Finalised one-hour pickup windows over the clean in-period trip stream (repeats kept), read as one batch.
WITH typed AS (
  SELECT *, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
         CAST(tpep_pickup_datetime AS DATE) AS pickup_date, (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_min
  FROM trip_records
), c AS (
  SELECT * FROM typed WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100 AND trip_duration_min > 0 AND trip_duration_min < 180 AND pickup_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
), w AS (
  SELECT time_bucket(INTERVAL 1 HOUR, pickup_ts) AS window_start, count(*) AS total_trips, ((2 * sum(round(fare_amount * 100)::BIGINT) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS avg_fare
  FROM c GROUP BY 1
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, total_trips::BIGINT AS total_trips, avg_fare
FROM w WHERE window_start + INTERVAL 1 HOUR <= (SELECT max(pickup_ts) FROM c) - INTERVAL 2 HOUR
