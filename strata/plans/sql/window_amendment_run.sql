-- Clean trips and exact mean fare per hour and pickup zone, late trips included.
WITH typed AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_min
  FROM trip_records
), clean AS (
  SELECT DISTINCT * FROM typed
  WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
    AND trip_duration_min > 0 AND trip_duration_min < 180
), w AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, PULocationID, count(*)::BIGINT AS total_trips,
         sum(round(fare_amount * 100)::BIGINT) AS fare_cents
  FROM clean GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, PULocationID, total_trips,
       ((2 * fare_cents + total_trips) // (2 * total_trips))::DOUBLE / 100 AS avg_fare
FROM w
