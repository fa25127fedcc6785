-- Clean trips and exact mean fare (half up, 2 dp) per UTC pickup hour.
WITH typed AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_min
  FROM trip_records
), clean AS (
  SELECT DISTINCT * FROM typed
  WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
    AND trip_duration_min > 0 AND trip_duration_min < 180
)
SELECT hour(tpep_pickup_datetime)::INTEGER AS pickup_hour, count(*)::BIGINT AS total_trips,
       ((2 * sum(round(fare_amount * 100)::BIGINT) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS avg_fare
FROM clean GROUP BY 1 ORDER BY 1
