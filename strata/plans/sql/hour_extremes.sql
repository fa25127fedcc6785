-- Busiest, quietest and highest-mean-fare pickup hour; ties to the smallest hour.
WITH typed AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_min
  FROM trip_records
), clean AS (
  SELECT DISTINCT * FROM typed
  WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
    AND trip_duration_min > 0 AND trip_duration_min < 180
), h AS (
  SELECT hour(tpep_pickup_datetime)::INTEGER AS pickup_hour, count(*)::BIGINT AS total_trips, ((2 * sum(round(fare_amount * 100)::BIGINT) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS avg_fare
  FROM clean GROUP BY 1
)
SELECT (SELECT pickup_hour FROM h ORDER BY total_trips DESC, pickup_hour LIMIT 1) AS busiest_hour,
       (SELECT total_trips FROM h ORDER BY total_trips DESC, pickup_hour LIMIT 1) AS busiest_trips,
       (SELECT pickup_hour FROM h ORDER BY total_trips, pickup_hour LIMIT 1) AS quietest_hour,
       (SELECT total_trips FROM h ORDER BY total_trips, pickup_hour LIMIT 1) AS quietest_trips,
       (SELECT pickup_hour FROM h ORDER BY avg_fare DESC, pickup_hour LIMIT 1) AS top_fare_hour,
       (SELECT avg_fare FROM h ORDER BY avg_fare DESC, pickup_hour LIMIT 1) AS top_fare
