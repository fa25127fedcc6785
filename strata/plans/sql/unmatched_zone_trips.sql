-- Clean trips per pickup zone id that has no lookup row (null id included).
WITH typed AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_min
  FROM trip_records
), clean AS (
  SELECT DISTINCT * FROM typed
  WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
    AND trip_duration_min > 0 AND trip_duration_min < 180
)
SELECT PULocationID, count(*)::BIGINT AS total_trips FROM clean
WHERE PULocationID IS NULL OR PULocationID NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL)
GROUP BY 1
