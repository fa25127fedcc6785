-- Row counts of the seven layer tables a full run writes (exact-quartile fences).
WITH clean AS (
  SELECT DISTINCT * FROM trip_records
  WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
    AND (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 > 0 AND (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 < 180
), q AS (
  SELECT quantile_disc(fare_amount, 0.25) AS q1, quantile_disc(fare_amount, 0.75) AS q3 FROM clean
), zone_counts AS (SELECT PULocationID, count(*) AS n FROM clean GROUP BY 1
), n AS (
  SELECT
    (SELECT count(*) FROM trip_records) AS trips_raw,
    (SELECT count(*) FROM clean) AS trips_clean,
    (SELECT count(*) FROM trip_records WHERE fare_amount <= 0 OR fare_amount >= 500 OR trip_distance <= 0
       OR trip_distance >= 100 OR (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 <= 0 OR (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 >= 180) AS trips_rejected,
    (SELECT count(DISTINCT hour(tpep_pickup_datetime)) FROM clean) AS trips_by_hour,
    (SELECT count(*) FROM zone_counts c LEFT JOIN zone_lookup z ON c.PULocationID = z.LocationID) AS demand_by_zone,
    (SELECT count(DISTINCT floor(trip_distance)) FROM clean) AS fare_by_distance,
    (SELECT count(*) FROM clean, q WHERE fare_amount < q1 - 1.5 * (q3 - q1) OR fare_amount > q3 + 1.5 * (q3 - q1)) AS outliers
  FROM (SELECT 1)
), t AS (
  SELECT 'bronze' AS layer, 'trips_raw' AS table_name, trips_raw AS row_count FROM n
  UNION ALL SELECT 'silver', 'trips_clean', trips_clean FROM n
  UNION ALL SELECT 'silver', 'trips_rejected', trips_rejected FROM n
  UNION ALL SELECT 'gold', 'trips_by_hour', trips_by_hour FROM n
  UNION ALL SELECT 'gold', 'demand_by_zone', demand_by_zone FROM n
  UNION ALL SELECT 'gold', 'fare_by_distance', fare_by_distance FROM n
  UNION ALL SELECT 'gold', 'outliers', outliers FROM n
)
SELECT layer, table_name, row_count::BIGINT AS row_count FROM t
