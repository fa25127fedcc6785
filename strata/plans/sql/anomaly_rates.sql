-- Seven overlapping checks: rows meeting each and their share of all rows (half up, 2 dp).
WITH c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE fare_amount <= 0) AS k1,
    count(*) FILTER (WHERE trip_distance <= 0) AS k2,
    count(*) FILTER (WHERE (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) <= 0) AS k3,
    count(*) FILTER (WHERE (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) > 10800) AS k4,
    count(*) FILTER (WHERE passenger_count = 0) AS k5,
    count(*) FILTER (WHERE passenger_count IS NULL) AS k6,
    count(*) FILTER (WHERE RatecodeID = 99) AS k7
  FROM trip_records
), u AS (
  SELECT 'fare_zero_or_negative' AS "check", k1 AS n, total FROM c
  UNION ALL SELECT 'distance_zero_or_negative', k2, total FROM c
  UNION ALL SELECT 'duration_zero_or_negative', k3, total FROM c
  UNION ALL SELECT 'duration_over_3h', k4, total FROM c
  UNION ALL SELECT 'passenger_count_zero', k5, total FROM c
  UNION ALL SELECT 'passenger_count_null', k6, total FROM c
  UNION ALL SELECT 'ratecode_unknown', k7, total FROM c
)
SELECT "check", n::BIGINT AS rows,
       CASE WHEN total > 0 THEN ((2 * n * 10000 + total) // (2 * total))::DOUBLE / 100 END AS pct
FROM u
