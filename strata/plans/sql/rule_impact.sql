-- Distinct raw rows kept by each successive rule set, rows lost, distance buckets and max fare.
WITH d AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS dur FROM (SELECT DISTINCT * FROM trip_records)
), f AS (
  SELECT *,
    coalesce(NOT isnan(fare_amount) AND NOT isnan(trip_distance) AND fare_amount > 0 AND trip_distance > 0 AND dur > 0 AND dur < 180, false) AS v1,
    coalesce(NOT isnan(fare_amount) AND NOT isnan(trip_distance) AND fare_amount > 0 AND trip_distance > 0 AND trip_distance < 100 AND dur > 0 AND dur < 180, false) AS v2,
    coalesce(NOT isnan(fare_amount) AND NOT isnan(trip_distance) AND fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100 AND dur > 0 AND dur < 180, false) AS v3,
    coalesce(NOT isnan(fare_amount) AND NOT isnan(trip_distance) AND fare_amount > 1 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100 AND dur > 0 AND dur < 180, false) AS v4
  FROM d
), v AS (
  SELECT 'v1' AS version, 1 AS i, count(*) FILTER (WHERE v1) AS kept, count(DISTINCT floor(trip_distance)) FILTER (WHERE v1) AS b, max(fare_amount) FILTER (WHERE v1) AS mf FROM f
  UNION ALL SELECT 'v2', 2, count(*) FILTER (WHERE v2), count(DISTINCT floor(trip_distance)) FILTER (WHERE v2), max(fare_amount) FILTER (WHERE v2) FROM f
  UNION ALL SELECT 'v3', 3, count(*) FILTER (WHERE v3), count(DISTINCT floor(trip_distance)) FILTER (WHERE v3), max(fare_amount) FILTER (WHERE v3) FROM f
  UNION ALL SELECT 'v4', 4, count(*) FILTER (WHERE v4), count(DISTINCT floor(trip_distance)) FILTER (WHERE v4), max(fare_amount) FILTER (WHERE v4) FROM f
)
SELECT version, kept::BIGINT AS rows_kept, (lag(kept) OVER (ORDER BY i) - kept)::BIGINT AS rows_lost,
       b::BIGINT AS distance_buckets, mf AS max_fare
FROM v ORDER BY i
