-- Profile figures of the raw trips as (section, name, text value).
WITH nulls AS (
  SELECT column_name, null_count FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM trip_records)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count)
), a AS (
  SELECT count(*) AS n, min(tpep_pickup_datetime) AS lo, max(tpep_pickup_datetime) AS hi,
         count(*) FILTER (WHERE fare_amount <= 0) AS a1,
         count(*) FILTER (WHERE trip_distance <= 0) AS a2,
         count(*) FILTER (WHERE (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) <= 0) AS a3,
         count(*) FILTER (WHERE (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) > 10800) AS a4
  FROM trip_records
)
SELECT 'shape' AS section, 'rows' AS name, CAST(n AS VARCHAR) AS value FROM a
UNION ALL SELECT 'shape', 'columns', CAST((SELECT count(*) FROM nulls) AS VARCHAR)
UNION ALL SELECT 'nulls', column_name, CAST(null_count AS VARCHAR) FROM nulls
UNION ALL SELECT 'range', 'min_pickup', CAST(lo AS VARCHAR) FROM a
UNION ALL SELECT 'range', 'max_pickup', CAST(hi AS VARCHAR) FROM a
UNION ALL SELECT 'anomaly', 'fare_zero_or_negative', CAST(a1 AS VARCHAR) FROM a
UNION ALL SELECT 'anomaly', 'distance_zero_or_negative', CAST(a2 AS VARCHAR) FROM a
UNION ALL SELECT 'anomaly', 'duration_zero_or_negative', CAST(a3 AS VARCHAR) FROM a
UNION ALL SELECT 'anomaly', 'duration_over_3h', CAST(a4 AS VARCHAR) FROM a
