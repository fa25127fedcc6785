-- Raw, clean (distinct) and rejected row counts and the retained percentage (half up).
WITH typed AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_min
  FROM trip_records
), labelled AS (
  SELECT *, CASE
    WHEN fare_amount <= 0 THEN 'fare_amount <= 0'
    WHEN fare_amount >= 500 THEN 'fare_amount >= 500'
    WHEN trip_distance <= 0 THEN 'trip_distance <= 0'
    WHEN trip_distance >= 100 THEN 'trip_distance >= 100'
    WHEN trip_duration_min <= 0 THEN 'trip_duration_min <= 0'
    WHEN trip_duration_min >= 180 THEN 'trip_duration_min >= 180'
  END AS rejection_reason
  FROM typed
), clean AS (
  SELECT DISTINCT * EXCLUDE (rejection_reason) FROM labelled
  WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
    AND trip_duration_min > 0 AND trip_duration_min < 180
), n AS (
  SELECT (SELECT count(*) FROM trip_records)::BIGINT AS raw_rows,
         (SELECT count(*) FROM clean)::BIGINT AS clean_rows,
         (SELECT count(*) FROM labelled WHERE rejection_reason IS NOT NULL)::BIGINT AS rejected_rows
)
SELECT raw_rows, clean_rows, rejected_rows,
       CASE WHEN raw_rows > 0 THEN ((2 * clean_rows * 10000 + raw_rows) // (2 * raw_rows))::DOUBLE / 100 END AS retained_pct
FROM n
