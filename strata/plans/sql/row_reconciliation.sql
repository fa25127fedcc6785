-- Every raw row as clean, rejected, duplicate or unevaluable.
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
), flags AS (
  SELECT *, coalesce(fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
    AND trip_duration_min > 0 AND trip_duration_min < 180, false) AS keep FROM labelled
), clean AS (SELECT DISTINCT * EXCLUDE (rejection_reason, keep) FROM flags WHERE keep)
SELECT count(*)::BIGINT AS raw_rows,
       (SELECT count(*) FROM clean)::BIGINT AS clean_rows,
       count(*) FILTER (WHERE rejection_reason IS NOT NULL)::BIGINT AS rejected_rows,
       (count(*) FILTER (WHERE keep) - (SELECT count(*) FROM clean))::BIGINT AS duplicate_rows,
       count(*) FILTER (WHERE rejection_reason IS NULL AND NOT keep)::BIGINT AS unevaluable_rows
FROM flags
