-- Rejected raw rows per UTC pickup month and first broken rule.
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
)
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, rejection_reason, count(*)::BIGINT AS rejected_rows
FROM labelled WHERE rejection_reason IS NOT NULL GROUP BY 1, 2
