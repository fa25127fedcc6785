-- Raw trips breaking a rule (repeats kept), labelled with the first rule broken.
WITH typed AS (
  SELECT *, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
         CAST(tpep_pickup_datetime AS DATE) AS pickup_date, (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_min
  FROM trip_records
)
SELECT *, CASE WHEN fare_amount <= 0 THEN 'fare_amount <= 0' WHEN fare_amount >= 500 THEN 'fare_amount >= 500'
    WHEN trip_distance <= 0 THEN 'trip_distance <= 0' WHEN trip_distance >= 100 THEN 'trip_distance >= 100'
    WHEN trip_duration_min <= 0 THEN 'trip_duration_min <= 0' WHEN trip_duration_min >= 180 THEN 'trip_duration_min >= 180' END AS rejection_reason FROM typed WHERE CASE WHEN fare_amount <= 0 THEN 'fare_amount <= 0' WHEN fare_amount >= 500 THEN 'fare_amount >= 500'
    WHEN trip_distance <= 0 THEN 'trip_distance <= 0' WHEN trip_distance >= 100 THEN 'trip_distance >= 100'
    WHEN trip_duration_min <= 0 THEN 'trip_duration_min <= 0' WHEN trip_duration_min >= 180 THEN 'trip_duration_min >= 180' END IS NOT NULL
