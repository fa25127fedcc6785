-- Clean trips, their fares and rejected rows per pickup date after each trip's latest correction.
WITH latest AS (
  SELECT * EXCLUDE (rn, correction_id, corrected_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY corrected_at DESC, correction_id DESC) AS rn
    FROM trip_corrections) WHERE rn = 1
), trips AS (
  SELECT * FROM trip_records WHERE trip_id NOT IN (SELECT trip_id FROM latest)
  UNION ALL BY NAME SELECT * FROM latest
), typed AS (
  SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS minutes
  FROM trips
), clean AS (
  SELECT DISTINCT * FROM typed
  WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100 AND minutes > 0 AND minutes < 180
), rejected AS (
  SELECT * FROM typed
  WHERE fare_amount <= 0 OR fare_amount >= 500 OR trip_distance <= 0 OR trip_distance >= 100 OR minutes <= 0 OR minutes >= 180
), counted AS (
  SELECT pickup_date, 1 AS clean, round(fare_amount * 100)::BIGINT AS fare, 0 AS rejected FROM clean
  UNION ALL SELECT pickup_date, 0, 0, 1 FROM rejected
)
SELECT pickup_date, sum(clean)::BIGINT AS clean_trips, sum(fare)::DOUBLE / 100 AS fare_total, sum(rejected)::BIGINT AS rejected_rows
FROM counted GROUP BY 1
