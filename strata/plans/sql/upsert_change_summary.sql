-- What merging each trip's latest correction into the clean trips would do, per action.
WITH clean AS (
  SELECT DISTINCT * FROM trip_records WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100 AND (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 > 0 AND (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 < 180
), latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY corrected_at DESC, correction_id DESC) AS rn
    FROM trip_corrections) WHERE rn = 1
), j AS (
  SELECT l.trip_id, coalesce(l.fare_amount > 0 AND l.fare_amount < 500 AND l.trip_distance > 0 AND l.trip_distance < 100 AND (epoch(date_trunc('second', l.tpep_dropoff_datetime)) - epoch(date_trunc('second', l.tpep_pickup_datetime))) / 60.0 > 0 AND (epoch(date_trunc('second', l.tpep_dropoff_datetime)) - epoch(date_trunc('second', l.tpep_pickup_datetime))) / 60.0 < 180, false) AS passes,
         c.trip_id IS NOT NULL AS in_target,
         c.trip_id IS NOT NULL AND (l.VendorID IS NOT DISTINCT FROM c.VendorID AND l.tpep_pickup_datetime IS NOT DISTINCT FROM c.tpep_pickup_datetime AND l.tpep_dropoff_datetime IS NOT DISTINCT FROM c.tpep_dropoff_datetime AND l.passenger_count IS NOT DISTINCT FROM c.passenger_count AND l.trip_distance IS NOT DISTINCT FROM c.trip_distance AND l.RatecodeID IS NOT DISTINCT FROM c.RatecodeID AND l.store_and_fwd_flag IS NOT DISTINCT FROM c.store_and_fwd_flag AND l.PULocationID IS NOT DISTINCT FROM c.PULocationID AND l.DOLocationID IS NOT DISTINCT FROM c.DOLocationID AND l.payment_type IS NOT DISTINCT FROM c.payment_type AND l.fare_amount IS NOT DISTINCT FROM c.fare_amount AND l.extra IS NOT DISTINCT FROM c.extra AND l.mta_tax IS NOT DISTINCT FROM c.mta_tax AND l.tip_amount IS NOT DISTINCT FROM c.tip_amount AND l.tolls_amount IS NOT DISTINCT FROM c.tolls_amount AND l.improvement_surcharge IS NOT DISTINCT FROM c.improvement_surcharge AND l.total_amount IS NOT DISTINCT FROM c.total_amount AND l.congestion_surcharge IS NOT DISTINCT FROM c.congestion_surcharge AND l.Airport_fee IS NOT DISTINCT FROM c.Airport_fee AND  true) AS same
  FROM latest l LEFT JOIN clean c ON l.trip_id = c.trip_id
), a AS (
  SELECT CASE WHEN in_target AND passes AND same THEN 'unchanged' WHEN in_target AND passes THEN 'updated'
              WHEN in_target THEN 'removed' WHEN passes THEN 'inserted' ELSE 'ignored' END AS action, trip_id FROM j
), names(action) AS (VALUES ('updated'), ('unchanged'), ('removed'), ('inserted'), ('ignored'))
SELECT n.action, count(DISTINCT a.trip_id)::BIGINT AS trips FROM names n LEFT JOIN a ON a.action = n.action GROUP BY 1
