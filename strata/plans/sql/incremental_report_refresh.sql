-- trips_by_hour over the clean trips after merging each trip's latest passing correction.
WITH clean AS (
  SELECT DISTINCT * FROM trip_records WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100 AND (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 > 0 AND (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 < 180
), latest AS (
  SELECT * EXCLUDE (rn, correction_id, corrected_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY corrected_at DESC, correction_id DESC) AS rn
    FROM trip_corrections) WHERE rn = 1
), merged AS (
  SELECT * FROM clean WHERE trip_id NOT IN (SELECT trip_id FROM latest)
  UNION ALL
  SELECT trip_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee FROM latest WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100 AND (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 > 0 AND (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 < 180
)
SELECT hour(tpep_pickup_datetime)::INTEGER AS pickup_hour, count(*)::BIGINT AS total_trips,
       ((2 * sum(round(fare_amount * 100)::BIGINT) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS avg_fare
FROM merged GROUP BY 1 ORDER BY 1
