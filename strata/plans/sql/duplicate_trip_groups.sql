-- Groups of two or more fully equal raw rows, with their copy count.
SELECT trip_id, count(*)::BIGINT AS copies
FROM (SELECT *, 1 AS one FROM trip_records) t
GROUP BY trip_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
         RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
         tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee
HAVING count(*) > 1
