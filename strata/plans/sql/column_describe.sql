-- Count, mean, sample stddev, min and max of each numeric and string column of trip_records.
SELECT 'trip_id' AS column_name, count(trip_id)::BIGINT AS count, avg(CAST(trip_id AS DOUBLE)) AS mean, stddev_samp(CAST(trip_id AS DOUBLE)) AS stddev, min(CAST(trip_id AS DOUBLE)) AS min_num, max(CAST(trip_id AS DOUBLE)) AS max_num, NULL::VARCHAR AS min_str, NULL::VARCHAR AS max_str FROM trip_records
UNION ALL SELECT 'VendorID' AS column_name, count(VendorID)::BIGINT AS count, avg(CAST(VendorID AS DOUBLE)) AS mean, stddev_samp(CAST(VendorID AS DOUBLE)) AS stddev, min(CAST(VendorID AS DOUBLE)) AS min_num, max(CAST(VendorID AS DOUBLE)) AS max_num, NULL::VARCHAR AS min_str, NULL::VARCHAR AS max_str FROM trip_records
UNION ALL SELECT 'passenger_count' AS column_name, count(passenger_count)::BIGINT AS count, avg(CAST(passenger_count AS DOUBLE)) AS mean, stddev_samp(CAST(passenger_count AS DOUBLE)) AS stddev, min(CAST(passenger_count AS DOUBLE)) AS min_num, max(CAST(passenger_count AS DOUBLE)) AS max_num, NULL::VARCHAR AS min_str, NULL::VARCHAR AS max_str FROM trip_records
UNION ALL SELECT 'trip_distance' AS column_name, count(trip_distance)::BIGINT AS count, avg(CAST(trip_distance AS DOUBLE)) AS mean, stddev_samp(CAST(trip_distance AS DOUBLE)) AS stddev, min(CAST(trip_distance AS DOUBLE)) AS min_num, max(CAST(trip_distance AS DOUBLE)) AS max_num, NULL::VARCHAR AS min_str, NULL::VARCHAR AS max_str FROM trip_records
UNION ALL SELECT 'RatecodeID' AS column_name, count(RatecodeID)::BIGINT AS count, avg(CAST(RatecodeID AS DOUBLE)) AS mean, stddev_samp(CAST(RatecodeID AS DOUBLE)) AS stddev, min(CAST(RatecodeID AS DOUBLE)) AS min_num, max(CAST(RatecodeID AS DOUBLE)) AS max_num, NULL::VARCHAR AS min_str, NULL::VARCHAR AS max_str FROM trip_records
UNION ALL SELECT 'PULocationID' AS column_name, count(PULocationID)::BIGINT AS count, avg(CAST(PULocationID AS DOUBLE)) AS mean, stddev_samp(CAST(PULocationID AS DOUBLE)) AS stddev, min(CAST(PULocationID AS DOUBLE)) AS min_num, max(CAST(PULocationID AS DOUBLE)) AS max_num, NULL::VARCHAR AS min_str, NULL::VARCHAR AS max_str FROM trip_records
UNION ALL SELECT 'DOLocationID' AS column_name, count(DOLocationID)::BIGINT AS count, avg(CAST(DOLocationID AS DOUBLE)) AS mean, stddev_samp(CAST(DOLocationID AS DOUBLE)) AS stddev, min(CAST(DOLocationID AS DOUBLE)) AS min_num, max(CAST(DOLocationID AS DOUBLE)) AS max_num, NULL::VARCHAR AS min_str, NULL::VARCHAR AS max_str FROM trip_records
UNION ALL SELECT 'store_and_fwd_flag', count(store_and_fwd_flag)::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, min(store_and_fwd_flag), max(store_and_fwd_flag) FROM trip_records
UNION ALL SELECT 'payment_type' AS column_name, count(payment_type)::BIGINT AS count, avg(CAST(payment_type AS DOUBLE)) AS mean, stddev_samp(CAST(payment_type AS DOUBLE)) AS stddev, min(CAST(payment_type AS DOUBLE)) AS min_num, max(CAST(payment_type AS DOUBLE)) AS max_num, NULL::VARCHAR AS min_str, NULL::VARCHAR AS max_str FROM trip_records
UNION ALL SELECT 'fare_amount' AS column_name, count(fare_amount)::BIGINT AS count, avg(CAST(fare_amount AS DOUBLE)) AS mean, stddev_samp(CAST(fare_amount AS DOUBLE)) AS stddev, min(CAST(fare_amount AS DOUBLE)) AS min_num, max(CAST(fare_amount AS DOUBLE)) AS max_num, NULL::VARCHAR AS min_str, NULL::VARCHAR AS max_str FROM trip_records
UNION ALL SELECT 'extra' AS column_name, count(extra)::BIGINT AS count, avg(CAST(extra AS DOUBLE)) AS mean, stddev_samp(CAST(extra AS DOUBLE)) AS stddev, min(CAST(extra AS DOUBLE)) AS min_num, max(CAST(extra AS DOUBLE)) AS max_num, NULL::VARCHAR AS min_str, NULL::VARCHAR AS max_str FROM trip_records
UNION ALL SELECT 'mta_tax' AS column_name, count(mta_tax)::BIGINT AS count, avg(CAST(mta_tax AS DOUBLE)) AS mean, stddev_samp(CAST(mta_tax AS DOUBLE)) AS stddev, min(CAST(mta_tax AS DOUBLE)) AS min_num, max(CAST(mta_tax AS DOUBLE)) AS max_num, NULL::VARCHAR AS min_str, NULL::VARCHAR AS max_str FROM trip_records
UNION ALL SELECT 'tip_amount' AS column_name, count(tip_amount)::BIGINT AS count, avg(CAST(tip_amount AS DOUBLE)) AS mean, stddev_samp(CAST(tip_amount AS DOUBLE)) AS stddev, min(CAST(tip_amount AS DOUBLE)) AS min_num, max(CAST(tip_amount AS DOUBLE)) AS max_num, NULL::VARCHAR AS min_str, NULL::VARCHAR AS max_str FROM trip_records
UNION ALL SELECT 'tolls_amount' AS column_name, count(tolls_amount)::BIGINT AS count, avg(CAST(tolls_amount AS DOUBLE)) AS mean, stddev_samp(CAST(tolls_amount AS DOUBLE)) AS stddev, min(CAST(tolls_amount AS DOUBLE)) AS min_num, max(CAST(tolls_amount AS DOUBLE)) AS max_num, NULL::VARCHAR AS min_str, NULL::VARCHAR AS max_str FROM trip_records
UNION ALL SELECT 'improvement_surcharge' AS column_name, count(improvement_surcharge)::BIGINT AS count, avg(CAST(improvement_surcharge AS DOUBLE)) AS mean, stddev_samp(CAST(improvement_surcharge AS DOUBLE)) AS stddev, min(CAST(improvement_surcharge AS DOUBLE)) AS min_num, max(CAST(improvement_surcharge AS DOUBLE)) AS max_num, NULL::VARCHAR AS min_str, NULL::VARCHAR AS max_str FROM trip_records
UNION ALL SELECT 'total_amount' AS column_name, count(total_amount)::BIGINT AS count, avg(CAST(total_amount AS DOUBLE)) AS mean, stddev_samp(CAST(total_amount AS DOUBLE)) AS stddev, min(CAST(total_amount AS DOUBLE)) AS min_num, max(CAST(total_amount AS DOUBLE)) AS max_num, NULL::VARCHAR AS min_str, NULL::VARCHAR AS max_str FROM trip_records
UNION ALL SELECT 'congestion_surcharge' AS column_name, count(congestion_surcharge)::BIGINT AS count, avg(CAST(congestion_surcharge AS DOUBLE)) AS mean, stddev_samp(CAST(congestion_surcharge AS DOUBLE)) AS stddev, min(CAST(congestion_surcharge AS DOUBLE)) AS min_num, max(CAST(congestion_surcharge AS DOUBLE)) AS max_num, NULL::VARCHAR AS min_str, NULL::VARCHAR AS max_str FROM trip_records
UNION ALL SELECT 'Airport_fee' AS column_name, count(Airport_fee)::BIGINT AS count, avg(CAST(Airport_fee AS DOUBLE)) AS mean, stddev_samp(CAST(Airport_fee AS DOUBLE)) AS stddev, min(CAST(Airport_fee AS DOUBLE)) AS min_num, max(CAST(Airport_fee AS DOUBLE)) AS max_num, NULL::VARCHAR AS min_str, NULL::VARCHAR AS max_str FROM trip_records
