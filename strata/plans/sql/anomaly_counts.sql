-- Four independent anomaly counts over raw rows; duration in whole epoch seconds.
SELECT count(*) FILTER (WHERE fare_amount <= 0)::BIGINT AS fare_zero_or_negative,
       count(*) FILTER (WHERE trip_distance <= 0)::BIGINT AS distance_zero_or_negative,
       count(*) FILTER (WHERE (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) <= 0)::BIGINT AS duration_zero_or_negative,
       count(*) FILTER (WHERE (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) > 10800)::BIGINT AS duration_over_3h
FROM trip_records
