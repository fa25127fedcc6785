-- Earliest and latest wall-clock pickup.
SELECT min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup FROM trip_records
