-- Per meter vendor: raw rows, rows breaking a cleaning rule, and their share (half up).
WITH v AS (
  SELECT VendorID, count(*) AS raw_rows,
         count(*) FILTER (WHERE fare_amount <= 0 OR fare_amount >= 500 OR trip_distance <= 0 OR trip_distance >= 100
                          OR (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 <= 0 OR (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 >= 180) AS rejected_rows
  FROM trip_records GROUP BY 1
)
SELECT VendorID, raw_rows::BIGINT AS raw_rows, rejected_rows::BIGINT AS rejected_rows,
       ((2 * rejected_rows * 10000 + raw_rows) // (2 * raw_rows))::DOUBLE / 100 AS rejected_pct
FROM v
