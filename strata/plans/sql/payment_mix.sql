-- Per payment type over clean trips: trips, exact fare and tip totals, tips as % of fares (half up).
WITH clean AS (
  SELECT DISTINCT * FROM trip_records
  WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
    AND (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 > 0 AND (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 < 180
), p AS (
  SELECT payment_type, count(*) AS n, sum(round(fare_amount * 100)::BIGINT) AS fare,
         coalesce(sum(round(tip_amount * 100)::BIGINT), 0) AS tip
  FROM clean GROUP BY 1
)
SELECT payment_type, n::BIGINT AS total_trips, fare::DOUBLE / 100 AS total_fare, tip::DOUBLE / 100 AS total_tip,
       (sign(tip) * ((2 * abs(tip) * 10000 + fare) // (2 * fare)))::DOUBLE / 100 AS tip_pct
FROM p
