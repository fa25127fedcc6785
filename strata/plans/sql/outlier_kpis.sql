-- Outlier count, exact mean fare (half up) and revenue under the exact-quartile fences.
WITH typed AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_min
  FROM trip_records
), clean AS (
  SELECT DISTINCT * FROM typed
  WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
    AND trip_duration_min > 0 AND trip_duration_min < 180
), q AS (
  SELECT quantile_disc(fare_amount, 0.25) AS q1, quantile_disc(fare_amount, 0.75) AS q3 FROM clean
), f AS (
  SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q
), flagged AS (
  SELECT clean.*, coalesce(fare_amount < lo OR fare_amount > hi, false) AS outlier FROM clean, f
)
SELECT count(*)::BIGINT AS outlier_count,
       CASE WHEN count(*) > 0 THEN ((2 * sum(round(fare_amount * 100)::BIGINT) + count(*)) // (2 * count(*)))::DOUBLE / 100 END AS avg_fare,
       coalesce(sum(round(fare_amount * 100)::BIGINT), 0)::DOUBLE / 100 AS revenue
FROM flagged WHERE outlier
