-- Per borough among the 20 busiest pickup zones: distinct zones and best rank.
WITH typed AS (
  SELECT *, (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_min
  FROM trip_records
), clean AS (
  SELECT DISTINCT * FROM typed
  WHERE fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100
    AND trip_duration_min > 0 AND trip_duration_min < 180
), counts AS (
  SELECT PULocationID, count(*)::BIGINT AS total_trips FROM clean GROUP BY 1
), ranked AS (
  SELECT row_number() OVER (ORDER BY total_trips DESC, PULocationID NULLS LAST)::INTEGER AS rank, * FROM counts
  ORDER BY total_trips DESC, PULocationID NULLS LAST LIMIT 20
), top AS (
  SELECT r.rank, r.PULocationID, z.Borough FROM ranked r LEFT JOIN zone_lookup z ON r.PULocationID = z.LocationID
)
SELECT Borough, count(DISTINCT PULocationID)::BIGINT AS zones_in_top, min(rank)::INTEGER AS best_rank
FROM top GROUP BY 1
