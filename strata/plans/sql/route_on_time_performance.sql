-- Early, on-time and late arrivals per normalised route; one minute early to five late is on time.
WITH last_arrival AS (
  SELECT call_id, arrival_ts AS arrived_at FROM arrival_updates
  WHERE upper(trim(status)) = 'ARRIVED' AND arrival_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY feed_ts DESC, update_id DESC) = 1
), calls AS (
  SELECT upper(trim(route_id)) AS route_id, arrived_at,
         arrived_at < planned_arrival - INTERVAL 1 MINUTE AS early, arrived_at > planned_arrival + INTERVAL 5 MINUTE AS late
  FROM stop_schedule LEFT JOIN last_arrival USING (call_id)
), counts AS (
  SELECT route_id, count(*) AS planned_calls, count(arrived_at) AS arrived_calls, count(*) FILTER (early) AS early_calls,
         count(*) FILTER (NOT early AND NOT late) AS on_time_calls, count(*) FILTER (late) AS late_calls
  FROM calls GROUP BY 1
)
SELECT *, CASE WHEN arrived_calls > 0 THEN ((20000 * on_time_calls + arrived_calls) // (2 * arrived_calls))::DOUBLE / 100 END AS on_time_pct
FROM counts
