-- Finalised ten-minute windows per normalised route: distinct vehicles and reports, read as one batch.
WITH r AS (
  SELECT upper(trim(route_id)) AS route_id, vehicle_id, report_id, vehicle_ts FROM vehicle_positions
  WHERE route_id IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
), w AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, vehicle_ts) AS window_start, route_id,
         count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT report_id) AS reports
  FROM r GROUP BY 1, 2
)
SELECT window_start, route_id, vehicles::BIGINT AS vehicles, reports::BIGINT AS reports FROM w
WHERE window_start + INTERVAL 10 MINUTE <= (SELECT max(vehicle_ts) FROM r) - INTERVAL 2 HOUR
