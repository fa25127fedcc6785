-- Per normalised route: reports (each once, as of its earliest publication), late ones (> 5 min) and their share.
WITH first AS (
  SELECT * FROM (
    SELECT report_id, route_id, vehicle_ts, feed_ts,
           row_number() OVER (PARTITION BY report_id ORDER BY feed_ts) AS rn
    FROM vehicle_positions)
  WHERE rn = 1
), r AS (
  SELECT upper(trim(route_id)) AS route_id, count(*) AS reports,
         count(*) FILTER (WHERE feed_ts > vehicle_ts + INTERVAL 5 MINUTE) AS late_reports
  FROM first GROUP BY 1
)
SELECT route_id, reports::BIGINT AS reports, late_reports::BIGINT AS late_reports,
       ((2 * late_reports * 10000 + reports) // (2 * reports))::DOUBLE / 100 AS late_pct
FROM r
