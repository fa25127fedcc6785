-- Latest usable report per vehicle: largest reading time, ties to the largest report id.
SELECT vehicle_id, report_id, vehicle_ts, latitude, longitude, route_id FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY vehicle_ts DESC, report_id DESC) AS rn
  FROM vehicle_positions WHERE NOT (latitude = 0 AND longitude = 0)
) WHERE rn = 1
