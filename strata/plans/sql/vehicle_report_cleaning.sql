-- Every vehicle report with the first rule it breaks, or null when usable.
SELECT *, CASE
  WHEN latitude = 0 AND longitude = 0 THEN 'zero_position'
  WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 OR isnan(latitude) OR isnan(longitude) THEN 'bad_coordinates'
  WHEN speed_mps < 0 THEN 'negative_speed'
END AS reject_reason
FROM vehicle_positions
