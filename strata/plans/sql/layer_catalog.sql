-- The seven tables a full run leaves in the three layer namespaces.
SELECT * FROM (VALUES ('bronze', 'trips_raw'), ('silver', 'trips_clean'), ('silver', 'trips_rejected'),
  ('gold', 'demand_by_zone'), ('gold', 'fare_by_distance'), ('gold', 'outliers'), ('gold', 'trips_by_hour'))
  AS t(layer, table_name)
