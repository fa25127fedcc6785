-- Every raw trip with its times read as UTC instants, pickup date and duration in minutes.
SELECT *, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
         CAST(tpep_pickup_datetime AS DATE) AS pickup_date, (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_min
  FROM trip_records
