-- Raw rows picked up before 2024-01-01 or from 2024-04-01 on (wall clock).
SELECT * FROM trip_records
WHERE tpep_pickup_datetime < TIMESTAMP '2024-01-01 00:00:00' OR tpep_pickup_datetime >= TIMESTAMP '2024-04-01 00:00:00'
