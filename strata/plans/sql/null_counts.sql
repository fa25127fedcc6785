-- Null count of every column of trip_records.
SELECT column_name, null_count::BIGINT AS null_count FROM (
  UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM trip_records)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
