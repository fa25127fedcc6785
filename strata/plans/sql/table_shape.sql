-- Each column of trip_records in table order with its Spark type name, plus the row and column counts.
WITH cols AS (
  SELECT ordinal_position, column_name, data_type FROM information_schema.columns WHERE table_name = 'trip_records'
)
SELECT ordinal_position::INTEGER AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM trip_records)::BIGINT AS row_count,
       (SELECT count(*) FROM cols)::INTEGER AS column_count
FROM cols
