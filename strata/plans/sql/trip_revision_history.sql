-- Landed trips and their corrections as numbered versions, each valid until the next one starts.
WITH versions AS (
  SELECT NULL::BIGINT AS correction_id, NULL::TIMESTAMP AS valid_from, * FROM (SELECT DISTINCT * FROM trip_records)
  UNION ALL BY NAME
  SELECT * RENAME (corrected_at AS valid_from) FROM trip_corrections
), numbered AS (
  SELECT row_number() OVER w AS version, lead(valid_from) OVER w AS valid_to,
         row_number() OVER w = count(*) OVER (PARTITION BY trip_id) AS is_current, *
  FROM versions WINDOW w AS (PARTITION BY trip_id ORDER BY valid_from NULLS FIRST, correction_id NULLS FIRST)
)
SELECT trip_id, version::INTEGER AS version, correction_id, valid_from, valid_to, is_current,
       * EXCLUDE (trip_id, version, correction_id, valid_from, valid_to, is_current)
FROM numbered
