-- Per vendor and payment type: raw trips whose total can be checked, those off by more than a cent, and their share.
WITH c AS (
  SELECT VendorID, payment_type,
         total_amount IS NOT NULL AND NOT (coalesce(isnan(total_amount), false) OR coalesce(isnan(fare_amount), false)
           OR coalesce(isnan(extra), false) OR coalesce(isnan(mta_tax), false) OR coalesce(isnan(tip_amount), false)
           OR coalesce(isnan(tolls_amount), false) OR coalesce(isnan(improvement_surcharge), false)
           OR coalesce(isnan(congestion_surcharge), false) OR coalesce(isnan(Airport_fee), false)) AS checkable,
         TRY_CAST(round(total_amount * 100) AS BIGINT) AS total_c,
         coalesce(TRY_CAST(round(fare_amount * 100) AS BIGINT), 0) + coalesce(TRY_CAST(round(extra * 100) AS BIGINT), 0)
           + coalesce(TRY_CAST(round(mta_tax * 100) AS BIGINT), 0) + coalesce(TRY_CAST(round(tip_amount * 100) AS BIGINT), 0)
           + coalesce(TRY_CAST(round(tolls_amount * 100) AS BIGINT), 0) + coalesce(TRY_CAST(round(improvement_surcharge * 100) AS BIGINT), 0)
           + coalesce(TRY_CAST(round(congestion_surcharge * 100) AS BIGINT), 0) + coalesce(TRY_CAST(round(Airport_fee * 100) AS BIGINT), 0) AS parts_c
  FROM trip_records
), g AS (
  SELECT VendorID, payment_type, count(*) FILTER (WHERE checkable) AS checked,
         count(*) FILTER (WHERE checkable AND abs(total_c - parts_c) > 1) AS off
  FROM c GROUP BY 1, 2
)
SELECT VendorID, payment_type, checked::BIGINT AS checked_rows, off::BIGINT AS mismatched_rows,
       CASE WHEN checked > 0 THEN ((2 * off * 10000 + checked) // (2 * checked))::DOUBLE / 100 END AS mismatched_pct
FROM g
