-- Lookup ids occurring more than once.
SELECT LocationID, count(*)::BIGINT AS copies FROM zone_lookup GROUP BY 1 HAVING count(*) > 1
