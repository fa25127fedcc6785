"""DataFrame operators: typing, quality, profiling, enrichment, reports,
outliers, merges, vehicle reports and validation. Every operator is lazy
except the few that materialise a bounded result (fences, size checks,
validation)."""
