"""Row-level outputs (typed, clean, rejected, flagged, outlier and merged
trips) against DuckDB, comparing trip ids, labels and measures, at sf0.01
and on the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from strata.plans import batch

from tablecompare import duck_for

DUR = "(epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0"
KEEP = f"fare_amount > 0 AND fare_amount < 500 AND trip_distance > 0 AND trip_distance < 100 AND {DUR} > 0 AND {DUR} < 180"
REASON = f"""CASE WHEN fare_amount <= 0 THEN 'fare_amount <= 0' WHEN fare_amount >= 500 THEN 'fare_amount >= 500'
  WHEN trip_distance <= 0 THEN 'trip_distance <= 0' WHEN trip_distance >= 100 THEN 'trip_distance >= 100'
  WHEN {DUR} <= 0 THEN 'trip_duration_min <= 0' WHEN {DUR} >= 180 THEN 'trip_duration_min >= 180' END"""

CHECKS = {
    "typed_trips_job": (
        ["trip_id", "pickup_date", "trip_duration_min"],
        f"SELECT trip_id, CAST(tpep_pickup_datetime AS DATE), {DUR} FROM trip_records",
    ),
    "rejected_trips": (
        ["trip_id", "rejection_reason"],
        f"SELECT trip_id, {REASON} AS r FROM trip_records WHERE {REASON} IS NOT NULL",
    ),
    "trip_cleaning": (
        ["trip_id", "fare_amount", "pickup_date"],
        f"SELECT trip_id, fare_amount, CAST(tpep_pickup_datetime AS DATE) FROM (SELECT DISTINCT * FROM trip_records WHERE {KEEP})",
    ),
    "incomplete_trip_flags": (
        ["trip_id", "passenger_count_missing", "passenger_count_zero", "ratecode_unknown", "is_incomplete"],
        f"""SELECT trip_id, passenger_count IS NULL, coalesce(passenger_count = 0, false), coalesce(RatecodeID = 99, false),
                   passenger_count IS NULL OR coalesce(passenger_count = 0, false) OR coalesce(RatecodeID = 99, false)
            FROM (SELECT DISTINCT * FROM trip_records WHERE {KEEP})""",
    ),
    "fare_outliers": (
        ["trip_id", "fare_amount"],
        f"""WITH c AS (SELECT DISTINCT * FROM trip_records WHERE {KEEP}),
                 q AS (SELECT quantile_disc(fare_amount, 0.25) AS q1, quantile_disc(fare_amount, 0.75) AS q3 FROM c)
            SELECT trip_id, fare_amount FROM c, q WHERE fare_amount < q1 - 1.5 * (q3 - q1) OR fare_amount > q3 + 1.5 * (q3 - q1)""",
    ),
    "trip_correction_upsert": (
        ["trip_id", "fare_amount", "trip_distance", "PULocationID"],
        f"""WITH c AS (SELECT DISTINCT * FROM trip_records WHERE {KEEP}),
                 l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY corrected_at DESC, correction_id DESC) AS rn
                                      FROM trip_corrections) WHERE rn = 1)
            SELECT trip_id, fare_amount, trip_distance, PULocationID FROM c WHERE trip_id NOT IN (SELECT trip_id FROM l)
            UNION ALL SELECT trip_id, fare_amount, trip_distance, PULocationID FROM l WHERE {KEEP}""",
    ),
    "stray_date_trips": (
        ["trip_id"],
        "SELECT trip_id FROM trip_records WHERE tpep_pickup_datetime < TIMESTAMP '2024-01-01' OR tpep_pickup_datetime >= TIMESTAMP '2024-04-01'",
    ),
}


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("name", sorted(CHECKS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_match_duckdb(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    cols, sql = CHECKS[name]
    got = getattr(batch, name)(spark, path).select(*[F.col(c) for c in cols]).collect()
    want = duck_for(path).sql(sql).fetchall()
    assert _norm(got) == _norm(want)


def test_previewed_rows_are_input_rows(spark, sf001):
    trips = batch.trips(spark, sf001)
    shown = batch.raw_preview(spark, sf001, 20)
    assert shown.columns == trips.columns and shown.count() == 20
    assert shown.exceptAll(trips).isEmpty()
