"""Cleaning, reporting and fence semantics on small hand-written rows.

All rows here are made up for the tests; they exercise nulls, NaN, exact
bounds, repeats, fractional seconds, time zones and empty input.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.rules import TRIP_RULES
from strata.operators import outliers, profile, quality, reports
from strata.operators.derive import typed_trips
from strata.operators.outliers import Fences
from strata.session import pin_utc

SCHEMA = (
    "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, "
    "fare_amount double, PULocationID int, _source_file string, expected string"
)

NAN = float("nan")


def ts(s):
    return dt.datetime.fromisoformat(s)


# (pickup, dropoff, distance, fare, zone, file, expected outcome)
EDGE = [
    ("2024-01-15 08:00:00", "2024-01-15 08:10:00", 1.5, 10.0, 1, "a", "clean"),
    ("2024-01-15 08:00:00", "2024-01-15 08:10:00", 1.5, 10.0, 1, "a", "duplicate"),
    ("2024-01-15 08:00:00", "2024-01-15 08:10:00", 1.5, 10.0, 1, "b", "clean"),
    ("2024-01-15 08:30:00", "2024-01-15 08:40:00", 0.01, 0.01, 1, "a", "clean"),
    ("2024-01-15 18:00:00", "2024-01-15 20:59:59", 99.99, 499.99, 2, "a", "clean"),
    ("2024-01-15 18:00:00.900000", "2024-01-15 18:00:01.100000", 1.0, 12.0, 999, "a", "clean"),
    ("2024-01-15 23:55:00", "2024-01-16 00:15:00", 2.0, 14.0, None, "a", "clean"),
    ("2024-01-15 09:00:00", "2024-01-15 09:10:00", 1.0, 0.0, 1, "a", "fare_amount <= 0"),
    ("2024-01-15 09:00:00", "2024-01-15 09:10:00", 1.0, 0.0, 1, "a", "fare_amount <= 0"),
    ("2024-01-15 09:00:00", "2024-01-15 09:10:00", 0.0, -5.0, 1, "a", "fare_amount <= 0"),
    ("2024-01-15 09:00:00", "2024-01-15 09:10:00", 1.0, 500.0, 1, "a", "fare_amount >= 500"),
    ("2024-01-15 09:00:00", "2024-01-15 09:10:00", 1.0, NAN, 1, "a", "fare_amount >= 500"),
    ("2024-01-15 09:00:00", "2024-01-15 09:10:00", 0.0, 10.0, 1, "a", "trip_distance <= 0"),
    ("2024-01-15 09:00:00", "2024-01-15 09:10:00", 0.0, None, 1, "a", "trip_distance <= 0"),
    ("2024-01-15 09:00:00", "2024-01-15 09:10:00", 100.0, 10.0, 1, "a", "trip_distance >= 100"),
    ("2024-01-15 09:00:00", "2024-01-15 09:00:00", 1.0, 10.0, 1, "a", "trip_duration_min <= 0"),
    ("2024-01-15 09:00:00", "2024-01-15 12:00:00", 1.0, 10.0, 1, "a", "trip_duration_min >= 180"),
    ("2024-01-15 09:00:00", "2024-01-15 09:10:00", 1.0, None, 1, "a", "unevaluable"),
]


@pytest.fixture(scope="module")
def edge(spark):
    pin_utc(spark)
    rows = [(ts(a), ts(b), d, f, z, s, e) for a, b, d, f, z, s, e in EDGE]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def raw(edge):
    return edge.drop("expected")


@pytest.fixture(scope="module")
def clean(raw):
    return quality.clean_trips(raw)


def test_reconciliation_accounts_for_every_row(raw):
    r = quality.reconcile(raw).first().asDict()
    assert r == {"raw_rows": 18, "clean_rows": 6, "rejected_rows": 10, "duplicate_rows": 1, "unevaluable_rows": 1}


def test_rejection_labels_follow_rule_order(edge):
    labelled = quality.rejected_trips(edge)
    got = {(r["rejection_reason"], r["expected"]) for r in labelled.collect()}
    assert all(reason == expected for reason, expected in got)
    counts = {r["rejection_reason"]: r["count"] for r in quality.rejection_breakdown(labelled).collect()}
    assert counts == {
        "fare_amount <= 0": 3,
        "fare_amount >= 500": 2,
        "trip_distance <= 0": 2,
        "trip_distance >= 100": 1,
        "trip_duration_min <= 0": 1,
        "trip_duration_min >= 180": 1,
    }


def test_breakdown_sorted_largest_first_then_reason(edge):
    rows = quality.rejection_breakdown(quality.rejected_trips(edge)).collect()
    keys = [(-r["count"], r["rejection_reason"]) for r in rows]
    assert keys == sorted(keys)


def test_clean_rows_keep_lineage_copies_and_drop_repeats(clean):
    assert clean.count() == 6
    assert clean.filter((F.col("fare_amount") == 10.0) & (F.col("trip_distance") == 1.5)).count() == 2


def test_duration_truncates_each_endpoint_to_seconds(clean):
    row = clean.filter(F.col("PULocationID") == 999).first()
    assert row["trip_duration_min"] == pytest.approx(1 / 60)


def test_trips_by_hour_exact_means(clean):
    got = [tuple(r) for r in reports.trips_by_hour(clean).collect()]
    assert got == [(8, 3, 6.67), (18, 2, 256.0), (23, 1, 14.0)]


def test_fare_by_distance_buckets(clean):
    got = [tuple(r) for r in reports.fare_by_distance(clean).collect()]
    assert got == [(0, 0.01, 1), (1, 10.67, 3), (2, 14.0, 1), (99, 499.99, 1)]


def test_exact_fences_and_outliers(clean):
    b = outliers.exact_quartiles(clean).first()
    assert (b["q1"], b["q3"], b["lower_fence"], b["upper_fence"]) == (10.0, 14.0, 4.0, 20.0)
    fences = Fences.of(outliers.exact_quartiles(clean))
    fares = sorted(r["fare_amount"] for r in outliers.iqr_outliers(clean, fences).collect())
    assert fares == [0.01, 499.99]


def test_demand_by_zone_keeps_unmatched_and_null_keys(spark, clean):
    zones = spark.createDataFrame([(1, "Northgate", "Alpha"), (2, "Eastbank", "Beta")], "LocationID int, Borough string, Zone string")
    rows = {(r["PULocationID"], r["Zone"]) : r["total_trips"] for r in reports.demand_by_zone(clean, zones).collect()}
    assert rows == {(1, "Alpha"): 3, (2, "Beta"): 1, (999, None): 1, (None, None): 1}


def test_daylight_saving_change_never_alters_duration(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    pin_utc(spark)
    df = spark.createDataFrame([(ts("2024-03-10 01:50:00"), ts("2024-03-10 03:10:00"))], "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    assert typed_trips(df).first()["trip_duration_min"] == 80.0


def test_mean_rounds_ties_half_up(spark):
    # Made-up fares whose mean is exactly on a half cent.
    rows = [(ts("2024-01-01 10:00:00"), ts("2024-01-01 10:10:00"), 1.0, 1.0, 1), (ts("2024-01-01 10:20:00"), ts("2024-01-01 10:30:00"), 1.0, 1.01, 1)]
    df = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, fare_amount double, PULocationID int")
    assert reports.trips_by_hour(quality.clean_trips(df)).first()["avg_fare"] == 1.01


def test_empty_input_gives_zeros_and_nulls(spark, raw):
    empty = raw.limit(0)
    r = quality.reconcile(empty).first()
    assert tuple(r) == (0, 0, 0, 0, 0)
    assert quality.retention_summary(empty).first()["retained_pct"] is None
    assert tuple(profile.profile_anomalies(empty).first()) == (0, 0, 0, 0)
    b = outliers.iqr_bounds(quality.clean_trips(empty)).first()
    assert all(v is None for v in b)
    fences = Fences.of(outliers.iqr_bounds(quality.clean_trips(empty)))
    assert fences.empty
    kpi = outliers.outlier_kpis(outliers.iqr_outliers(quality.clean_trips(empty), fences)).first()
    assert tuple(kpi) == (0, None, 0.0)
    ext = reports.hour_extremes(reports.trips_by_hour(quality.clean_trips(empty))).first()
    assert all(v is None for v in ext)


def test_repeated_lookup_key_multiplies_zones_not_trips(spark, clean):
    zones = spark.createDataFrame(
        [(1, "Northgate", "Alpha"), (1, "Northgate", "Alpha Annex"), (1, "Eastbank", "Alpha East")],
        "LocationID int, Borough string, Zone string",
    )
    demand = reports.demand_by_zone(clean, zones).filter(F.col("PULocationID") == 1).collect()
    assert sorted((r["Zone"], r["total_trips"]) for r in demand) == [("Alpha", 3), ("Alpha Annex", 3), ("Alpha East", 3)]
    boroughs = {r["Borough"]: r["total_trips"] for r in reports.borough_demand(clean, zones).collect()}
    assert boroughs["Northgate"] == 3 and boroughs["Eastbank"] == 3


def test_top_zones_break_ties_by_smaller_id(spark):
    rows = [(ts("2024-01-01 10:00:00"), ts("2024-01-01 10:10:00"), 1.0, 5.0, z) for z in (7, 3, 3, 7, 9)]
    df = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, fare_amount double, PULocationID int")
    zones = spark.createDataFrame([(3, "B", "Z3"), (7, "B", "Z7")], "LocationID int, Borough string, Zone string")
    # Every made-up trip is distinct only by zone, so keep repeats apart with an id.
    df = df.withColumn("trip_id", F.monotonically_increasing_id())
    top = reports.top_zones(quality.clean_trips(df), zones, k=1).collect()
    assert [(r["rank"], r["PULocationID"], r["total_trips"]) for r in top] == [(1, 3, 2)]


def test_constant_fares_have_zero_iqr_and_no_outliers(spark):
    rows = [(ts("2024-01-01 10:00:00"), ts("2024-01-01 10:10:00"), 1.0, 70.0, i) for i in range(10)]
    df = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, fare_amount double, PULocationID int")
    fences = Fences.of(outliers.iqr_bounds(quality.clean_trips(df)))
    assert fences.iqr == 0.0 and fences.lower_fence == fences.upper_fence == 70.0
    assert outliers.iqr_outliers(quality.clean_trips(df), fences).count() == 0


def test_stray_date_is_kept_and_dated(spark):
    rows = [(ts("2015-06-01 10:00:00"), ts("2015-06-01 10:10:00"), 1.0, 9.0, 1)]
    df = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, fare_amount double, PULocationID int")
    row = quality.clean_trips(df).first()
    assert row["pickup_date"] == dt.date(2015, 6, 1)
    assert profile.stray_dates(df).count() == 1


def test_flags_never_null_and_drop_nothing(spark):
    rows = [(None, None), (0, 1), (2, 99), (1, None)]
    df = spark.createDataFrame(rows, "passenger_count bigint, RatecodeID bigint")
    got = [tuple(r) for r in quality.flag_incomplete(df).collect()]
    assert got == [
        (None, None, True, False, False, True),
        (0, 1, False, True, False, True),
        (2, 99, False, False, True, True),
        (1, None, False, False, False, False),
    ]


def test_rule_labels_are_the_published_strings():
    assert [r.label for r in TRIP_RULES] == [
        "fare_amount <= 0",
        "fare_amount >= 500",
        "trip_distance <= 0",
        "trip_distance >= 100",
        "trip_duration_min <= 0",
        "trip_duration_min >= 180",
    ]


def test_fare_plateau_flags_flat_stretches(spark):
    # Made-up bucket means with a flat run at 70.00 (a flat-rate fare).
    buckets = spark.createDataFrame(
        [(0, 8.5, 10), (1, 12.0, 10), (2, 70.0, 5), (3, 70.4, 5), (5, 71.0, 2), (6, 90.0, 1)],
        "distance_bucket bigint, avg_fare double, total_trips bigint",
    )
    got = {r["distance_bucket"]: (r["fare_change"], r["flat"]) for r in reports.fare_plateau(buckets).collect()}
    assert got[0] == (None, False)
    assert got[1] == (3.5, False)
    assert got[3] == (0.4, True)
    assert got[5] == (0.6, True)  # the nearest lower bucket present is 3
    assert got[6] == (19.0, False)


def test_sparse_buckets_and_core_share(spark):
    buckets = spark.createDataFrame(
        [(1, 40, 1.0), (49, 32, 1.0), (50, 28, 1.0)], "distance_bucket bigint, total_trips bigint, avg_fare double"
    )
    rows = {r["distance_bucket"]: tuple(r)[1:] for r in reports.sparse_buckets(buckets).collect()}
    assert rows[1] == (40, False, True, 72.0)
    assert rows[49] == (32, True, True, 72.0)
    assert rows[50] == (28, True, False, 72.0)


def test_hour_extremes_break_ties_by_smallest_hour(spark):
    hourly = spark.createDataFrame(
        [(5, 10, 20.0), (3, 10, 20.0), (7, 2, 15.0), (9, 2, 9.0)], "pickup_hour int, total_trips bigint, avg_fare double"
    )
    r = reports.hour_extremes(hourly).first()
    assert tuple(r) == (3, 10, 7, 2, 3, 20.0)
