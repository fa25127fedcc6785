"""Sketch-based results checked against brute force: quartiles by rank error,
fences applied consistently, distinct counts within their error bound."""

import math

import pytest
from pyspark.sql import functions as F

from strata.operators import outliers, quality, reports, vehicles
from strata.operators.outliers import Fences
from strata.plans import batch

from tablecompare import rank_ok


@pytest.fixture(scope="module")
def clean01(spark, sf01):
    return batch.clean(spark, sf01)


@pytest.fixture(scope="module")
def fares(clean01):
    return [r[0] for r in clean01.select("fare_amount").collect()]


def test_iqr_bounds_meet_rank_error(clean01, fares):
    b = outliers.iqr_bounds(clean01).first()
    assert rank_ok(fares, b["q1"], 0.25)
    assert rank_ok(fares, b["q3"], 0.75)
    assert b["iqr"] == pytest.approx(b["q3"] - b["q1"])
    assert b["lower_fence"] == pytest.approx(b["q1"] - 1.5 * b["iqr"])
    assert b["upper_fence"] == pytest.approx(b["q3"] + 1.5 * b["iqr"])


def test_exact_quartiles_match_definition(clean01, fares):
    b = outliers.exact_quartiles(clean01).first()
    s = sorted(fares)
    n = len(s)
    assert b["q1"] == s[math.ceil(0.25 * n) - 1]
    assert b["q3"] == s[math.ceil(0.75 * n) - 1]


def test_outliers_share_and_kpis_follow_one_fence_pair(clean01, fares):
    fences = Fences.of(outliers.iqr_bounds(clean01))
    outside = [f for f in fares if f < fences.lower_fence or f > fences.upper_fence]
    out = outliers.iqr_outliers(clean01, fences)
    assert out.count() == len(outside)
    share = outliers.outlier_share(clean01, fences).first()
    assert (share["outlier_rows"], share["total_rows"]) == (len(outside), len(fares))
    kpi = outliers.outlier_kpis(out).first()
    cents = sum(round(f * 100) for f in outside)
    assert kpi["outlier_count"] == len(outside)
    assert kpi["revenue"] == pytest.approx(cents / 100)
    assert kpi["avg_fare"] == math.floor((2 * cents + len(outside)) / (2 * len(outside))) / 100
    by_rate = outliers.outlier_breakdown(clean01, fences).agg(F.sum("outliers"), F.sum("clean_trips")).first()
    assert tuple(by_rate) == (len(outside), len(fares))


def test_hourly_median_meets_rank_error(clean01):
    per_hour = {}
    for r in clean01.select(reports.pickup_hour().alias("h"), "fare_amount").collect():
        per_hour.setdefault(r["h"], []).append(r["fare_amount"])
    for r in reports.hourly_fare_median(clean01).collect():
        vals = per_hour[r["pickup_hour"]]
        assert r["total_trips"] == len(vals)
        assert rank_ok(vals, r["median_fare"], 0.5)


def test_segmented_outliers_use_acceptable_fences_per_segment(clean01):
    got = outliers.segmented_outliers(clean01).collect()
    segs = {}
    for r in clean01.select("RatecodeID", "fare_amount", "trip_id").collect():
        segs.setdefault(r["RatecodeID"], []).append((r["fare_amount"], r["trip_id"]))
    fences = {}
    for r in got:
        fences.setdefault(r["RatecodeID"], (r["q1"], r["q3"], r["lower_fence"], r["upper_fence"]))
    for seg, (q1, q3, lo, hi) in fences.items():
        vals = [v for v, _ in segs[seg]]
        assert rank_ok(vals, q1, 0.25) and rank_ok(vals, q3, 0.75)
        want = sorted(t for v, t in segs[seg] if v < lo or v > hi)
        assert sorted(r["trip_id"] for r in got if r["RatecodeID"] == seg) == want


def test_daily_active_vehicles_within_five_percent(spark, sf01):
    reports_df = batch.vehicle_reports(spark, sf01)
    exact = {
        r["d"]: r["n"]
        for r in reports_df.groupBy(F.to_date(F.col("vehicle_ts").cast("timestamp")).alias("d"))
        .agg(F.count_distinct("vehicle_id").alias("n"))
        .collect()
    }
    got = {r["report_date"]: r["active_vehicles"] for r in vehicles.daily_active_vehicles(reports_df).collect()}
    assert got.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_retention_matches_reconciliation(spark, sf01):
    trips = batch.trips(spark, sf01)
    r = quality.reconcile(trips, key="trip_id").first()
    s = quality.retention_summary(trips, key="trip_id").first()
    full = quality.reconcile(trips).first()
    assert tuple(r) == tuple(full)
    assert (s["raw_rows"], s["clean_rows"], s["rejected_rows"]) == (r["raw_rows"], r["clean_rows"], r["rejected_rows"])
    assert r["raw_rows"] == r["clean_rows"] + r["rejected_rows"] + r["duplicate_rows"] + r["unevaluable_rows"]


def test_route_service_counts_vehicles_and_reports_once(spark, sf01):
    reports = batch.vehicle_reports(spark, sf01)
    vehicles_of, reports_of = {}, {}
    for r in reports.filter("route_id IS NOT NULL").collect():
        key = (r["route_id"].strip().upper(), r["vehicle_ts"].replace(minute=0, second=0, microsecond=0))
        vehicles_of.setdefault(key, set()).add(r["vehicle_id"])
        reports_of.setdefault(key, set()).add(r["report_id"])
    got = {(r["route_id"].upper(), r["hour_start"].replace(tzinfo=None)): (r["vehicles"], r["reports"]) for r in vehicles.route_service(reports).collect()}
    assert got == {k: (len(v), len(reports_of[k])) for k, v in vehicles_of.items()}


def test_cent_quartiles_equal_percentile_disc(clean01):
    from strata.operators.reports import fare_quartiles

    assert tuple(fare_quartiles(clean01).first()) == tuple(outliers.exact_quartiles(clean01).first())
