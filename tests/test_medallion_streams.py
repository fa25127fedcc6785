"""Whole layer flows as streams: stops, restarts, late rows and any order of files."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from strata.operators import punctuality, quality, vehicles
from strata.plans import batch
from strata.session import fresh_dir
from strata.sources.files import read_table
from strata.sources.layers import Layers
from strata.streaming import amendments, medallion, transit
from strata.streaming.sources import trip_stream, update_stream, vehicle_stream
from tablecompare import assert_same_rows, rows_of


def test_trips_survive_stops_and_restarts(spark, sf001, monkeypatch):
    work = fresh_dir(spark, "trip-medallion")
    layers, landing = Layers("trip_medallion", os.path.join(work, "tables")), os.path.join(work, "landing")
    trips, zones = batch.trips(spark, sf001), batch.zones(spark, sf001)
    parts = [trips.filter(F.col("trip_id") % 3 == n) for n in range(3)]
    # The last file also repeats trips of the first one.
    parts[2] = parts[2].union(parts[0].filter("trip_id % 5 = 0"))

    def run():
        stream = trip_stream(spark, landing, max_files_per_trigger=1)
        medallion.run_trips(stream, zones, layers, os.path.join(work, "cp"))

    def stop_after_writing(*args):
        store(*args)
        raise RuntimeError("stopped")

    store = medallion.store_trips
    parts[0].coalesce(1).write.parquet(f"{landing}/trip_records_0.parquet")
    with monkeypatch.context() as patched:
        patched.setattr(medallion, "store_trips", stop_after_writing)
        with pytest.raises(StreamingQueryException, match="stopped"):
            run()
    for n in (1, 2):
        parts[n].coalesce(1).write.parquet(f"{landing}/trip_records_{n}.parquet")
        run()
    landed = parts[0].union(parts[1]).union(parts[2])
    counts = {r.table_name: r.row_count for r in medallion.table_counts(spark, layers, medallion.TRIP_TABLES).collect()}
    want = quality.clean_trips(trips)
    assert counts["trips_raw"] == landed.count()
    assert counts["trips_rejected"] == quality.rejected_trips(landed).count()
    assert_same_rows(rows_of(layers.read(spark, "silver", "trips_clean").select(*want.columns)), rows_of(want))
    hours, by_zone = (layers.read(spark, "gold", t) for t in ("trips_by_window", "demand_by_zone_window"))
    assert counts["trips_by_window"] == hours.select("window_start").distinct().count() > 500
    keys = by_zone.select("window_start", "PULocationID", "Zone")
    assert keys.distinct().count() == keys.count()
    known = by_zone.join(zones.filter("Zone IS NOT NULL"), F.col("PULocationID") == F.col("LocationID"), "left_semi")
    assert known.count() > 500 and known.filter("Zone IS NULL").isEmpty()


@pytest.mark.parametrize("backwards", [False, True])
def test_transit_tables_do_not_depend_on_the_order_of_files(spark, sf001, backwards):
    work = fresh_dir(spark, "transit-medallion")
    layers, landing = Layers(f"transit_medallion_{backwards}".lower(), os.path.join(work, "tables")), os.path.join(work, "landing")
    reports, updates = (read_table(spark, sf001, t) for t in ("vehicle_positions", "arrival_updates"))
    schedule = read_table(spark, sf001, "stop_schedule")
    middle = {t: rows.selectExpr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_micros(CAST(feed_ts AS timestamp)))").first()[0] for t, rows in (("r", reports), ("u", updates))}
    for late in (True, False) if backwards else (False, True):
        for name, rows, key in (("vehicle_positions", reports, "r"), ("arrival_updates", updates, "u")):
            half = (F.unix_micros(F.col("feed_ts").cast("timestamp")) > middle[key]) == late
            rows.filter(half).coalesce(1).write.parquet(f"{landing}/{name}_{late}.parquet")
        # Each run is a restart on the same checkpoint.
        transit.run_transit(vehicle_stream(spark, landing), update_stream(spark, landing), schedule, layers, os.path.join(work, "cp"))
    counts = {r.table_name: r.row_count for r in medallion.table_counts(spark, layers, transit.TRANSIT_TABLES).collect()}
    labelled = vehicles.label_reports(reports)
    usable = labelled.filter("reject_reason IS NULL").drop("reject_reason")
    arrivals = punctuality.actual_arrivals(updates).join(schedule.select("call_id"), "call_id")
    assert counts["reports_raw"] == reports.count() and counts["updates_raw"] == updates.count()
    assert counts["reports_clean"] == usable.select("report_id").distinct().count()
    assert counts["reports_rejected"] == labelled.filter("reject_reason IS NOT NULL").count()
    assert counts["updates_rejected"] == updates.join(schedule, "call_id", "left_anti").count()
    stored = layers.read(spark, "silver", "stop_arrivals").select("call_id", "arrived_at")
    assert_same_rows(rows_of(stored), rows_of(arrivals))
    want = punctuality.on_time_performance(schedule, updates)
    assert_same_rows(rows_of(layers.read(spark, "gold", "route_punctuality").select(*want.columns)), rows_of(want))
    latest = vehicles.latest_positions(usable)
    assert_same_rows(rows_of(layers.read(spark, "gold", "latest_positions").select(*latest.columns)), rows_of(latest))


@pytest.mark.parametrize("backwards", [False, True])
def test_late_trips_amend_published_windows(spark, sf001, monkeypatch, backwards):
    work = fresh_dir(spark, "amendments")
    layers, landing = Layers(f"amendments_{backwards}".lower(), os.path.join(work, "tables")), os.path.join(work, "landing")
    trips = batch.trips(spark, sf001)
    later_half = F.col("tpep_pickup_datetime") >= "2024-02-15"
    parts = [trips.filter(~later_half), trips.filter(later_half)]
    run = lambda: amendments.run_windows(trip_stream(spark, landing), layers, os.path.join(work, "cp"))

    def stop(*_):
        raise RuntimeError("stopped")

    for n in (1, 0) if backwards else (0, 1):
        parts[n].coalesce(1).write.parquet(f"{landing}/trip_records_{n}.parquet")
        with monkeypatch.context() as patched:
            # The batch stops after its trips are stored and is replayed.
            patched.setattr(amendments, "mean_half_up", stop)
            with pytest.raises(StreamingQueryException, match="stopped"):
                run()
        run()
    found = amendments.zone_hours(spark, layers)
    clean = quality.clean_trips(trips)
    hour = F.date_trunc("hour", "pickup_ts").alias("window_start")
    assert_same_rows(rows_of(found.select("window_start", "PULocationID", "total_trips")), rows_of(clean.groupBy(hour, "PULocationID").count()))
    late = layers.read(spark, "silver", amendments.LATE).count()
    assert found.agg(F.sum("amended_trips")).first()[0] == late
    # Everything is late after trips of later months; in order, only stray dates are.
    assert late > 1000 if backwards else late < 10
    last = clean.filter("pickup_date <= '2024-03-31'").agg(F.max("pickup_ts")).first()[0]
    due = F.col("window_end") <= F.lit(last - amendments.DELAY)
    assert found.filter(due != F.col("published")).isEmpty()
