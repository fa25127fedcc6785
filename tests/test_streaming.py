"""Streams against their batch counterparts, and restarts on one checkpoint."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from strata.functions.rules import keep_condition
from strata.operators import quality, vehicles
from strata.operators.derive import typed_trips
from strata.plans import batch
from strata.session import fresh_dir
from strata.streaming import jobs
from strata.streaming import trips as st
from strata.streaming import vehicles as sv
from strata.streaming.sources import trip_stream


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_cleanse_matches_batch_and_restart_repeats_nothing(spark, sf001):
    work = fresh_dir(spark, "test-cleanse")
    clean_path, rej_path, cp = (os.path.join(work, d) for d in ("clean", "rejected", "cp"))
    for _ in range(2):
        st.stream_cleanse(trip_stream(spark, sf001), clean_path, rej_path, cp)
    raw = batch.trips(spark, sf001)
    rejected = spark.read.parquet(rej_path)
    assert rejected.count() == quality.rejected_trips(raw).count()
    clean = spark.read.parquet(clean_path)
    assert clean.count() == typed_trips(raw).filter(keep_condition()).count()
    assert [d for d in os.listdir(clean_path) if d.startswith("pickup_date=")]


def test_incremental_ingest_appends_each_file_once(spark, sf001):
    work = fresh_dir(spark, "test-incremental")
    landing, table, cp = (os.path.join(work, d) for d in ("landing", "raw", "cp"))
    trips = batch.trips(spark, sf001)
    for r in range(3):
        trips.filter(F.pmod("trip_id", F.lit(3)) == r).write.parquet(os.path.join(landing, f"run{r}"))
        st.stream_ingest(trip_stream(spark, os.path.join(landing, "*"), "*.parquet"), table, cp, "test feed")
    st.stream_ingest(trip_stream(spark, os.path.join(landing, "*"), "*.parquet"), table, cp, "test feed")
    out = spark.read.parquet(table)
    assert out.count() == trips.count()
    assert out.select("_source").distinct().collect()[0][0] == "test feed"
    assert out.select("_ingested_at").distinct().count() == 3
    src = out.select(*trips.columns)
    assert src.exceptAll(trips).count() == 0 and trips.exceptAll(src).count() == 0


def test_stream_dedup_keeps_one_row_per_trip(spark, sf001):
    out = jobs.stream_trip_dedup(spark, sf001)
    assert out.count() == out.select("trip_id").distinct().count()
    expected = st.clean_stream(batch.trips(spark, sf001)).select("trip_id").distinct().count()
    assert out.count() == expected


def test_finalised_hourly_windows_equal_batch(spark, sf001):
    got = jobs.stream_hourly_windows(spark, sf001)
    clean = st.clean_stream(batch.trips(spark, sf001))
    latest = clean.agg(F.max("pickup_ts")).first()[0]
    want = (
        clean.groupBy(F.window("pickup_ts", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("w.end") <= F.lit(latest - dt.timedelta(hours=2)))
        .select(F.col("w.start").alias("window_start"), "n")
    )
    got_map = {r["window_start"]: r["total_trips"] for r in got.collect()}
    for r in want.collect():
        assert got_map[r["window_start"]] == r["n"]


def test_zone_windows_sum_to_hourly_windows(spark, sf001):
    zones = jobs.stream_zone_windows(spark, sf001)
    hourly = {r["window_start"]: r["total_trips"] for r in jobs.stream_hourly_windows(spark, sf001).collect()}
    per_window = (
        zones.dropDuplicates(["window_start", "PULocationID"]).groupBy("window_start").agg(F.sum("total_trips").alias("n"))
    )
    for r in per_window.collect():
        assert hourly[r["window_start"]] == r["n"]


def test_rows_behind_the_watermark_are_set_aside(spark, sf001):
    work = fresh_dir(spark, "test-late")
    landing = os.path.join(work, "landing")
    trips = batch.trips(spark, sf001)
    clean = st.clean_stream(trips)
    cut = F.lit("2024-02-15 00:00:00").cast("timestamp_ntz")
    later = trips.filter(F.col("tpep_pickup_datetime") >= cut)
    earlier = trips.filter(F.col("tpep_pickup_datetime") < cut)
    later.write.parquet(os.path.join(landing, "a"))
    time.sleep(1.1)
    earlier.write.parquet(os.path.join(landing, "b"))
    on_time, late = os.path.join(work, "on_time"), os.path.join(work, "late")
    stream = trip_stream(spark, os.path.join(landing, "*"), "*.parquet", max_files_per_trigger=1)
    st.split_late(spark, st.clean_stream(stream), on_time, late, os.path.join(work, "cp"))
    late_rows = spark.read.parquet(late)
    assert late_rows.count() > 0
    still_open = F.date_trunc("hour", "pickup_ts") + F.expr("INTERVAL 1 HOUR") > F.col("watermark")
    assert late_rows.filter(still_open).count() == 0
    total = spark.read.parquet(on_time).count() + late_rows.count()
    assert total == clean.count()


def test_vehicle_ingest_keeps_each_report_once(spark, sf001):
    out = jobs.vehicle_report_ingest(spark, sf001)
    assert out.count() == out.select("report_id").distinct().count()
    assert out.count() == batch.vehicle_reports(spark, sf001).select("report_id").distinct().count()


def test_latest_position_equals_batch_and_survives_replay(spark, sf001):
    got = jobs.vehicle_latest_position(spark, sf001)
    want = vehicles.latest_positions(batch.vehicle_reports(spark, sf001))
    assert _rows(got.select(*want.columns)) == _rows(want)
    work = fresh_dir(spark, "test-latest")
    table = os.path.join(work, "t")
    for _ in range(2):
        sv.write_latest(want, table)
    assert _rows(spark.read.parquet(table).select(*want.columns)) == _rows(want)


def test_route_windows_lie_within_bounds(spark, sf001):
    got = jobs.route_activity_windows(spark, sf001)
    reports_df = batch.vehicle_reports(spark, sf001)
    usable = vehicles.usable_position(reports_df.filter(F.col("route_id").isNotNull()))
    exact = usable.groupBy(
        F.window(F.col("vehicle_ts").cast("timestamp"), "10 minutes").start.alias("window_start"),
        vehicles.route_key().alias("route_id"),
    ).agg(F.count_distinct("vehicle_id").alias("v"), F.count_distinct("report_id").alias("r"))
    want = {(r["window_start"], r["route_id"]): (r["v"], r["r"]) for r in exact.collect()}
    for r in got.collect():
        v, n = want[(r["window_start"], r["route_id"])]
        assert r["vehicles"] <= v and r["reports"] <= n
    assert got.count() > 0


def test_ingest_restart_after_uncommitted_batch_repeats_nothing(spark, sf001):
    work = fresh_dir(spark, "test-crash")
    landing, table, cp = (os.path.join(work, d) for d in ("landing", "raw", "cp"))
    trips = batch.trips(spark, sf001)
    for r in range(2):
        trips.filter(F.pmod("trip_id", F.lit(2)) == r).write.parquet(os.path.join(landing, f"part{r}"))
    stream = trip_stream(spark, os.path.join(landing, "*"), "*.parquet", max_files_per_trigger=1)
    st.stream_ingest(stream, table, cp, "test feed")
    # Drop the last commit marker, as if the job died after writing its
    # output but before recording the batch as done.
    commits = os.path.join(cp, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    st.stream_ingest(trip_stream(spark, os.path.join(landing, "*"), "*.parquet", max_files_per_trigger=1), table, cp, "test feed")
    out = spark.read.parquet(table).select(*trips.columns)
    assert out.count() == trips.count()
    assert out.exceptAll(trips).count() == 0 and trips.exceptAll(out).count() == 0


def test_stream_drops_repeats_and_rows_behind_the_watermark(spark, sf001):
    work = fresh_dir(spark, "test-watermark")
    landing = os.path.join(work, "landing")
    trips = batch.trips(spark, sf001)
    clean = st.clean_stream(trips)
    first = trips.filter(F.col("tpep_pickup_datetime") < F.lit("2024-02-01").cast("timestamp_ntz"))
    second = trips.filter(F.col("tpep_pickup_datetime") >= F.lit("2024-02-01").cast("timestamp_ntz"))
    ids = [r["trip_id"] for r in clean.orderBy("pickup_ts").select("trip_id").limit(1).collect()]
    january = st.clean_stream(first).filter(F.col("pickup_date") >= F.lit("2024-01-20").cast("date"))
    repeat_id = january.orderBy("trip_id").first()["trip_id"]
    # The third file re-lands one January trip (a repeat, now far behind the
    # watermark) and the earliest clean trip of all (also far behind).
    late = trips.filter(F.col("trip_id").isin(ids + [repeat_id]))
    for name, part in (("a", first), ("b", second), ("c", late)):
        part.write.parquet(os.path.join(landing, name))
        time.sleep(1.1)

    def stream():
        return st.clean_stream(trip_stream(spark, os.path.join(landing, "*"), "*.parquet", max_files_per_trigger=1))

    dedup_out = os.path.join(work, "dedup")
    st.run_available(st.stream_dedup(stream()).writeStream.format("parquet"), os.path.join(work, "cp-dedup"), dedup_out)
    got = spark.read.parquet(dedup_out)
    assert got.count() == got.select("trip_id").distinct().count()
    assert got.count() == clean.select("trip_id").distinct().count()

    windows_out = os.path.join(work, "windows")
    st.run_available(st.hourly_windows(stream()).writeStream.format("parquet"), os.path.join(work, "cp-windows"), windows_out)
    counted = spark.read.parquet(windows_out).agg(F.sum("total_trips")).first()[0]
    emitted = spark.read.parquet(windows_out).select("window_start")
    starts = clean.select(F.window("pickup_ts", "1 hour").start.alias("window_start"))
    on_time = starts.join(emitted, "window_start", "left_semi").count()
    # The re-landed rows arrive two months behind the watermark: not counted again.
    assert counted == on_time
