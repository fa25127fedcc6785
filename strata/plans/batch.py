"""Batch jobs over a folder of landed tables.

Each job takes a session and a folder holding ``trip_records.parquet``,
``trip_corrections.parquet``, ``zone_lookup.parquet``,
``vehicle_positions.parquet``, ``stop_schedule.parquet`` and
``arrival_updates.parquet``, and returns a DataFrame. Jobs that write
tables put them in a new folder under the session's shared checkpoint root
and return what they read back.

Clean trips here come straight from ``trip_records``, whose equal
``trip_id`` values mark full copies, so repeats are dropped by ``trip_id``:
the same rows as a full-row de-duplication, with one hashed column and only
the columns each report needs in the shuffle.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import enrich, forecast, outliers, profile, punctuality, quality, refresh, reports, upsert, vehicles
from strata.operators.derive import TYPED_COLUMNS, typed_trips
from strata.operators.outliers import Fences
from strata.plans import pipeline
from strata.session import fresh_dir, pin_utc, scoped_conf, shared_root
from strata.sources.figures import read_figures
from strata.sources.files import read_table
from strata.sources.layers import Layers, layer_tables

TRIP_KEY = "trip_id"

log = logging.getLogger("strata.batch")


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed trip feed, as one table (session pinned to UTC)."""
    pin_utc(spark)
    return read_table(spark, data_dir, "trip_records")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup."""
    return read_table(spark, data_dir, "zone_lookup")


def corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later revisions and late inserts of trips."""
    return read_table(spark, data_dir, "trip_corrections")


def vehicle_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed transit vehicle reports (session pinned to UTC)."""
    pin_utc(spark)
    return read_table(spark, data_dir, "vehicle_positions")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips for aggregates: repeats dropped by trip_id, so only the
    columns a report reads travel through the shuffle."""
    return quality.clean_trips(trips(spark, data_dir), key=TRIP_KEY)


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips for whole-row outputs: a full-row distinct, which Spark
    runs as a keys-only hash aggregate (a key with per-column ``first``
    values would fall back to a sort-based aggregate on string columns)."""
    return quality.clean_trips(trips(spark, data_dir))


def new_layers(spark: SparkSession, label: str) -> Layers:
    """A fresh set of layer namespaces and folders under the shared root."""
    return Layers(prefix=f"strata_{uuid.uuid4().hex[:10]}", root=fresh_dir(spark, label))


def fences(spark: SparkSession, data_dir: str) -> Fences:
    """The run's one fence pair over clean fares, as the pipeline computes it
    (exact quartiles over cent values), so the outlier reports agree with the
    stored outlier table."""
    return Fences.of(reports.fare_quartiles(clean(spark, data_dir)))


# Layer jobs -----------------------------------------------------------------


def raw_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the trip file(s) as the raw table with lineage and read it back."""
    layers = new_layers(spark, "ingest")
    pipeline.ingest_files(spark, os.path.join(data_dir, "trip_records*.parquet"), layers)
    return layers.read(spark, "bronze", "trips_raw")


def trip_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean and rejected tables from trip_records; return the clean table."""
    layers = new_layers(spark, "cleaning")
    layers.create(spark)
    pipeline.clean_table(spark, trips(spark, data_dir), layers)
    return pipeline.read_clean(spark, layers)


def trip_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four reporting tables from clean trips; return their row counts."""
    layers = new_layers(spark, "reporting")
    layers.create(spark)
    rows, _ = pipeline.report_tables(spark, clean_rows(spark, data_dir), zones(spark, data_dir), layers)
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _pipeline_config(spark: SparkSession, data_dir: str, label: str) -> pipeline.PipelineConfig:
    return pipeline.PipelineConfig(
        landing=os.path.join(data_dir, "trip_records*.parquet"),
        zones=os.path.join(data_dir, "zone_lookup.parquet"),
        zones_format="parquet",
        layers=new_layers(spark, label),
    )


def independent_counts(spark: SparkSession, data_dir: str, fence_pair: Fences) -> dict[str, int]:
    """Expected table sizes computed without the pipeline's tables.

    Every count comes from the lazy operators over the landed file; the
    outlier count uses the run's own fence pair.
    """
    raw = trips(spark, data_dir)
    c = clean(spark, data_dir)
    z = zones(spark, data_dir)
    recon, hours, zone_rows, buckets, outlier_rows = pipeline.run_together(
        lambda: quality.reconcile(raw, key=TRIP_KEY).first(),
        lambda: reports.trips_by_hour(c).count(),
        lambda: reports.demand_by_zone(c, z).count(),
        lambda: reports.fare_by_distance(c).count(),
        lambda: outliers.iqr_outliers(c, fence_pair).count(),
    )
    return {
        "trips_raw": recon["raw_rows"],
        "trips_clean": recon["clean_rows"],
        "trips_rejected": recon["rejected_rows"],
        "trips_by_hour": hours,
        "demand_by_zone": zone_rows,
        "fare_by_distance": buckets,
        "outliers": outlier_rows,
    }


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, cleaning and reporting, then validate against independent counts."""
    cfg = _pipeline_config(spark, data_dir, "medallion")
    result = pipeline.run_pipeline(spark, cfg)
    expected = independent_counts(spark, data_dir, cfg.stats["fences"])
    pipeline.validate(spark, cfg.layers, expected, cfg.run)
    return result


# The figures that a completed run always states, by stage.
HEADLINES = {
    "ingest": ("rows_read", "rows_written"),
    "cleaning": ("raw_rows", "clean_rows", "rejected_rows", "retained_pct"),
    "reporting": ("trips_by_hour", "demand_by_zone", "fare_by_distance"),
    "validation": ("tables_checked", "tables_failed"),
}


def run_figures_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline and return the headline figures of its kept report.

    The report itself also states quartiles, fences, outliers and the expected
    and actual count of each table, and stays readable if the run fails.
    """
    cfg = _pipeline_config(spark, data_dir, "figures")
    pipeline.run_pipeline(spark, cfg)
    pipeline.validate(spark, cfg.layers, independent_counts(spark, data_dir, cfg.stats["fences"]), cfg.run)
    stated = read_figures(spark, cfg.layers.root, cfg.run)
    headline = [F.struct(F.lit(s).alias("stage"), F.lit(f).alias("figure")) for s, names in HEADLINES.items() for f in names]
    return stated.filter(F.struct("stage", "figure").isin(headline)).select("stage", "figure", "value")


def table_count_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a fresh run's seven tables against independently computed counts."""
    cfg = _pipeline_config(spark, data_dir, "validation")
    pipeline.run_pipeline(spark, cfg)
    expected = independent_counts(spark, data_dir, cfg.stats["fences"])
    return pipeline.validate(spark, cfg.layers, expected, cfg.run)


def layer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline, then list the tables of the three layer namespaces."""
    cfg = _pipeline_config(spark, data_dir, "catalog")
    pipeline.run_pipeline(spark, cfg)
    return layer_tables(spark, cfg.layers)


# Merges ---------------------------------------------------------------------


def report_groups() -> dict[str, dict]:
    """Grouping columns of the three refreshable reports."""
    return {
        "trips_by_hour": {"pickup_hour": reports.pickup_hour()},
        "demand_by_zone": {"PULocationID": F.col("PULocationID")},
        "fare_by_distance": {"distance_bucket": F.floor("trip_distance").cast("bigint")},
    }


def merge_corrections(spark: SparkSession, layers: Layers, latest: DataFrame, before_merge=None) -> DataFrame:
    """Merge the latest corrections into ``silver.trips_clean`` and return the changed keys.

    Only the dates that hold an old or a new version of a revised trip are
    written; the files of other dates stay. The merged dates are staged in
    ``trips_clean_staged`` first, because a table cannot be replaced by a job
    that still reads it. The old rows of revised trips are kept in
    ``trips_clean_replaced`` for incremental consumers. ``before_merge`` is
    called with the pre-merge table. Running the merge again with the same
    corrections, also after a stop midway, leaves the same rows.
    """
    before = pipeline.read_clean(spark, layers)
    keys = latest.select(TRIP_KEY).distinct()
    if before_merge is not None:
        before_merge(before)
    # Shuffle the revisions into exactly the clean table's buckets, so the
    # clean table itself is read bucket by bucket without a shuffle.
    buckets = layers.buckets(spark, "silver", "trips_clean")
    settings = {"spark.sql.shuffle.partitions": str(buckets)} if buckets else {}
    layout = (TRIP_KEY, buckets) if buckets else None
    with scoped_conf(spark, settings):
        revised = before.join(keys.hint("shuffle_hash"), TRIP_KEY, "left_semi") if buckets else upsert.rows_with_key(before, keys)
        layers.write(revised, "silver", "trips_clean_replaced")
        old = layers.read(spark, "silver", "trips_clean_replaced").select("pickup_date")
        new = upsert.revised_rows(latest, [c for c in before.columns if c not in TYPED_COLUMNS]).select("pickup_date")
        dates = [r["pickup_date"] for r in old.union(new).distinct().collect()]
        merged = upsert.merge_revisions(before.filter(F.col("pickup_date").isin(dates)), latest, by=None if buckets else "pickup_date")
        layers.write(merged, "silver", "trips_clean_staged", partition_by="pickup_date", bucket=layout, gather=False)
    layers.replace_partitions(spark, "silver", "trips_clean_staged", "trips_clean", "pickup_date", dates)
    return keys


def _clean_layers(spark: SparkSession, data_dir: str, label: str) -> Layers:
    layers = new_layers(spark, label)
    layers.create(spark)
    rows = quality.clean_trips_by_date(trips(spark, data_dir))
    layers.write(rows, "silver", "trips_clean", partition_by="pickup_date", gather=False)
    return layers


def trip_correction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips after merging each trip's latest correction."""
    layers = _clean_layers(spark, data_dir, "upsert")
    merge_corrections(spark, layers, upsert.latest_by_key(corrections(spark, data_dir)))
    return pipeline.read_clean(spark, layers)


def incremental_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the hourly, zone and distance reports after the merge and
    return the refreshed hourly report as stored."""
    layers, refreshed = refresh_reports(spark, data_dir)
    pipeline.run_together(*[lambda n=n, df=df: layers.write(df, "gold", n) for n, df in refreshed.items()])
    return reports.sort_small(layers.read(spark, "gold", "trips_by_hour"), "pickup_hour")


def refresh_reports(spark: SparkSession, data_dir: str) -> tuple[Layers, dict[str, DataFrame]]:
    """Refresh the hourly, zone and distance reports after a merge.

    Before the merge each report's additive state (trips and fare cents per
    group) is stored in the gold layer. After it, each state is updated with
    the replaced rows (subtracted) and the accepted revisions (added), so the
    merged table is not read again, and the reports are derived from the
    updated states.
    """
    layers = _clean_layers(spark, data_dir, "refresh")

    def store_states(before: DataFrame) -> None:
        for name, groups in report_groups().items():
            layers.write(refresh.additive_state(before, groups), "gold", f"{name}_state")

    latest = upsert.latest_by_key(corrections(spark, data_dir))
    merge_corrections(spark, layers, latest, store_states)
    added = upsert.revised_rows(latest, trips(spark, data_dir).columns)
    replaced = layers.read(spark, "silver", "trips_clean_replaced")
    out = {}
    for name, groups in report_groups().items():
        state = layers.read(spark, "gold", f"{name}_state")
        new_state = refresh.refreshed_state(state, replaced, added, groups)
        out[name] = refresh.report_from_state(new_state, list(groups))
    out["trips_by_hour"] = out["trips_by_hour"].orderBy("pickup_hour")
    out["fare_by_distance"] = out["fare_by_distance"].select("distance_bucket", "avg_fare", "total_trips")
    zone_counts = out["demand_by_zone"].select("PULocationID", "total_trips")
    joined = enrich.enrich_left(zone_counts, zones(spark, data_dir), "PULocationID", "LocationID", ["Zone", "Borough"])
    out["demand_by_zone"] = joined.select("PULocationID", "Zone", "Borough", "total_trips")
    return layers, out


def upsert_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge of the latest corrections: distinct trips per kind of change."""
    latest = upsert.latest_by_key(corrections(spark, data_dir))
    return upsert.change_summary(clean_rows(spark, data_dir), latest)


def trip_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every trip with the time it was valid, for audits as of any instant."""
    return upsert.revision_history(trips(spark, data_dir), corrections(spark, data_dir))


# Typing and quality -----------------------------------------------------------


def typed_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip with instant-typed times, pickup date and duration in minutes."""
    return typed_trips(trips(spark, data_dir))


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips breaking a cleaning rule, each labelled with the first rule broken."""
    return quality.rejected_trips(trips(spark, data_dir))


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, clean and rejected row counts and the share of raw rows kept as clean."""
    return quality.retention_summary(trips(spark, data_dir), key=TRIP_KEY)


def rejection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per rejection reason, largest first."""
    return quality.rejection_breakdown(quality.rejected_trips(trips(spark, data_dir)))


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row accounted for as clean, rejected, duplicate or unevaluable."""
    return quality.reconcile(trips(spark, data_dir), key=TRIP_KEY)


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that occur more than once, with their number of copies."""
    return quality.duplicate_groups(trips(spark, data_dir), TRIP_KEY, key_marks_copies=True)


def rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each successive rule set changes kept rows, distance buckets and the largest fare."""
    return quality.rule_impact(trips(spark, data_dir), key=TRIP_KEY)


def incomplete_trip_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with never-null flags for doubtful passenger and rate-code fields."""
    return quality.flag_incomplete(clean_rows(spark, data_dir))


def monthly_rejection_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per pickup month and reason, to see when problems started."""
    return reports.monthly_rejections(quality.rejected_trips(trips(spark, data_dir)))


# Reports ----------------------------------------------------------------------


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips and exact mean fare per hour of day."""
    return reports.trips_by_hour(clean(spark, data_dir))


def demand_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per pickup zone with zone name and borough, unmatched zones kept."""
    return reports.demand_by_zone(clean(spark, data_dir), zones(spark, data_dir))


def dropoff_demand_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per drop-off zone with zone name and borough, unmatched zones kept."""
    return reports.demand_by_zone(clean(spark, data_dir), zones(spark, data_dir), key="DOLocationID")


def fare_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean fare and trips per whole-mile distance bucket."""
    return reports.fare_by_distance(clean(spark, data_dir))


def top_zones(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k busiest pickup zones with their rank, name and borough."""
    return reports.top_zones(clean(spark, data_dir), zones(spark, data_dir), k)


def hour_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest, the quietest and the highest-fare hour of day."""
    return reports.hour_extremes(trips_by_hour(spark, data_dir))


def top_zone_rank_by_borough(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """How many of the top k zones each borough holds, and its best rank."""
    return reports.zone_rank_by_borough(top_zones(spark, data_dir, k))


def fare_plateau(spark: SparkSession, data_dir: str, tolerance: float = 1.0) -> DataFrame:
    """Change in mean fare between neighbouring distance buckets, flagging flat stretches."""
    return reports.fare_plateau(fare_by_distance(spark, data_dir), tolerance)


def sparse_distance_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance buckets too small to trust, and the share of trips in the core range."""
    return reports.sparse_buckets(fare_by_distance(spark, data_dir))


def date_range_hourly(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2024, 2, 1),
    end: dt.date = dt.date(2024, 2, 29),
) -> DataFrame:
    """Write clean trips partitioned by date, then report a date range read
    through partition pruning."""
    layers = new_layers(spark, "date-range")
    layers.create(spark)
    layers.write(clean_rows(spark, data_dir), "silver", "trips_clean", partition_by="pickup_date")
    stored = spark.read.parquet(layers.path("silver", "trips_clean"))
    return reports.date_range_hourly(stored, start, end)


def zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips and exact mean fare per pickup zone and hour of day."""
    return reports.zone_hour_demand(clean(spark, data_dir))


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date: trips, fare revenue, mean fare, mean distance and duration."""
    return reports.daily_summary(clean(spark, data_dir))


def borough_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per pickup borough."""
    return reports.borough_demand(clean(spark, data_dir), zones(spark, data_dir))


def od_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips, mean fare and distance per pickup and drop-off zone pair."""
    return reports.od_flows(clean(spark, data_dir))


def unmatched_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips whose pickup zone has no lookup entry."""
    return reports.unmatched_zones(clean(spark, data_dir), zones(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment type: trips, fare and tip totals and tips as a share of fares."""
    return reports.payment_mix(clean(spark, data_dir))


def flat_rate_share(spark: SparkSession, data_dir: str, rate_code: int = 2) -> DataFrame:
    """Per pickup zone: the share of clean trips billed at the airport flat rate."""
    return reports.flat_rate_share(clean(spark, data_dir), rate_code)


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, start: dt.datetime = dt.datetime(2024, 3, 25), weeks: int = 12
) -> DataFrame:
    """Hourly pickups per zone for the week from ``start``, forecast from the weeks before."""
    begin, end = start - dt.timedelta(weeks=weeks), start + dt.timedelta(weeks=1)
    hourly = forecast.hourly_pickups(clean(spark, data_dir), begin, end)
    shared_root(spark)
    return forecast.zone_forecast(hourly.checkpoint(), start, weeks)


def vendor_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter vendor: raw rows, rejected rows and the rejected share."""
    return reports.vendor_rejection_rate(typed_trips(trips(spark, data_dir)))


def fare_component_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor and payment type: raw trips whose total differs from the sum of its charges."""
    return quality.amount_mismatches(trips(spark, data_dir))


def hourly_fare_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median fare per pickup hour."""
    return reports.hourly_fare_median(clean(spark, data_dir))


def long_distance_count(spark: SparkSession, data_dir: str, threshold: float = 50.0) -> DataFrame:
    """Clean trips longer than a distance threshold."""
    return profile.threshold_count(clean(spark, data_dir), "trip_distance", threshold)


def fare_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and smallest clean fare."""
    return profile.value_range(clean(spark, data_dir), "fare_amount")


# Outliers ---------------------------------------------------------------------


def fare_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare quartiles (sketch) and the interquartile fences."""
    return outliers.iqr_bounds(clean(spark, data_dir))


def exact_fare_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact fare quartiles and the interquartile fences."""
    return reports.fare_quartiles(clean(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole clean trips whose fare lies strictly outside the fences."""
    return outliers.iqr_outliers(clean_rows(spark, data_dir), fences(spark, data_dir))


def outlier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of clean trips outside the fare fences."""
    return outliers.outlier_share(clean(spark, data_dir), fences(spark, data_dir))


def outlier_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard figures for fare outliers: count, mean fare and revenue."""
    return outliers.outlier_kpis(outliers.iqr_outliers(clean(spark, data_dir), fences(spark, data_dir)))


def outlier_breakdown_by_ratecode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outliers per rate code, to separate flat-rate airport trips from real anomalies."""
    return outliers.outlier_breakdown(clean(spark, data_dir), fences(spark, data_dir))


def segmented_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare outliers judged against fences computed per rate code."""
    return outliers.segmented_outliers(clean(spark, data_dir))


# Profiling --------------------------------------------------------------------


def trip_profiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw trips: returns the figures (shape, nulls, pickup range,
    anomalies) and logs the per-column statistics, one line per column."""
    raw = trips(spark, data_dir)
    for r in profile.profile_describe(raw).collect():
        log.info("column %s: %s", r["column_name"], {k: v for k, v in r.asDict().items() if k != "column_name"})
    return profile.profile_report(raw)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and each column's name and type."""
    return profile.profile_shape(trips(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the raw trips, in one pass."""
    return profile.profile_nulls(trips(spark, data_dir))


def column_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of each numeric and string column."""
    return profile.profile_describe(trips(spark, data_dir))


def pickup_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest raw pickup time."""
    return profile.profile_time_range(trips(spark, data_dir))


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four independent counts of suspicious raw rows before cleaning."""
    return profile.profile_anomalies(trips(spark, data_dir))


def anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of raw rows for seven overlapping quality checks."""
    return profile.anomaly_rates(trips(spark, data_dir))


def stray_date_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips picked up outside the period the data set covers."""
    return profile.stray_dates(trips(spark, data_dir))


def raw_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A handful of raw rows for inspection."""
    return profile.preview(trips(spark, data_dir), n)


def zone_key_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup ids that occur more than once (a join would multiply trips)."""
    return enrich.key_repeats(zones(spark, data_dir), "LocationID")


# Vehicle reports --------------------------------------------------------------


def vehicle_report_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write usable reports and the quarantine; return both, labelled."""
    layers = new_layers(spark, "vehicle-cleaning")
    layers.create(spark)
    labelled = vehicles.label_reports(vehicle_reports(spark, data_dir))
    pipeline.run_together(
        lambda: layers.write(labelled.filter(F.col("reject_reason").isNull()), "silver", "vehicle_reports"),
        lambda: layers.write(labelled.filter(F.col("reject_reason").isNotNull()), "silver", "vehicle_reports_quarantine"),
    )
    usable = layers.read(spark, "silver", "vehicle_reports")
    held = layers.read(spark, "silver", "vehicle_reports_quarantine")
    return usable.unionByName(held)


def late_vehicle_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: share of vehicle reports published more than five minutes late."""
    return vehicles.late_reports(vehicle_reports(spark, data_dir))


def route_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and hour: how many vehicles served it, and their reports."""
    return vehicles.route_service(vehicle_reports(spark, data_dir))


def approx_daily_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vehicles reporting per day."""
    return vehicles.daily_active_vehicles(vehicle_reports(spark, data_dir))


# Stop arrivals ----------------------------------------------------------------


def route_on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: the share of stop arrivals that were early, on time and late."""
    pin_utc(spark)
    schedule, updates = (read_table(spark, data_dir, t) for t in ("stop_schedule", "arrival_updates"))
    return punctuality.on_time_performance(schedule, updates)


def arrival_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far predicted arrivals were off, by how long before the arrival they were published."""
    pin_utc(spark)
    return punctuality.prediction_errors(read_table(spark, data_dir, "arrival_updates"))
