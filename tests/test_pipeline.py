"""The layer pipeline end to end: seven tables, reruns, validation, merges."""

import os

import pytest
from pyspark.sql import functions as F

from strata.operators import quality, reports, upsert
from strata.operators.validate import ValidationError, validate_row_counts
from strata.plans import batch, pipeline
from strata.session import fresh_dir
from strata.sources.layers import Layers, layer_tables


@pytest.fixture(scope="module")
def run(spark, sf001):
    cfg = pipeline.PipelineConfig(
        landing=os.path.join(sf001, "trip_records*.parquet"),
        zones=os.path.join(sf001, "zone_lookup.parquet"),
        zones_format="parquet",
        layers=Layers("strata_pipeline_test", fresh_dir(spark, "pipeline-test")),
    )
    result = {r["table_name"]: r["row_count"] for r in pipeline.run_pipeline(spark, cfg).collect()}
    return cfg, result


def test_seven_tables_with_independent_counts(spark, sf001, run):
    cfg, result = run
    expected = batch.independent_counts(spark, sf001, cfg.stats["fences"])
    assert result == expected
    assert cfg.stats["raw_rows"] == result["trips_raw"]
    assert cfg.stats["clean_rows"] == result["trips_clean"]


def test_clean_table_is_partitioned_by_date(spark, run):
    cfg, result = run
    path = cfg.layers.path("silver", "trips_clean")
    dates = [d for d in os.listdir(path) if d.startswith("pickup_date=")]
    distinct = pipeline.read_clean(spark, cfg.layers).select("pickup_date").distinct().count()
    assert len(dates) == distinct


def test_rerun_leaves_the_same_rows(spark, run):
    cfg, result = run
    before = sorted(tuple(r) for r in cfg.layers.read(spark, "gold", "trips_by_hour").collect())
    again = {r["table_name"]: r["row_count"] for r in pipeline.run_pipeline(spark, cfg).collect()}
    assert again == result
    after = sorted(tuple(r) for r in cfg.layers.read(spark, "gold", "trips_by_hour").collect())
    assert before == after


def test_catalog_lists_seven_lower_case_tables(spark, run):
    cfg, _ = run
    rows = sorted(tuple(r) for r in layer_tables(spark, cfg.layers).collect())
    assert rows == sorted((layer, table) for layer, table in pipeline.PIPELINE_TABLES)


def test_wrong_expectation_reports_every_table_then_fails(spark, run):
    cfg, result = run
    expected = dict(result)
    expected["trips_clean"] += 1
    expected["no_such_table"] = 5
    rows = {r["table_name"]: r for r in validate_row_counts(spark, expected, pipeline.table_reader(spark, cfg.layers)).collect()}
    assert len(rows) == len(expected)
    assert rows["no_such_table"]["actual"] is None and not rows["no_such_table"]["ok"]
    assert not rows["trips_clean"]["ok"] and rows["trips_raw"]["ok"]
    with pytest.raises(ValidationError, match="no_such_table, trips_clean"):
        pipeline.validate(spark, cfg.layers, expected)


def test_zone_key_check_stops_before_demand_tables(spark, sf001):
    layers = Layers("strata_zonecheck", fresh_dir(spark, "zone-check"))
    layers.create(spark)
    with pytest.raises(ValueError, match="150"):
        pipeline.report_tables(spark, batch.clean(spark, sf001), batch.zones(spark, sf001), layers, check_zone_keys=True)
    assert not layers.exists(spark, "gold", "demand_by_zone")


def test_upsert_is_idempotent_and_refresh_equals_rebuild(spark, sf001):
    layers = batch._clean_layers(spark, sf001, "upsert-test")
    latest = upsert.latest_by_key(batch.corrections(spark, sf001))
    batch.merge_corrections(spark, layers, latest)
    once = sorted(tuple(r) for r in pipeline.read_clean(spark, layers).collect())
    batch.merge_corrections(spark, layers, latest)
    twice = sorted(tuple(r) for r in pipeline.read_clean(spark, layers).collect())
    assert once == twice

    merged = pipeline.read_clean(spark, layers)
    _, refreshed = batch.refresh_reports(spark, sf001)
    assert sorted(map(tuple, refreshed["trips_by_hour"].collect())) == sorted(map(tuple, reports.trips_by_hour(merged).collect()))
    assert sorted(map(tuple, refreshed["fare_by_distance"].collect())) == sorted(map(tuple, reports.fare_by_distance(merged).collect()))
    full_zone = reports.demand_by_zone(merged, batch.zones(spark, sf001))
    assert sorted(map(repr, refreshed["demand_by_zone"].collect())) == sorted(map(repr, full_zone.collect()))


def test_merge_leaves_the_files_of_other_dates(spark, sf001):
    layers = batch._clean_layers(spark, sf001, "one-date-merge")
    before = pipeline.read_clean(spark, layers)
    files = {f for f in before.inputFiles() if "2024-02-10" not in f}
    revised = before.filter("pickup_date = DATE'2024-02-10'").limit(3).select(*batch.trips(spark, sf001).columns)
    ids = [r["trip_id"] for r in revised.collect()]
    latest = spark.createDataFrame(revised.withColumn("fare_amount", F.lit(41.25)).collect(), revised.schema)
    rows = before.count()
    batch.merge_corrections(spark, layers, latest)
    after = pipeline.read_clean(spark, layers)
    assert {f for f in after.inputFiles() if "2024-02-10" not in f} == files
    assert after.count() == rows
    assert [r["fare_amount"] for r in after.filter(F.col("trip_id").isin(ids)).collect()] == [41.25] * 3


def test_merge_takes_latest_revision_and_drops_failing_ones(spark):
    # Made-up trips and corrections covering replace, remove, insert and ignore.
    schema = "trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, fare_amount double"
    import datetime as dt

    t0, t1 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10, 10)
    target = quality.clean_trips(spark.createDataFrame([(1, t0, t1, 1.0, 10.0), (2, t0, t1, 1.0, 11.0), (3, t0, t1, 1.0, 12.0)], schema))
    corr_schema = "correction_id bigint, trip_id bigint, corrected_at timestamp_ntz, " + schema.split(", ", 1)[1]
    later = dt.datetime(2024, 2, 1)
    corr = spark.createDataFrame(
        [
            (10, 1, later, t0, t1, 1.0, 20.0),
            (11, 1, later, t0, t1, 1.0, 21.0),
            (12, 2, later, t0, t1, 1.0, -1.0),
            (13, 4, later, t0, t1, 2.0, 30.0),
            (14, 5, later, t0, t1, 2.0, 900.0),
        ],
        corr_schema,
    )
    latest = upsert.latest_by_key(corr)
    merged = {r["trip_id"]: r["fare_amount"] for r in upsert.merge_revisions(target, latest).collect()}
    assert merged == {1: 21.0, 3: 12.0, 4: 30.0}
    summary = {r["action"]: r["trips"] for r in upsert.change_summary(target, latest).collect()}
    assert summary == {"updated": 1, "unchanged": 0, "removed": 1, "inserted": 1, "ignored": 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_pass_rollup_equals_separate_reports(spark, data_root, folder):
    from strata.operators import outliers

    path = os.path.join(data_root, folder)
    clean = batch.clean(spark, path)
    zones = batch.zones(spark, path)
    rollup = reports.gold_rollup(clean)
    pairs = [
        (reports.trips_by_hour_from(rollup), reports.trips_by_hour(clean)),
        (reports.fare_by_distance_from(rollup), reports.fare_by_distance(clean)),
        (reports.demand_by_zone_from(rollup, zones), reports.demand_by_zone(clean, zones)),
        (reports.fare_quartiles_from(rollup), outliers.exact_quartiles(clean)),
    ]
    for one_pass, separate in pairs:
        assert [tuple(r) for r in one_pass.collect()] == [tuple(r) for r in separate.collect()]


def test_outlier_figures_share_the_run_fences(spark, run):
    from strata.operators import outliers

    cfg, result = run
    kpis = cfg.stats["outlier_kpis"]
    assert kpis["outlier_count"] == result["outliers"]
    silver = pipeline.read_clean(spark, cfg.layers)
    again = outliers.outlier_kpis(outliers.iqr_outliers(silver, cfg.stats["fences"])).first().asDict()
    assert again == kpis


RERUN = """
import json, sys
from strata.session import build_session
from strata.plans import pipeline
from strata.sources.layers import Layers
spark = build_session()
sf, root = sys.argv[1], sys.argv[2]
cfg = pipeline.PipelineConfig(landing=sf + "/trip_records*.parquet", zones=sf + "/zone_lookup.parquet",
                              zones_format="parquet", layers=Layers("strata_rerun", root), clean_buckets=4)
counts = {r.table_name: r.row_count for r in pipeline.run_pipeline(spark, cfg).collect()}
clean = sorted(map(list, pipeline.read_clean(spark, cfg.layers).select("trip_id", "fare_amount").collect()))
print(json.dumps({"counts": counts, "clean": clean}))
"""


CATALOG = """
import json, sys
from strata.session import build_session
from strata.plans import pipeline
from strata.sources.layers import Layers, layer_tables
spark = build_session()
layers = Layers("strata_rerun", sys.argv[1])
pipeline.register_tables(spark, layers)
tables = [list(r) for r in layer_tables(spark, layers).collect()]
print(json.dumps({"tables": tables, "clean_rows": spark.table(layers.name("silver", "trips_clean")).count()}))
"""


def test_rerun_in_a_new_session_leaves_the_same_tables(spark, sf001):
    import json
    import subprocess
    import sys

    root = os.path.join(fresh_dir(spark, "rerun-test"), "warehouse")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    runs = []
    for _ in range(2):
        out = subprocess.run(
            [sys.executable, "-c", RERUN, sf001, root], capture_output=True, text=True, timeout=600, cwd=repo,
            env={**os.environ, "PYTHONPATH": repo},
        )
        assert out.returncode == 0, out.stderr[-2000:]
        runs.append(json.loads(out.stdout.strip().splitlines()[-1]))
    assert runs[0] == runs[1]
    assert runs[0]["counts"]["trips_clean"] == len(runs[0]["clean"])

    listing = subprocess.run(
        [sys.executable, "-c", CATALOG, root], capture_output=True, text=True, timeout=600, cwd=repo,
        env={**os.environ, "PYTHONPATH": repo},
    )
    assert listing.returncode == 0, listing.stderr[-2000:]
    listed = json.loads(listing.stdout.strip().splitlines()[-1])
    assert sorted(map(tuple, listed["tables"])) == sorted(pipeline.PIPELINE_TABLES)
    assert listed["clean_rows"] == runs[0]["counts"]["trips_clean"]


def test_pipeline_over_split_landing_files_and_csv_lookup(spark, sf001, run):
    from pyspark.sql import functions as F

    _, single_file = run
    work = fresh_dir(spark, "landing-test")
    trips = batch.trips(spark, sf001)
    for r in range(3):
        trips.filter(F.pmod("trip_id", F.lit(3)) == r).write.parquet(os.path.join(work, "landing", f"part{r}.parquet"))
    zones_csv = os.path.join(work, "zones")
    batch.zones(spark, sf001).write.option("header", "true").option("quoteAll", "true").csv(zones_csv)
    cfg = pipeline.PipelineConfig(
        landing=os.path.join(work, "landing", "*.parquet"),
        zones=zones_csv,
        zones_format="csv",
        layers=Layers("strata_split_landing", os.path.join(work, "tables")),
    )
    counts = {r["table_name"]: r["row_count"] for r in pipeline.run_pipeline(spark, cfg).collect()}
    assert counts == single_file
    raw = cfg.layers.read(spark, "bronze", "trips_raw")
    per_file = {r[0]: r[1] for r in raw.groupBy(F.regexp_extract("_source_file", r"(part\d)\.parquet", 1)).count().collect()}
    assert sorted(per_file) == ["part0", "part1", "part2"] and sum(per_file.values()) == trips.count()
