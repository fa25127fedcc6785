"""Tables landed in several part files give the same figures as one file."""

import pytest
from pyspark.sql import functions as F

from strata.plans import batch
from strata.session import pin_utc
from strata.streaming.sources import TRIP_SCHEMA


@pytest.fixture(scope="module")
def split(spark, tmp_path_factory):
    """Sixty trips, all of them in both of two part files, and three zones."""
    pin_utc(spark)
    folder = str(tmp_path_factory.mktemp("split"))
    given = {
        "trip_id": "id",
        "tpep_pickup_datetime": "timestamp_ntz'2024-01-05 00:10:00' + make_interval(0, 0, 0, 0, id)",
        "tpep_dropoff_datetime": "timestamp_ntz'2024-01-05 00:30:00' + make_interval(0, 0, 0, 0, id)",
        "trip_distance": "id % 9 + 1",
        "fare_amount": "IF(id < 5, 0, IF(id = 7, 400, id % 9 + 5))",
        "PULocationID": "id % 3",
    }
    names = [c.split() for c in TRIP_SCHEMA.split(", ")]
    trips = spark.range(60).select(*[F.expr(given.get(n, "1")).cast(kind).alias(n) for n, kind in names])
    for _ in range(2):
        trips.coalesce(1).write.mode("append").parquet(f"{folder}/trip_records.parquet")
    zones = spark.range(3).selectExpr("CAST(id AS int) AS LocationID", "'B' AS Borough", "'Z' AS Zone", "'S' AS service_zone")
    zones.write.parquet(f"{folder}/zone_lookup.parquet")
    return folder


def test_full_run_counts_copies_in_two_files_once(spark, split):
    sizes = {r["table_name"]: r["row_count"] for r in batch.medallion_full_run(spark, split).collect()}
    assert (sizes["trips_raw"], sizes["trips_clean"], sizes["trips_rejected"], sizes["outliers"]) == (120, 55, 10, 1)


def test_kept_figures_count_copies_in_two_files_once(spark, split):
    found = {(r["stage"], r["figure"]): r["value"] for r in batch.run_figures_report(spark, split).collect()}
    assert (found["cleaning", "clean_rows"], found["cleaning", "retained_pct"], found["validation", "tables_failed"]) == (55, 45.83, 0)


def test_expected_counts_hold_for_copies_in_two_files(spark, split):
    rows = batch.table_count_validation(spark, split).collect()
    assert len(rows) == 7 and all(r["ok"] for r in rows)
    assert {r["actual"] for r in rows if r["table_name"] == "trips_clean"} == {55}
