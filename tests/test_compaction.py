"""Compaction keeps every row, also when it stops midway."""

import pytest
from pyspark.sql import functions as F

from strata.operators import quality
from strata.plans import batch, compaction
from strata.session import fresh_dir
from strata.sources import replace
from strata.sources.layers import Layers
from tablecompare import assert_same_rows, rows_of


def scattered(spark, sf001, name):
    """The clean table of a few dates, in several files for each."""
    layers = Layers(f"compaction_{name}", fresh_dir(spark, f"compaction-{name}"))
    layers.create(spark)
    clean = quality.clean_trips(batch.trips(spark, sf001)).filter("pickup_date BETWEEN '2024-01-05' AND '2024-01-12'")
    for part in range(3):
        load = clean.filter(F.col("trip_id") % 3 == part).repartition(1)
        load.write.mode("append").partitionBy("pickup_date").parquet(layers.path("silver", "trips_clean"))
    return layers, rows_of(clean), clean.columns


def stored(spark, layers, columns):
    by_name = layers.read(spark, "silver", "trips_clean").select(*columns)
    return rows_of(by_name)


def test_files_are_merged_and_rows_stay(spark, sf001):
    layers, rows, columns = scattered(spark, sf001, "merge")
    found = compaction.compact(spark, layers).collect()
    assert len(found) == 8 and {r.files_after for r in found} == {1} and all(r.files_before >= 2 for r in found)
    assert sum(r.clean_rows for r in found) == len(rows)
    assert_same_rows(stored(spark, layers, columns), rows)
    assert_same_rows(rows_of(spark.read.parquet(layers.path("silver", "trips_clean")).select(*columns)), rows)
    files = set(layers.read(spark, "silver", "trips_clean").inputFiles())
    assert {(r.files_before, r.files_after) for r in compaction.compact(spark, layers).collect()} == {(1, 1)}
    assert set(layers.read(spark, "silver", "trips_clean").inputFiles()) == files


def test_large_dates_get_several_files(spark, sf001):
    layers, rows, columns = scattered(spark, sf001, "large")
    sizes = {r.pickup_date: r.bytes for r in compaction.files_by_date(spark.read.parquet(layers.path("silver", "trips_clean"))).collect()}
    target = max(sizes.values()) // 2 + 1
    for r in compaction.compact(spark, layers, target_bytes=target).collect():
        assert 1 <= r.files_after <= min(r.files_before, -(-sizes[r.pickup_date] // target))
    assert_same_rows(stored(spark, layers, columns), rows)


@pytest.mark.parametrize("step", ["_move_in", "scoped_conf"])
def test_table_is_whole_after_a_stop(spark, sf001, monkeypatch, step):
    layers, rows, columns = scattered(spark, sf001, step)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(replace, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            compaction.compact(spark, layers)
    assert_same_rows(stored(spark, layers, columns), rows)
    compaction.compact(spark, layers)
    assert_same_rows(stored(spark, layers, columns), rows)
    assert all(layers.root + "/silver" in f for f in layers.read(spark, "silver", "trips_clean").inputFiles())
