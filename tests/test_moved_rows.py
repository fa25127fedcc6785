"""Loads and replacements move whole rows no more often than they must."""

import pytest
from pyspark.sql import functions as F

from strata.operators import quality, upsert
from strata.plans import pipeline
from strata.session import fresh_dir, pin_utc
from strata.sources import replace
from strata.sources.layers import Layers
from strata.sources.lineage import LINEAGE
from strata.streaming.sources import TRIP_SCHEMA


@pytest.fixture
def trips(spark):
    """Thirty trips, each of them twice, in three tasks."""
    pin_utc(spark)
    given = {
        "trip_id": "id % 30",
        "tpep_pickup_datetime": "timestamp_ntz'2024-01-05 00:10:00'",
        "tpep_dropoff_datetime": "timestamp_ntz'2024-01-05 00:30:00'",
    }
    names = [c.split() for c in TRIP_SCHEMA.split(", ")]
    return spark.range(0, 60, 1, 3).select(*[F.expr(given.get(n, "1")).cast(kind).alias(n) for n, kind in names])


def test_a_trips_origin_travels_as_a_number(trips):
    lined = trips.withColumns({c: F.concat(F.lit(c), F.spark_partition_id()) for c in LINEAGE})
    clean = quality.clean_trips(lined, key="trip_id", origin=LINEAGE)
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    assert "first(_source_file" not in plan and "__origin" in plan
    assert clean.count() == 30
    assert {r[0][:-1] for r in clean.select("_source_file").collect()} == {"_source_file"}


def test_replaced_partitions_are_dealt_to_tasks_once(spark):
    layers, dealt = Layers("moved_parts", fresh_dir(spark, "moved-parts")), []
    layers.create(spark)
    rows = spark.range(100).selectExpr("id", "id % 4 AS part")
    layers.put(rows, "silver", "t", ["part"])

    def arrange(df):
        dealt.append(df)
        return df.repartition("part")

    replace.replace_partitions(rows.selectExpr("id + 1 AS id", "part"), layers, "silver", "t", "part", arrange)
    stored = layers.read(spark, "silver", "t")
    assert len(dealt) == 1 and len(stored.inputFiles()) == 4
    assert stored.agg(F.count("id"), F.sum("id")).first()[:] == (100, 5050)


def test_a_merge_leaves_trips_without_a_revision_where_they_are(spark, trips):
    stored = quality.typed_trips(trips.filter("trip_id >= 0")).withColumn("extra", F.spark_partition_id().cast("double"))
    latest = trips.filter("trip_id IN (3, 4)").dropDuplicates(["trip_id"]).withColumn("fare_amount", F.when(F.col("trip_id") == 3, 7.0).otherwise(0.0))
    merged = upsert.merge_revisions(stored, latest, by="pickup_date").select("trip_id", "fare_amount", "extra", F.spark_partition_id().alias("at"))
    rows = merged.collect()
    assert sorted(r["trip_id"] for r in rows) == sorted([3, *[i for i in range(30) if i not in (3, 4)] * 2])
    assert [r["fare_amount"] for r in rows if r["trip_id"] == 3] == [7.0]
    # A row may share its bit with a revised one, and is moved then.
    assert sum(r["at"] != r["extra"] for r in rows) <= 3


def test_trips_that_come_once_are_shuffled_once(spark, trips):
    mixed = trips.union(trips.limit(5).withColumn("trip_id", F.col("trip_id") + 100)).union(trips.limit(1).withColumn("fare_amount", F.lit(2.0)))
    want = sorted(map(str, quality.clean_trips(mixed).collect()))
    assert sorted(map(str, quality.clean_trips_by_date(mixed).collect())) == want and len(want) == 36
    # Without an id, a hash of the row tells which rows may be copies.
    assert quality.clean_trips_by_date(mixed.drop("trip_id")).count() == quality.clean_trips(mixed.drop("trip_id")).count() == 2
    plan = quality.clean_trips_by_date(mixed)._jdf.queryExecution().optimizedPlan().toString()
    # The shuffle to the dates lies below the typed columns and above the search for repeats.
    assert plan.index("trip_duration_min") < plan.index("RebalancePartitions") < plan.index("Aggregate")


def test_a_full_run_gathers_each_date_before_typing_its_trips(spark, trips):
    layers = Layers("moved_clean", fresh_dir(spark, "moved-clean"))
    layers.create(spark)
    lined = trips.withColumns({c: F.concat(F.lit(c), F.spark_partition_id()) for c in LINEAGE})
    assert pipeline.clean_table(spark, lined, layers) == {"raw_rows": 60, "clean_rows": 30, "rejected_rows": 0}
    assert len(layers.read(spark, "silver", "trips_clean").inputFiles()) == 1
