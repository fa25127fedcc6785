"""Sinks, layers and session helpers."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from strata.session import fresh_dir, scale_settings, scoped_conf, shared_root
from strata.sources import Layers, add_lineage, scan_csv, scan_parquet_glob


def test_overwrite_replaces_rows_and_schema(spark):
    layers = Layers("strata_sink_test", fresh_dir(spark, "sink-test"))
    layers.create(spark)
    layers.write(spark.createDataFrame([(1, "a")], "id int, name string"), "gold", "t")
    layers.write(spark.createDataFrame([(2.5,)], "score double"), "gold", "t")
    out = layers.read(spark, "gold", "t")
    assert out.columns == ["score"] and [r[0] for r in out.collect()] == [2.5]


def test_partitioned_overwrite_replaces_every_partition(spark):
    layers = Layers("strata_part_test", fresh_dir(spark, "part-test"))
    layers.create(spark)
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    layers.write(spark.createDataFrame([(1, d1), (2, d2)], "id int, pickup_date date"), "silver", "t", partition_by="pickup_date")
    layers.write(spark.createDataFrame([(3, d2)], "id int, pickup_date date"), "silver", "t", partition_by="pickup_date")
    out = layers.read(spark, "silver", "t", ["id", "pickup_date"])
    assert [tuple(r) for r in out.collect()] == [(3, d2)]
    assert not os.path.exists(os.path.join(layers.path("silver", "t"), "pickup_date=2024-01-01"))


def test_bucketed_table_records_its_buckets(spark):
    layers = Layers("strata_bucket_test", fresh_dir(spark, "bucket-test"))
    layers.create(spark)
    df = spark.range(100).select(F.col("id").alias("trip_id"), F.lit(dt.date(2024, 1, 1)).alias("pickup_date"))
    layers.write(df, "silver", "t", partition_by="pickup_date", bucket=("trip_id", 3))
    assert layers.buckets(spark, "silver", "t") == 3
    assert layers.read(spark, "silver", "t").count() == 100


def test_lineage_names_each_source_file(spark):
    folder = fresh_dir(spark, "lineage-test")
    spark.range(3).write.parquet(os.path.join(folder, "a.parquet"))
    spark.range(2).write.parquet(os.path.join(folder, "b.parquet"))
    raw = add_lineage(scan_parquet_glob(spark, os.path.join(folder, "*.parquet")), "label")
    rows = raw.groupBy(F.regexp_extract("_source_file", r"/(\w)\.parquet/", 1).alias("f")).count().collect()
    assert sorted(tuple(r) for r in rows) == [("a", 3), ("b", 2)]
    assert raw.select("_ingested_at").distinct().count() == 1
    assert raw.select("_source").distinct().first()[0] == "label"


def test_csv_keeps_spaces_case_and_empty_as_null(spark):
    folder = fresh_dir(spark, "csv-test")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "z.csv")
    # Made-up lookup rows with padding, accents and an empty field.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('LocationID,Borough,Zone\n1," Riverside ","Café Row"\n2,,"north"\n')
    rows = [tuple(r) for r in scan_csv(spark, path).orderBy("LocationID").collect()]
    assert rows == [(1, " Riverside ", "Café Row"), (2, None, "north")]


def test_scoped_conf_restores_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with scoped_conf(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_scale_settings_size_partitions_from_input():
    s = scale_settings(100 * 2**40, cores=4000)
    assert int(s["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 << 20)
    assert scale_settings(1, cores=8)["spark.sql.shuffle.partitions"] == "16"


def test_shared_root_comes_from_the_session(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    assert fresh_dir(spark, "x") != fresh_dir(spark, "x")


@pytest.mark.parametrize("buckets", [None, 4])
def test_replacing_dates_keeps_the_layout_and_other_files(spark, buckets):
    layers = Layers(f"strata_replace_test_{buckets}", fresh_dir(spark, "replace-test"))
    layers.create(spark)
    layout = ("trip_id", buckets) if buckets else None
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 4)]
    df = spark.range(200).select(
        F.col("id").alias("trip_id"), F.date_add(F.lit(days[0]), (F.col("id") % 3).cast("int")).alias("pickup_date")
    )
    layers.write(df, "silver", "final", partition_by="pickup_date", bucket=layout)

    def files():
        found = (os.path.join(at, f) for at, _, fs in os.walk(layers.path("silver", "final")) for f in fs)
        return {f for f in found if f.endswith(".parquet")}

    before = files()
    # The second day changes, the third loses all its rows and the fourth is new.
    moved = F.when(F.col("pickup_date") == days[2], F.lit(days[3])).otherwise(F.col("pickup_date"))
    staged = df.filter(F.col("pickup_date") != days[0]).select((F.col("trip_id") + 1000).alias("trip_id"), moved.alias("pickup_date"))
    layers.write(staged, "silver", "staged", partition_by="pickup_date", bucket=layout)
    layers.replace_partitions(spark, "silver", "staged", "final", "pickup_date", days[1:])
    assert layers.buckets(spark, "silver", "final") == buckets
    out = layers.read(spark, "silver", "final", ["trip_id", "pickup_date"])
    want = df.filter(F.col("pickup_date") == days[0]).union(staged)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, want.collect()))
    assert {f for f in before if "2024-01-01" in f} == {f for f in files() if "2024-01-01" in f}
    assert not any("2024-01-03" in f for f in files() & before)
    assert len(files()) <= (buckets or 1) * 3


def test_command_line_lists_and_runs_jobs(sf001):
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    listing = subprocess.run([sys.executable, "-m", "strata", "jobs"], capture_output=True, text=True, timeout=300, cwd=repo, env=env)
    assert listing.returncode == 0 and "trips_by_hour" in listing.stdout
    run = subprocess.run(
        [sys.executable, "-m", "strata", "job", "hour_extremes", "--data", sf001],
        capture_output=True, text=True, timeout=600, cwd=repo, env=env,
    )
    assert run.returncode == 0, run.stderr[-2000:]
    assert "busiest_hour" in run.stdout
    unknown = subprocess.run(
        [sys.executable, "-m", "strata", "job", "no_such_job", "--data", sf001],
        capture_output=True, text=True, timeout=600, cwd=repo, env=env,
    )
    assert unknown.returncode == 2
