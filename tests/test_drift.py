"""Files whose columns differ, joined in every order."""

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F

from strata.plans import batch, pipeline
from strata.session import fresh_dir
from strata.sources.drift import SchemaConflictError, joined_type, scan_drifting
from strata.sources.layers import Layers
from strata.streaming.sources import TRIP_SCHEMA
from tablecompare import assert_same_rows, rows_of

NAN = float("nan")
# Made-up files: schema and rows.
FILES = [
    ("id int, Fee double, day date", [(1, 0.5, dt.date(2024, 1, 1)), (2, NAN, None)]),
    ("ID bigint, fee float, day timestamp_ntz, new string", [(3, 1.5, dt.datetime(2024, 1, 2, 3), "x"), (None, None, None, None)]),
    ("fee double, id smallint", [(2.5, 4), (2.5, 4)]),
]


def landed(spark, files):
    folder = fresh_dir(spark, "drift-test")
    for n, (schema, rows) in enumerate(files):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{n}.parquet"))
    return folder


def test_any_order_of_files_gives_the_same_table(spark):
    found = [scan_drifting(spark, landed(spark, order), "id int") for order in itertools.permutations(FILES)]
    assert {tuple(df.dtypes) for df in found} == {
        (("id", "int"), ("day", "timestamp_ntz"), ("fee", "double"), ("new", "string"))
    }
    midnight, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2, 3)
    want = sorted([(1, midnight, 0.5, None), (2, None, NAN, None), (3, later, 1.5, "x"), (None, None, None, None)] + [(4, None, 2.5, None)] * 2, key=repr)
    for df in found:
        assert_same_rows(sorted((tuple(r) for r in df.collect()), key=repr), want)


def test_declared_type_gives_way_to_values_that_do_not_fit(spark):
    big = ("id bigint", [(1 << 40,)])
    assert scan_drifting(spark, landed(spark, [*FILES, big]), "id int").dtypes[0] == ("id", "bigint")


def test_types_without_a_common_one_are_refused(spark):
    with pytest.raises(SchemaConflictError, match="fee"):
        scan_drifting(spark, landed(spark, [FILES[0], ("fee string", [("free",)])]), "fee double")
    assert joined_type("int", "bigint") == "bigint" and joined_type("bigint", "double") is None
    assert joined_type("int", "float") == "double" and joined_type("tinyint", "float") == "float"


def test_new_column_reaches_tables_written_without_it(spark, sf001):
    folder, layers = fresh_dir(spark, "drift-trips"), Layers("drift_trips", fresh_dir(spark, "drift-tables"))
    trips = batch.trips(spark, sf001)
    trips.write.parquet(os.path.join(folder, "a.parquet"))
    for extra in (None, "cbd_congestion_fee"):
        if extra:
            trips.limit(5).withColumn(extra, F.lit(0.75)).write.parquet(os.path.join(folder, "b.parquet"))
        pipeline.ingest_files(spark, os.path.join(folder, "*.parquet"), layers, columns=TRIP_SCHEMA)
        pipeline.clean_table(spark, layers.read(spark, "bronze", "trips_raw"), layers)
    raw, clean = layers.read(spark, "bronze", "trips_raw"), pipeline.read_clean(spark, layers)
    assert raw.filter("cbd_congestion_fee = 0.75").count() == 5
    assert "cbd_congestion_fee" in clean.columns
    whole = raw.filter("_source_file NOT LIKE '%b.parquet%'").select(*trips.columns)
    assert_same_rows(rows_of(whole), rows_of(trips))
