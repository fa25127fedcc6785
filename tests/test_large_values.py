"""NaN measures, very large sums, many repeated keys and tables stored as folders."""

import math
import os

import pytest
from pyspark.sql import functions as F

from strata.functions.money import pct_half_up
from strata.functions.rules import Rule, keep_condition
from strata.operators import enrich, validate
from strata.session import fresh_dir
from strata.sources.files import read_table
from strata.streaming import jobs


def test_a_nan_passes_no_keep_filter(spark):
    rows = spark.createDataFrame([(1, math.nan), (2, 5.0), (3, None), (4, 0.0)], "id int, fare double")
    for rule, kept in ((Rule("fare", "<=", 0), [2]), (Rule("fare", "<", 0), [2, 4]), (Rule("fare", ">=", 500), [2, 4])):
        assert [r.id for r in rows.filter(keep_condition([rule])).orderBy("id").collect()] == kept


def test_percentages_of_sums_near_the_largest_long(spark):
    row = spark.range(1).select(pct_half_up(F.lit(2**61), F.lit(2**62)).alias("half"), pct_half_up(F.lit(-1), F.lit(8)).alias("low"))
    assert tuple(row.first()) == (50.0, -12.5)


def test_every_repeated_key_is_named(spark):
    ids = spark.range(1500).select(F.col("id").alias("LocationID"))
    with pytest.raises(enrich.RepeatedKeyError) as error:
        enrich.assert_unique_keys(ids.union(ids))
    assert all(f" {i}," in str(error.value) for i in range(1, 1499))


def test_failed_validation_reports_every_count(spark):
    counts = {"a": 3, "b": 4, "gone": 1}
    report = validate.validate_row_counts(
        spark, counts, lambda name: spark.table("no_such_table") if name == "gone" else spark.range(3)
    )
    with pytest.raises(validate.ValidationError, match="a: expected 3, actual 3; b: expected 4, actual 3; gone: expected 1, actual None"):
        validate.assert_valid(report)
    with pytest.raises(ZeroDivisionError):
        validate.validate_row_counts(spark, {"a": 1}, lambda name: 1 / 0)


def test_a_table_reads_alike_as_file_files_and_folder(spark, sf001):
    trips = read_table(spark, sf001, "trip_records")
    folder, files = fresh_dir(spark, "folder-table"), fresh_dir(spark, "file-table")
    trips.repartition(3).write.parquet(os.path.join(folder, "trip_records.parquet"))
    halves = trips.filter("trip_id % 2 = 0"), trips.filter("trip_id % 2 = 1")
    for i, half in enumerate(halves):
        half.write.parquet(os.path.join(files, f"trip_records_{i}.parquet"))
    want = jobs.streaming_trip_cleanse(spark, sf001).count()
    for place in (folder, files):
        assert read_table(spark, place, "trip_records").count() == trips.count()
        assert jobs.streaming_trip_cleanse(spark, place).count() == want
