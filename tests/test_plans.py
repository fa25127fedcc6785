"""Physical plans: filters reach the scan, date ranges prune partitions, the
lookup is broadcast, aggregates combine map-side, and no Python runs per row."""

import contextlib
import io
import re

import pytest

from strata.operators import profile, quality, reports
from strata.plans import batch


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_cleaning_rules_are_pushed_into_the_scan(spark, sf001):
    plan = plan_of(batch.clean(spark, sf001))
    assert "PushedFilters: [IsNotNull(fare_amount)" in plan
    for f in ("GreaterThan(fare_amount,0.0)", "LessThan(fare_amount,500.0)", "LessThan(trip_distance,100.0)"):
        assert f in plan


def test_aggregate_reads_only_needed_columns(spark, sf001):
    plan = plan_of(batch.trips_by_hour(spark, sf001))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "store_and_fwd_flag" not in scan and "tip_amount" not in scan
    assert "partial_sum" in plan and "partial_count" in plan


def test_date_range_reads_only_matching_partitions(spark, sf001):
    plan = plan_of(batch.date_range_hourly(spark, sf001))
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    assert "pickup_date" in plan and ">= 2024-02-01" in plan


def test_zone_lookup_is_broadcast_after_aggregation(spark, sf001):
    plan = plan_of(batch.demand_by_zone(spark, sf001))
    assert "BroadcastHashJoin" in plan
    join_at = plan.index("BroadcastHashJoin")
    assert plan.index("HashAggregate") > join_at  # the aggregate feeds the join


@pytest.mark.parametrize(
    "name",
    ["trips_by_hour", "demand_by_zone", "fare_outliers", "rule_impact", "trip_profiling", "late_vehicle_reports",
     "segmented_fare_outliers", "upsert_change_summary", "row_reconciliation"],
)
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_of(getattr(batch, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_full_row_dedup_is_one_shuffle_with_partial_aggregation(spark, sf001):
    plan = plan_of(quality.clean_trips(batch.trips(spark, sf001)))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) HashAggregate", plan, re.M)) == 2


def test_small_results_sort_without_a_range_shuffle(spark, sf001):
    plan = plan_of(reports.trips_by_hour(batch.clean(spark, sf001)))
    assert "rangepartitioning" not in plan


def test_merge_reads_the_bucketed_clean_table_without_shuffling_it(spark, sf001):
    from strata.operators import upsert
    from strata.plans import pipeline
    from strata.session import scoped_conf
    from strata.sources.layers import Layers
    from strata.session import fresh_dir

    layers = Layers("strata_plan_merge", fresh_dir(spark, "plan-merge"))
    layers.create(spark)
    layers.write(batch.clean_rows(spark, sf001), "silver", "trips_clean", partition_by="pickup_date", bucket=("trip_id", 4))
    assert layers.buckets(spark, "silver", "trips_clean") == 4
    before = pipeline.read_clean(spark, layers)
    latest = upsert.latest_by_key(batch.corrections(spark, sf001))
    with scoped_conf(spark, {"spark.sql.shuffle.partitions": "4", "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(upsert.merge_revisions(before, latest))
    tree = plan.split("\n\n")[0]
    assert "ShuffledHashJoin" in tree and "SortMergeJoin" not in tree
    # The clean table's scan feeds the join directly, with no exchange above it.
    lines = tree.splitlines()
    scan_at = next(i for i, line in enumerate(lines) if "Scan parquet" in line and "trips_clean" in line)
    join_at = next(i for i, line in enumerate(lines) if "ShuffledHashJoin" in line)
    assert not any("Exchange" in line for line in lines[join_at + 1:scan_at])


def test_numeric_statistics_are_hash_aggregates(spark, sf001):
    raw = batch.trips(spark, sf001)
    numbers = [f.name for f in raw.schema.fields if f.dataType.simpleString() in ("int", "bigint", "double")]
    plan = plan_of(profile.profile_describe(raw, numbers))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert {r["column_name"] for r in profile.profile_describe(raw, numbers).collect()} == set(numbers)
