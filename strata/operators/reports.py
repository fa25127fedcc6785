"""Reporting aggregates over clean trips.

Every aggregate is a hash aggregate with map-side partial aggregation, so a
busy key (an airport zone holding a tenth of all trips) is collapsed inside
each map task before the shuffle. Joins to the zone lookup happen after the
aggregation, on a handful of rows per zone. Means are exact: fares are summed
as integer cents and rounded half up once per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import cents, dollars, mean_half_up, pct_half_up
from strata.functions.rules import first_violation
from strata.operators.enrich import enrich_left, sized_broadcast
from strata.operators.profile import file_name


def sort_small(df: DataFrame, *cols) -> DataFrame:
    """Order a small, bounded result (hours, distance buckets, zones).

    Moving the few aggregated rows into one partition and sorting there
    gives the same global order as ``orderBy`` without the sampling job a
    range-partitioned sort needs; only use it where the row count is bounded
    by the grouping domain, never on row-level data.
    """
    return df.repartition(1).sortWithinPartitions(*cols)


def sort_report(df: DataFrame, key: str, count: str | None = None) -> DataFrame:
    """Order a report ascending by ``key``, or by ``count`` descending with
    ``key`` as the tie-breaker, so equal counts always come out the same way."""
    if count:
        return df.orderBy(F.col(count).desc(), F.col(key).asc_nulls_last())
    return df.orderBy(F.col(key).asc_nulls_last())


def _fare_aggs(fare: str = "fare_amount"):
    return [F.count(F.lit(1)).alias("total_trips"), F.sum(cents(fare)).alias("__cents")]


def _with_mean(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_fare", mean_half_up("__cents", "total_trips")).drop("__cents")


def pickup_hour(ts: str = "pickup_ts"):
    return F.hour(ts).cast("int")


def trips_by_hour(clean: DataFrame) -> DataFrame:
    """Trips and exact mean fare per hour of day, pooled over all dates."""
    out = clean.groupBy(pickup_hour().alias("pickup_hour")).agg(*_fare_aggs())
    return sort_small(_with_mean(out).select("pickup_hour", "total_trips", "avg_fare"), "pickup_hour")


def zone_counts(clean: DataFrame, key: str = "PULocationID") -> DataFrame:
    """Clean trips per zone id; a null id is its own group."""
    return clean.groupBy(key).agg(F.count(F.lit(1)).alias("total_trips"))


def demand_by_zone(clean: DataFrame, zones: DataFrame, key: str = "PULocationID") -> DataFrame:
    """Trips per zone, then the zone's name and borough, keeping unmatched zones.

    Counting happens before the join, so the lookup is joined to one row per
    zone and a repeated lookup key multiplies zones, not trips.
    """
    counts = zone_counts(clean, key)
    joined = enrich_left(counts, zones, key, "LocationID", ["Zone", "Borough"])
    return sort_small(
        joined.select(key, "Zone", "Borough", "total_trips"),
        F.col("total_trips").desc(), F.col(key).asc_nulls_last(), F.col("Zone").asc_nulls_last(),
    )


def fare_by_distance(clean: DataFrame, width: float = 1.0) -> DataFrame:
    """Exact mean fare and trip count per distance bucket of ``width`` miles."""
    bucket = F.floor(F.col("trip_distance") / F.lit(width)).cast("bigint")
    out = clean.groupBy(bucket.alias("distance_bucket")).agg(*_fare_aggs())
    return sort_small(_with_mean(out).select("distance_bucket", "avg_fare", "total_trips"), "distance_bucket")


def top_zones(clean: DataFrame, zones: DataFrame, k: int = 20, key: str = "PULocationID") -> DataFrame:
    """The k busiest zones (ties to the smaller id, null last) with name and borough.

    ``orderBy().limit(k)`` plans as a per-partition top-k merged into k rows,
    so ranking never gathers all zones into one task.
    """
    top = zone_counts(clean, key).orderBy(F.col("total_trips").desc(), F.col(key).asc_nulls_last()).limit(k)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("total_trips").desc(), F.col(key).asc_nulls_last())).cast("int"),
    )
    joined = enrich_left(ranked, zones, key, "LocationID", ["Zone", "Borough"])
    return sort_small(joined.select("rank", key, "Zone", "Borough", "total_trips"), "rank", "Zone")


def hour_extremes(hourly: DataFrame) -> DataFrame:
    """Busiest, quietest and highest-fare hour; each tie goes to the smallest hour."""
    h = F.col("pickup_hour")
    busiest = F.max_by(F.struct("pickup_hour", "total_trips"), F.struct(F.col("total_trips"), -h))
    quietest = F.min_by(F.struct("pickup_hour", "total_trips"), F.struct(F.col("total_trips"), h))
    top_fare = F.max_by(F.struct("pickup_hour", "avg_fare"), F.struct(F.col("avg_fare"), -h))
    agg = hourly.agg(busiest.alias("b"), quietest.alias("q"), top_fare.alias("f"))
    return agg.select(
        F.col("b.pickup_hour").alias("busiest_hour"),
        F.col("b.total_trips").alias("busiest_trips"),
        F.col("q.pickup_hour").alias("quietest_hour"),
        F.col("q.total_trips").alias("quietest_trips"),
        F.col("f.pickup_hour").alias("top_fare_hour"),
        F.col("f.avg_fare").alias("top_fare"),
    )


def zone_rank_by_borough(top: DataFrame, key: str = "PULocationID") -> DataFrame:
    """Per borough among the top zones: distinct zones and the best rank."""
    return top.groupBy("Borough").agg(
        F.count_distinct(key).alias("zones_in_top"), F.min("rank").cast("int").alias("best_rank")
    )


def fare_plateau(buckets: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Change in mean fare from the nearest lower bucket, flagged flat within ``tolerance``.

    The input is the distance-bucket table (at most one row per whole mile
    of a bounded distance range), so the ordered window runs over a few
    hundred rows at most. Differences are taken in cents, exactly.
    """
    w = Window.orderBy("distance_bucket")
    diff = cents("avg_fare") - F.lag(cents("avg_fare")).over(w)
    tol = int(round(tolerance * 100))
    return buckets.select(
        "distance_bucket",
        "avg_fare",
        dollars(diff).alias("fare_change"),
        F.coalesce(F.abs(diff) <= tol, F.lit(False)).alias("flat"),
    )


def sparse_buckets(buckets: DataFrame, max_trips: int = 32, core_miles: float = 50) -> DataFrame:
    """Mark buckets with too few trips, and the share of trips in core buckets.

    The share comes from a total over the bucket table, which has at most a
    few hundred rows.
    """
    core = F.col("distance_bucket") < core_miles
    whole = Window.partitionBy()
    core_trips = F.sum(F.when(core, F.col("total_trips")).otherwise(0)).over(whole)
    all_trips = F.sum("total_trips").over(whole)
    return buckets.select(
        "distance_bucket",
        "total_trips",
        (F.col("total_trips") <= max_trips).alias("sparse"),
        core.alias("core"),
        pct_half_up(core_trips, all_trips).alias("core_share_pct"),
    )


def date_range_hourly(clean: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """trips_by_hour over pickup dates in [start, end].

    On a table partitioned by ``pickup_date`` the range becomes a partition
    filter, so only the matching date folders are listed and read.
    """
    rng = F.col("pickup_date").between(F.lit(start), F.lit(end))
    return trips_by_hour(clean.filter(rng))


def zone_hour_demand(clean: DataFrame, key: str = "PULocationID") -> DataFrame:
    """Trips and exact mean fare per zone and hour of day."""
    out = clean.groupBy(F.col(key), pickup_hour().alias("pickup_hour")).agg(*_fare_aggs())
    return _with_mean(out).select(key, "pickup_hour", "total_trips", "avg_fare")


def daily_summary(clean: DataFrame) -> DataFrame:
    """Per pickup date: trips, exact fare revenue, exact mean fare, mean distance and duration."""
    out = clean.groupBy("pickup_date").agg(
        *_fare_aggs(),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_duration_min").alias("avg_duration_min"),
    )
    return out.select(
        "pickup_date",
        "total_trips",
        dollars("__cents").alias("total_fare"),
        mean_half_up("__cents", "total_trips").alias("avg_fare"),
        "avg_distance",
        "avg_duration_min",
    )


def borough_demand(clean: DataFrame, zones: DataFrame, key: str = "PULocationID") -> DataFrame:
    """Trips per pickup borough; a trip counts once per distinct borough of its zone.

    Trips are counted per zone first; the zone -> borough pairs are made
    distinct before the join so repeated lookup rows naming one borough do
    not double count.
    """
    counts = zone_counts(clean, key)
    pairs = zones.select("LocationID", "Borough").distinct()
    joined = enrich_left(counts, pairs, key, "LocationID", ["Borough"])
    return joined.groupBy("Borough").agg(F.sum("total_trips").cast("bigint").alias("total_trips"))


def od_flows(clean: DataFrame) -> DataFrame:
    """Trips, exact mean fare and mean distance per (pickup, drop-off) zone pair."""
    out = clean.groupBy("PULocationID", "DOLocationID").agg(
        *_fare_aggs(), F.avg("trip_distance").alias("avg_distance")
    )
    return _with_mean(out).select("PULocationID", "DOLocationID", "total_trips", "avg_fare", "avg_distance")


def unmatched_zones(clean: DataFrame, zones: DataFrame, key: str = "PULocationID") -> DataFrame:
    """Zone ids (including null) with no lookup row, and their clean trips."""
    ids = sized_broadcast(zones.select(F.col("LocationID").alias("__id")).distinct())
    counts = zone_counts(clean, key)
    return counts.join(ids, counts[key] == ids["__id"], "left_anti").select(key, "total_trips")


def monthly_rejections(rejected: DataFrame) -> DataFrame:
    """Rejected rows per 'YYYY-MM' pickup month and reason."""
    return rejected.groupBy(
        F.date_format("pickup_ts", "yyyy-MM").alias("pickup_month"), F.col("rejection_reason")
    ).agg(F.count(F.lit(1)).alias("rejected_rows"))


def source_file_quality(typed_raw: DataFrame) -> DataFrame:
    """Per landed file: raw rows, rejected rows and the rejected percentage.

    ``typed_raw`` is the raw table with lineage and typed columns; rejection
    is evaluated inline, so the rejected table is not re-read.
    """
    out = typed_raw.groupBy(file_name().alias("source_file")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(first_violation().isNotNull()).alias("rejected_rows"),
    )
    return out.withColumn("rejected_pct", pct_half_up("rejected_rows", "raw_rows"))


def hourly_fare_median(clean: DataFrame, rel_error: float = 0.01) -> DataFrame:
    """Exact trip count and approximate median fare per pickup hour.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    busy hour is summarised in each map task before the shuffle.
    """
    accuracy = int(round(1.0 / rel_error))
    return clean.groupBy(pickup_hour().alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.percentile_approx("fare_amount", 0.5, accuracy).alias("median_fare"),
    )


def cross_file_duplicates(clean: DataFrame, key: str = "trip_id") -> DataFrame:
    """Trip ids present in the clean table more than once, with their count."""
    return (
        clean.groupBy(key).agg(F.count(F.lit(1)).alias("clean_copies")).filter(F.col("clean_copies") > 1)
    )


def payment_mix(clean: DataFrame) -> DataFrame:
    """Per payment type: clean trips, exact fare and tip totals, and tips as a
    percentage of fares (half up, 2 decimals)."""
    out = clean.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum(cents("fare_amount")).alias("__fare"),
        F.coalesce(F.sum(cents("tip_amount")), F.lit(0)).alias("__tip"),
    )
    return out.select(
        "payment_type",
        "total_trips",
        dollars("__fare").alias("total_fare"),
        dollars("__tip").alias("total_tip"),
        pct_half_up("__tip", "__fare").alias("tip_pct"),
    )


def flat_rate_share(clean: DataFrame, rate_code: int = 2, key: str = "PULocationID") -> DataFrame:
    """Per zone: clean trips, those billed at the flat rate, and their percentage.

    The rate code alone decides, whatever the fare.
    """
    out = clean.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(F.col("RatecodeID") == rate_code).alias("flat_rate_trips"),
    )
    return out.withColumn("flat_rate_pct", pct_half_up("flat_rate_trips", "total_trips"))


def vendor_rejection_rate(typed_raw: DataFrame) -> DataFrame:
    """Per meter vendor: raw rows, rows breaking a cleaning rule, and their percentage."""
    out = typed_raw.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(first_violation().isNotNull()).alias("rejected_rows"),
    )
    return out.withColumn("rejected_pct", pct_half_up("rejected_rows", "raw_rows"))


# Grouping sets of the one-pass gold rollup, in ``grouping_id`` order.
ROLLUP_SETS = ("pickup_hour", "PULocationID", "distance_bucket", "fare_cents")


def gold_rollup(clean: DataFrame, *within: str) -> DataFrame:
    """Trips and fare cents per hour, per pickup zone, per whole-mile bucket
    and per distinct fare, from one scan and one shuffle.

    A GROUPING SETS aggregate expands each row once per set before the
    map-side partial aggregation, so the clean table is read once for all
    three reports and for the exact fare quartiles. The result is small:
    24 hours, the zone ids, at most 100 buckets and at most 49,999 distinct
    cent fares below 500 dollars. ``set`` names the grouping of each row. With
    columns in ``within``, such as the date, all of it is counted for each of their values.
    """
    keyed = clean.select(
        *within,
        pickup_hour().alias("pickup_hour"),
        F.col("PULocationID"),
        F.floor("trip_distance").cast("bigint").alias("distance_bucket"),
        cents("fare_amount").alias("fare_cents"),
    )
    sets = [[*within, c] for c in ROLLUP_SETS]
    rolled = keyed.groupingSets(sets, *within, *ROLLUP_SETS).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("fare_cents").alias("__cents"),
        F.grouping_id().alias("__gid"),
    )
    # grouping_id sets one bit per column left out, first column highest.
    width = len(ROLLUP_SETS)
    names = F.create_map(
        *[x for i, c in enumerate(ROLLUP_SETS) for x in (F.lit((1 << width) - 1 - (1 << (width - 1 - i))), F.lit(c))]
    )
    return rolled.withColumn("set", names[F.col("__gid")]).drop("__gid")


def _rollup_part(rollup: DataFrame, name: str) -> DataFrame:
    return rollup.filter(F.col("set") == name)


def trips_by_hour_from(rollup: DataFrame) -> DataFrame:
    out = _rollup_part(rollup, "pickup_hour").select("pickup_hour", "total_trips", "__cents")
    return sort_small(_with_mean(out).select("pickup_hour", "total_trips", "avg_fare"), "pickup_hour")


def fare_by_distance_from(rollup: DataFrame) -> DataFrame:
    out = _rollup_part(rollup, "distance_bucket").select("distance_bucket", "total_trips", "__cents")
    return sort_small(_with_mean(out).select("distance_bucket", "avg_fare", "total_trips"), "distance_bucket")


def demand_by_zone_from(rollup: DataFrame, zones: DataFrame) -> DataFrame:
    counts = _rollup_part(rollup, "PULocationID").select("PULocationID", "total_trips")
    joined = enrich_left(counts, zones, "PULocationID", "LocationID", ["Zone", "Borough"])
    return sort_small(
        joined.select("PULocationID", "Zone", "Borough", "total_trips"),
        F.col("total_trips").desc(), F.col("PULocationID").asc_nulls_last(), F.col("Zone").asc_nulls_last(),
    )


def quartiles_from_counts(counts: DataFrame, k: float = 1.5) -> DataFrame:
    """Exact q1, q3 and fences from ``(fare_cents, total_trips)`` value counts.

    The quantile p is the smallest fare whose running count reaches p x n;
    the running count is a window over the distinct cent values, at most
    49,999 rows for fares in (0, 500) dollars, whatever the number of trips.
    """
    fares = counts.filter(F.col("fare_cents").isNotNull())
    running = fares.select(
        "fare_cents",
        F.sum("total_trips").over(Window.orderBy("fare_cents").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("total_trips").over(Window.partitionBy()).alias("n"),
    )
    q = running.agg(
        F.min(F.when(F.col("cum") >= F.col("n") * 0.25, F.col("fare_cents"))).alias("c1"),
        F.min(F.when(F.col("cum") >= F.col("n") * 0.75, F.col("fare_cents"))).alias("c3"),
    )
    q1, q3 = dollars("c1"), dollars("c3")
    iqr = q3 - q1
    return q.select(
        q1.alias("q1"), q3.alias("q3"), iqr.alias("iqr"),
        (q1 - F.lit(k) * iqr).alias("lower_fence"), (q3 + F.lit(k) * iqr).alias("upper_fence"),
    )


def fare_quartiles_from(rollup: DataFrame, k: float = 1.5) -> DataFrame:
    """Exact fare quartiles and fences from the rollup's fare counts."""
    return quartiles_from_counts(_rollup_part(rollup, "fare_cents"), k)


def fare_quartiles(clean: DataFrame, k: float = 1.5) -> DataFrame:
    """Exact fare quartiles and fences of clean trips, counted per cent value.

    Trips are counted per fare in cents (a hash aggregate with map-side
    partial aggregation), so the quantile search runs over the distinct
    values only.
    """
    counts = clean.groupBy(cents("fare_amount").alias("fare_cents")).agg(F.count(F.lit(1)).alias("total_trips"))
    return quartiles_from_counts(counts, k)
