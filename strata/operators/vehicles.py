"""Transit vehicle reports: cleaning, lateness and activity.

Reports can be re-published in later polls (same ``report_id``, later
``feed_ts``) and repeated outright, and route ids arrive with case and
white-space variants, so route-level figures normalise the id and count each
report once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.money import pct_half_up


def route_key(col: str = "route_id") -> Column:
    """Route id trimmed and upper-cased, so ' 34 ' and '34' are one route."""
    return F.upper(F.trim(F.col(col)))


def _nan(c: str) -> Column:
    return F.coalesce(F.isnan(F.col(c)), F.lit(False))


# Report rules in priority order, as (label, condition); the first that holds
# is the reject reason. Null bearing, speed, route or occupancy break nothing.
def report_rules() -> list[tuple[str, Column]]:
    lat, lon = F.col("latitude"), F.col("longitude")
    return [
        ("zero_position", (lat == 0) & (lon == 0)),
        (
            "bad_coordinates",
            (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180) | _nan("latitude") | _nan("longitude"),
        ),
        ("negative_speed", F.col("speed_mps") < 0),
    ]


def label_reports(reports: DataFrame) -> DataFrame:
    """Every report plus ``reject_reason``: the first rule broken, or null if usable."""
    expr = None
    for label, cond in report_rules():
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return reports.withColumn("reject_reason", expr)


def usable_position(reports: DataFrame) -> DataFrame:
    """Reports whose position is not the 0.0/0.0 placeholder."""
    return reports.filter(~((F.col("latitude") == 0) & (F.col("longitude") == 0)))


def first_publication(reports: DataFrame, key: str = "report_id") -> DataFrame:
    """One row per report: the copy with the earliest ``feed_ts``."""
    cols = [c for c in reports.columns if c not in (key, "feed_ts")]
    best = F.min(F.struct(F.col("feed_ts"), *[F.col(c) for c in cols])).alias("__first")
    return reports.groupBy(key).agg(best).select(key, *[F.col(f"__first.{c}").alias(c) for c in ["feed_ts", *cols]])


def late_reports(reports: DataFrame, threshold_minutes: int = 5) -> DataFrame:
    """Per normalised route: reports, late reports and the late percentage.

    Each report counts once, with its earliest publication; it is late when
    that publication is more than the threshold after the reading.
    """
    first = first_publication(reports.select("report_id", "route_id", "vehicle_ts", "feed_ts"))
    late = F.col("feed_ts") > F.col("vehicle_ts") + F.make_dt_interval(mins=F.lit(threshold_minutes))
    out = first.groupBy(route_key().alias("route_id")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(late).alias("late_reports")
    )
    return out.withColumn("late_pct", pct_half_up("late_reports", "reports"))


def daily_active_vehicles(reports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vehicles per UTC report date (HyperLogLog++).

    The sketch is merged across map tasks, so memory per day is fixed no
    matter how many reports a day holds.
    """
    day = F.to_date(F.col("vehicle_ts").cast("timestamp"))
    return reports.groupBy(day.alias("report_date")).agg(
        F.approx_count_distinct("vehicle_id", rsd).alias("active_vehicles")
    )


def latest_positions(reports: DataFrame, key: str = "vehicle_id") -> DataFrame:
    """Per vehicle: the usable report with the largest (vehicle_ts, report_id).

    On a stream the running maximum is one entry per vehicle in the state store,
    so late or replayed reports never replace a newer one.
    """
    best = F.max(
        F.struct("vehicle_ts", "report_id", "latitude", "longitude", "route_id")
    ).alias("__best")
    return (
        usable_position(reports)
        .groupBy(key)
        .agg(best)
        .select(
            key,
            F.col("__best.report_id").alias("report_id"),
            F.col("__best.vehicle_ts").alias("vehicle_ts"),
            F.col("__best.latitude").alias("latitude"),
            F.col("__best.longitude").alias("longitude"),
            F.col("__best.route_id").alias("route_id"),
        )
    )


def route_service(reports: DataFrame) -> DataFrame:
    """Per normalised route and hour of reading: distinct vehicles and reports.

    Reports are first counted per vehicle, so neither figure needs a distinct
    aggregate and a busy route is collapsed before it moves. Copies of a report
    count once.
    """
    hour = F.date_trunc("hour", F.col("vehicle_ts").cast("timestamp")).alias("hour_start")
    named = reports.filter(F.col("route_id").isNotNull())
    once = named.select(route_key().alias("route_id"), hour, "vehicle_id", "report_id").distinct()
    per_vehicle = once.groupBy("route_id", "hour_start", "vehicle_id").agg(F.count(F.lit(1)).alias("n"))
    return per_vehicle.groupBy("route_id", "hour_start").agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum("n").alias("reports")
    )
