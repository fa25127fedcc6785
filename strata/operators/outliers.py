"""Interquartile-range fences and fare outliers.

Quartiles come from Spark's mergeable quantile sketch (``percentile_approx``,
Greenwald-Khanna): each map task summarises its rows and only the sketches
are merged, so the cost does not grow with a hot value. A lazy sketch is
recomputed by every action and may move with partitioning, so a run
materialises its one fence pair (``Fences``) once and uses it for every
output that depends on it.

Exact quartiles use ``percentile_disc``, which keeps one counter per distinct
value: suitable for cent-valued fares (a bounded set of values) and for
tests, not for arbitrary high-cardinality doubles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.money import cents, mean_half_up, pct_half_up
from strata.operators.enrich import sized_broadcast
from strata.session import shared_root


def _fence_columns(q1: Column, q3: Column, k: float) -> list[Column]:
    iqr = q3 - q1
    return [
        q1.alias("q1"),
        q3.alias("q3"),
        iqr.alias("iqr"),
        (q1 - F.lit(k) * iqr).alias("lower_fence"),
        (q3 + F.lit(k) * iqr).alias("upper_fence"),
    ]


def _numbers(df: DataFrame, col: str) -> DataFrame:
    return df.filter(F.col(col).isNotNull() & ~F.isnan(F.col(col)))


def iqr_bounds(df: DataFrame, col: str = "fare_amount", k: float = 1.5, rel_error: float = 0.01) -> DataFrame:
    """One row: approximate q1, q3, their IQR and unclamped fences; all null when empty.

    ``rel_error`` bounds the rank error of each quartile; 0 asks for exact
    quartiles (``exact_quartiles``).
    """
    if rel_error <= 0:
        return exact_quartiles(df, col, k)
    accuracy = int(round(1.0 / rel_error))
    q = _numbers(df, col).agg(
        F.percentile_approx(F.col(col), F.array(F.lit(0.25), F.lit(0.75)), accuracy).alias("q")
    )
    return q.select(*_fence_columns(F.col("q")[0], F.col("q")[1], k))


def exact_quartiles(df: DataFrame, col: str = "fare_amount", k: float = 1.5) -> DataFrame:
    """One row: exact q1 and q3 (smallest value with at least p*n values <= it) and fences."""
    q = _numbers(df, col).agg(
        F.expr(f"percentile_disc(0.25) WITHIN GROUP (ORDER BY `{col}`)").alias("q1"),
        F.expr(f"percentile_disc(0.75) WITHIN GROUP (ORDER BY `{col}`)").alias("q3"),
    )
    return q.select(*_fence_columns(F.col("q1").cast("double"), F.col("q3").cast("double"), k))


def fence_bounds(
    df: DataFrame, col: str = "fare_amount", k: float = 1.5, rel_error: float = 0.01, exact: bool = True
) -> DataFrame:
    """The fence query a run materialises: exact quartiles, or the sketch.

    Exact quartiles depend only on the multiset of values, so a rerun over
    the same rows reproduces the same fences and the same outlier table. The
    sketch's partial summaries are merged in shuffle-arrival order, so two
    runs can return different (equally acceptable) quartiles.
    """
    return exact_quartiles(df, col, k) if exact else iqr_bounds(df, col, k, rel_error)


@dataclass(frozen=True)
class Fences:
    """One materialised fence pair; all None when there were no values."""

    q1: float | None
    q3: float | None
    iqr: float | None
    lower_fence: float | None
    upper_fence: float | None

    @classmethod
    def of(cls, bounds: DataFrame) -> Fences:
        """Run the one-row bounds query once and keep its values."""
        row = bounds.first()
        return cls(row["q1"], row["q3"], row["iqr"], row["lower_fence"], row["upper_fence"])

    @property
    def empty(self) -> bool:
        return self.lower_fence is None or self.upper_fence is None

    def outside(self, col: str = "fare_amount") -> Column:
        """True when ``col`` lies strictly outside the fences (never for empty fences)."""
        if self.empty:
            return F.lit(False)
        x = F.col(col)
        return F.coalesce((x < F.lit(self.lower_fence)) | (x > F.lit(self.upper_fence)), F.lit(False))

    def to_frame(self, spark) -> DataFrame:
        schema = "q1 double, q3 double, iqr double, lower_fence double, upper_fence double"
        return spark.createDataFrame([(self.q1, self.q3, self.iqr, self.lower_fence, self.upper_fence)], schema)


def iqr_outliers(df: DataFrame, fences: Fences, col: str = "fare_amount") -> DataFrame:
    """Whole rows strictly outside the fences; a value on a fence is not an outlier.

    The fences are literals, so the filter is pushed into the scan of a
    stored clean table.
    """
    return df.filter(fences.outside(col))


def outlier_share(clean: DataFrame, fences: Fences, col: str = "fare_amount") -> DataFrame:
    """Outlier rows, total rows and the outlier percentage, in one pass."""
    agg = clean.agg(
        F.count_if(fences.outside(col)).alias("outlier_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    return agg.withColumn("outlier_pct", pct_half_up("outlier_rows", "total_rows"))


def outlier_kpis(outliers: DataFrame, col: str = "fare_amount") -> DataFrame:
    """Dashboard figures: outlier count, exact mean fare and revenue (0 when none)."""
    agg = outliers.agg(F.count(F.lit(1)).alias("outlier_count"), F.sum(cents(col)).alias("__cents"))
    return agg.select(
        "outlier_count",
        mean_half_up("__cents", "outlier_count").alias("avg_fare"),
        (F.coalesce(F.col("__cents"), F.lit(0)).cast("double") / F.lit(100.0)).alias("revenue"),
    )


def outlier_breakdown(clean: DataFrame, fences: Fences, by: str = "RatecodeID", col: str = "fare_amount") -> DataFrame:
    """Per segment: clean trips, outliers and the outlier percentage."""
    agg = clean.groupBy(by).agg(
        F.count(F.lit(1)).alias("clean_trips"), F.count_if(fences.outside(col)).alias("outliers")
    )
    return agg.withColumn("outlier_pct", pct_half_up("outliers", "clean_trips"))


def segment_bounds(
    df: DataFrame, by: str = "RatecodeID", col: str = "fare_amount", k: float = 1.5, rel_error: float = 0.01
) -> DataFrame:
    """Approximate quartiles and fences per segment (null is a segment of its own)."""
    accuracy = int(round(1.0 / rel_error))
    q = _numbers(df, col).groupBy(by).agg(
        F.percentile_approx(F.col(col), F.array(F.lit(0.25), F.lit(0.75)), accuracy).alias("q")
    )
    return q.select(F.col(by), *_fence_columns(F.col("q")[0], F.col("q")[1], k))


def segmented_outliers(
    df: DataFrame, by: str = "RatecodeID", col: str = "fare_amount", k: float = 1.5, rel_error: float = 0.01,
    key: str = "trip_id",
) -> DataFrame:
    """Rows strictly outside their own segment's fences, with those fences.

    Fences are computed per segment in one grouped sketch aggregate, then
    joined back on the segment key with null-safe equality. The fence table
    is checkpointed to shared storage so the sketches are computed once and
    every row is judged against the same fences; it has one row per segment
    and is broadcast after a size check.
    """
    shared_root(df.sparkSession)
    bounds = segment_bounds(df, by, col, k, rel_error).withColumnRenamed(by, "__seg").checkpoint(eager=True)
    bounds = sized_broadcast(bounds)
    joined = df.join(bounds, df[by].eqNullSafe(bounds["__seg"]), "inner")
    x = F.col(col)
    out = joined.filter((x < F.col("lower_fence")) | (x > F.col("upper_fence")))
    return out.select(key, by, col, "q1", "q3", "lower_fence", "upper_fence")
