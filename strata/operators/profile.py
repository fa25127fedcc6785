"""Profiling: shape, nulls, statistics, time range and anomaly counts.

A profile takes one aggregate, or a few over different columns, never a job per
column; each wide result row is then unpivoted with ``explode`` into one row
per figure.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from strata.functions.money import pct_half_up
from strata.functions.time import instant, whole_seconds

# Numeric columns described by one aggregate, which keeps eight values for each.
COLUMNS_PER_AGGREGATE = 10


def _unpivot(wide: DataFrame, rows: Sequence[Column]) -> DataFrame:
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def profile_shape(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, type, and the table's
    row and column counts on every row."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("row_count"))
    rows = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("row_count"),
            F.lit(len(fields)).cast("int").alias("column_count"),
        )
        for i, f in enumerate(fields)
    ]
    return _unpivot(agg, rows)


def profile_nulls(df: DataFrame) -> DataFrame:
    """Null count of every column, in one pass; NaN is a value, not null."""
    cols = df.columns
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(cols)
    ]
    return _unpivot(agg, rows)


def _describable(df: DataFrame, cols: Sequence[str] | None):
    out = []
    for f in df.schema.fields:
        if cols is not None and f.name not in cols:
            continue
        if isinstance(f.dataType, (BooleanType, DateType, TimestampType, TimestampNTZType)):
            continue
        if isinstance(f.dataType, NumericType):
            out.append((f.name, "num"))
        elif isinstance(f.dataType, StringType):
            out.append((f.name, "str"))
    return out


def _describe_aggs(targets) -> list[Column]:
    aggs = []
    for i, (c, kind) in enumerate(targets):
        x = F.col(c)
        aggs.append(F.count(x).alias(f"d_c{i}"))
        if kind == "num":
            xd = x.cast("double")
            aggs += [
                F.avg(xd).alias(f"d_m{i}"),
                F.stddev_samp(xd).alias(f"d_s{i}"),
                F.min(xd).alias(f"d_lo{i}"),
                F.max(xd).alias(f"d_hi{i}"),
            ]
        else:
            aggs += [F.min(x).alias(f"d_lo{i}"), F.max(x).alias(f"d_hi{i}")]
    return aggs


def _describe_rows(targets) -> list[Column]:
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    rows = []
    for i, (c, kind) in enumerate(targets):
        num = kind == "num"
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"d_c{i}").alias("count"),
                (F.col(f"d_m{i}") if num else null_d).alias("mean"),
                (F.col(f"d_s{i}") if num else null_d).alias("stddev"),
                (F.col(f"d_lo{i}") if num else null_d).alias("min_num"),
                (F.col(f"d_hi{i}") if num else null_d).alias("max_num"),
                (null_s if num else F.col(f"d_lo{i}")).alias("min_str"),
                (null_s if num else F.col(f"d_hi{i}")).alias("max_str"),
            )
        )
    return rows


def profile_describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample stddev, min and max of numeric and string columns, typed.

    Numeric figures are doubles (any NaN makes mean, stddev and max NaN);
    string min and max use binary order. Timestamp, date and boolean
    columns are left out.

    Columns are taken a few at a time, strings apart: an aggregate of very many
    values, or one that holds strings, runs outside generated code. Each column
    is still read once.
    """
    targets = _describable(df, cols)
    numbers, strings = ([t for t in targets if t[1] == kind] for kind in ("num", "str"))
    parts = [numbers[i : i + COLUMNS_PER_AGGREGATE] for i in range(0, len(numbers), COLUMNS_PER_AGGREGATE)]
    parts += [strings] if strings or not numbers else []
    return reduce(DataFrame.union, [_unpivot(df.agg(*_describe_aggs(p)), _describe_rows(p)) for p in parts])


def profile_time_range(df: DataFrame, col: str = "tpep_pickup_datetime") -> DataFrame:
    """Earliest and latest value of a time column, as stored."""
    return df.agg(F.min(col).alias("min_pickup"), F.max(col).alias("max_pickup"))


def _duration_seconds(start: str = "tpep_pickup_datetime", end: str = "tpep_dropoff_datetime") -> Column:
    return whole_seconds(instant(end)) - whole_seconds(instant(start))


def anomaly_checks() -> dict[str, Column]:
    """The four profiling checks; each is false (not null) on null values."""
    dur = _duration_seconds()
    return {
        "fare_zero_or_negative": F.col("fare_amount") <= 0,
        "distance_zero_or_negative": F.col("trip_distance") <= 0,
        "duration_zero_or_negative": dur <= 0,
        "duration_over_3h": dur > 3 * 3600,
    }


def profile_anomalies(df: DataFrame) -> DataFrame:
    """Four independent counts of suspicious rows; zeros for empty input."""
    return df.agg(*[F.count_if(cond).alias(name) for name, cond in anomaly_checks().items()])


def rate_checks() -> dict[str, Column]:
    """The seven overlapping checks reported as rates."""
    checks = anomaly_checks()
    checks.update(
        {
            "passenger_count_zero": F.col("passenger_count") == 0,
            "passenger_count_null": F.col("passenger_count").isNull(),
            "ratecode_unknown": F.col("RatecodeID") == 99,
        }
    )
    return checks


def anomaly_rates(df: DataFrame) -> DataFrame:
    """Count and percentage of all rows for each check, one row per check."""
    checks = rate_checks()
    names = list(checks)
    wide = df.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(checks[n]).alias(f"k{i}") for i, n in enumerate(names)],
    )
    rows = [
        F.struct(
            F.lit(n).alias("check"),
            F.col(f"k{i}").alias("rows"),
            pct_half_up(F.col(f"k{i}"), F.col("total")).alias("pct"),
        )
        for i, n in enumerate(names)
    ]
    return _unpivot(wide, rows)


def _report_aggs(df: DataFrame, time_col: str) -> list[Column]:
    checks = anomaly_checks()
    return [
        F.count(F.lit(1)).alias("r_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"r_n{i}") for i, c in enumerate(df.columns)],
        F.min(time_col).alias("r_min_t"),
        F.max(time_col).alias("r_max_t"),
        *[F.count_if(cond).alias(f"r_a{i}") for i, cond in enumerate(checks.values())],
    ]


def _report_rows(columns: Sequence[str]) -> list[Column]:
    def fig(section: str, name: str, value: Column) -> Column:
        return F.struct(
            F.lit(section).alias("section"), F.lit(name).alias("name"), value.cast("string").alias("value")
        )

    rows = [fig("shape", "rows", F.col("r_rows")), fig("shape", "columns", F.lit(len(columns)))]
    rows += [fig("nulls", c, F.col(f"r_n{i}")) for i, c in enumerate(columns)]
    rows += [fig("range", "min_pickup", F.col("r_min_t")), fig("range", "max_pickup", F.col("r_max_t"))]
    rows += [fig("anomaly", n, F.col(f"r_a{i}")) for i, n in enumerate(anomaly_checks())]
    return rows


def profile_report(df: DataFrame, time_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Shape, nulls, pickup range and anomaly counts as (section, name, value) text.

    Everything comes from one aggregate over one scan. Times are written
    'YYYY-MM-DD HH:MM:SS', with fractional seconds only when nonzero.
    """
    return _unpivot(df.agg(*_report_aggs(df, time_col)), _report_rows(df.columns))


def threshold_count(df: DataFrame, col: str = "trip_distance", above: float = 50.0) -> DataFrame:
    """Rows with ``col`` strictly above a threshold."""
    return df.agg(F.lit(float(above)).alias("threshold"), F.count_if(F.col(col) > above).alias("trips"))


def value_range(df: DataFrame, col: str = "fare_amount") -> DataFrame:
    """Largest and smallest value of a column."""
    return df.agg(F.max(col).alias("max_fare"), F.min(col).alias("min_fare"))


def file_name(path_col: str = "_source_file") -> Column:
    """The landed file's name in a lineage path, without its directory.

    A file landed as a folder of part files goes by the name of the folder.
    """
    return F.regexp_extract(F.col(path_col), r"([^/]+\.parquet(?=/[^/]*$)|[^/]*$)", 1)


def rows_by_source_file(raw: DataFrame, time_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Rows per landed file with the pickup times each file covers."""
    return raw.groupBy(file_name().alias("source_file")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(time_col).alias("min_pickup"),
        F.max(time_col).alias("max_pickup"),
    )


def stray_dates(
    raw: DataFrame,
    start: dt.datetime = dt.datetime(2024, 1, 1),
    end: dt.datetime = dt.datetime(2024, 4, 1),
    col: str = "tpep_pickup_datetime",
) -> DataFrame:
    """Rows whose wall-clock pickup is before ``start`` or at/after ``end``.

    Both bounds are ``timestamp_ntz`` literals, so the comparison is pushed
    into the Parquet scan.
    """
    lo = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")
    return raw.filter((F.col(col) < lo) | (F.col(col) >= hi))


def preview(
    df: DataFrame, n: int = 20, cols: Sequence[str] | None = None, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Any ``n`` rows, optionally of chosen columns; with ``order_by``, the
    first ``n`` in that order (planned as a per-partition top-n)."""
    out = df.select(*cols) if cols else df
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)
