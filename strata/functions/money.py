"""Exact money and percentage arithmetic.

Fares are dollars held as doubles with whole cents. Summing doubles drifts and
``round(avg(x), 2)`` breaks ties differently across engines, so sums are taken
over integer cents (a codegen-friendly ``bigint`` sum with map-side partial
aggregation) and every ratio is rounded half up with integer arithmetic. Only
the final, per-group value becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: str | Column) -> Column:
    """A dollar amount as whole cents (``bigint``); null and NaN give null."""
    x = _col(c)
    return F.when(~F.isnan(x), F.round(x * 100)).cast("bigint")


def dollars(cents_col: str | Column) -> Column:
    """Whole cents back to a dollar double (exact to the cent)."""
    return _col(cents_col).cast("double") / F.lit(100.0)


def half_up_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den rounded half up (away from zero) to an integer ``bigint``.

    Both arguments are integers; the result is null when den is 0 or null. The
    arithmetic has 38 digits, so sums over any table fit, also as percentages.
    Uses floor((2|num| + den) / 2den) on exact integers, so no tie is lost to
    floating-point or to a fixed decimal scale.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    a = F.abs(n) * 2 + d
    b = d * 2
    q = F.round((a - F.pmod(a, b)) / b).cast("bigint")
    return F.when(d > 0, F.when(n < 0, -q).otherwise(q))


def mean_half_up(cents_sum: str | Column, count: str | Column) -> Column:
    """Mean in dollars, rounded half up to the cent, from a cent sum and a count."""
    return dollars(half_up_ratio(cents_sum, count))


def pct_half_up(part: str | Column, whole: str | Column) -> Column:
    """part / whole x 100, rounded half up to 2 decimals; null when whole is 0."""
    return half_up_ratio(_col(part).cast("decimal(33,0)") * 10000, whole).cast("double") / F.lit(100.0)
