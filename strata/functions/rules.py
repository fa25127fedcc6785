"""Cleaning rules as data.

A rule names a column, a comparison, a bound and the label recorded when a
row breaks it. One ordered list drives the keep filter, the quarantine label,
rule-impact comparisons and row reconciliation, so a threshold is written
once.

Spark's comparison semantics are the ones the labels promise: a null breaks
no rule (the comparison is null) yet fails the keep filter, and NaN sorts
above every number, so a NaN fare breaks ``fare_amount >= 500``. A NaN passes
no keep filter, whichever bounds a rule set has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_BREAKS = {
    "<=": lambda c, b: c <= b,
    ">=": lambda c, b: c >= b,
    "<": lambda c, b: c < b,
    ">": lambda c, b: c > b,
}
# NaN sorts above every number, so only the lower bounds have to rule it out.
_KEEPS = {
    "<=": lambda c, b: (c > b) & ~F.isnan(c),
    ">=": lambda c, b: c < b,
    "<": lambda c, b: (c >= b) & ~F.isnan(c),
    ">": lambda c, b: c <= b,
}


@dataclass(frozen=True)
class Rule:
    """A row breaks the rule when ``column <op> bound`` holds."""

    column: str
    op: str
    bound: float

    @property
    def label(self) -> str:
        bound = int(self.bound) if float(self.bound).is_integer() else self.bound
        return f"{self.column} {self.op} {bound}"

    def breaks(self) -> Column:
        return _BREAKS[self.op](F.col(self.column), F.lit(self.bound))

    def keeps(self) -> Column:
        return _KEEPS[self.op](F.col(self.column), F.lit(self.bound))


# The trip cleaning rules, in priority order; the labels are the exact
# rejection_reason strings.
TRIP_RULES: tuple[Rule, ...] = (
    Rule("fare_amount", "<=", 0),
    Rule("fare_amount", ">=", 500),
    Rule("trip_distance", "<=", 0),
    Rule("trip_distance", ">=", 100),
    Rule("trip_duration_min", "<=", 0),
    Rule("trip_duration_min", ">=", 180),
)


def keep_condition(rules: Sequence[Rule] = TRIP_RULES) -> Column:
    """True only when every rule's complement holds; null or NaN fail."""
    cond = None
    for rule in rules:
        cond = rule.keeps() if cond is None else cond & rule.keeps()
    return cond if cond is not None else F.lit(True)


def first_violation(rules: Sequence[Rule] = TRIP_RULES) -> Column:
    """Label of the first rule broken, or null when none is."""
    expr = None
    for rule in rules:
        expr = F.when(rule.breaks(), F.lit(rule.label)) if expr is None else expr.when(rule.breaks(), F.lit(rule.label))
    return expr if expr is not None else F.lit(None).cast("string")


def violates_any(rules: Sequence[Rule] = TRIP_RULES) -> Column:
    """True when some rule is broken (never null)."""
    return first_violation(rules).isNotNull()


def measure_is_missing(rules: Sequence[Rule] = TRIP_RULES) -> Column:
    """True when a measured column is null or NaN (never null)."""
    cols = sorted({r.column for r in rules})
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull() | F.coalesce(F.isnan(F.col(c)), F.lit(False))
    return cond
