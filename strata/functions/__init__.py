"""Column-expression helpers: time arithmetic, exact money, rules as data."""

from strata.functions.money import cents, dollars, half_up_ratio, mean_half_up, pct_half_up
from strata.functions.rules import (
    TRIP_RULES,
    Rule,
    first_violation,
    keep_condition,
    measure_is_missing,
    violates_any,
)
from strata.functions.time import duration_minutes, instant, whole_seconds

__all__ = [
    "TRIP_RULES",
    "Rule",
    "cents",
    "dollars",
    "duration_minutes",
    "first_violation",
    "half_up_ratio",
    "instant",
    "keep_condition",
    "mean_half_up",
    "measure_is_missing",
    "pct_half_up",
    "violates_any",
    "whole_seconds",
]
