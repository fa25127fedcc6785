"""Time expressions.

Landed times are ``timestamp_ntz`` wall-clock values. They are read as
instants in the session time zone (pinned to UTC by every job), and durations
subtract whole epoch seconds: each endpoint is truncated to the second first,
so 00:00:00.9 -> 00:00:01.1 is one second, not zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(c: str | Column) -> Column:
    """A wall-clock timestamp read as an instant in the session time zone."""
    return _col(c).cast("timestamp")


def whole_seconds(c: str | Column) -> Column:
    """Epoch seconds of an instant, fractions of a second dropped."""
    return F.unix_seconds(_col(c))


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """(whole epoch seconds of end - whole epoch seconds of start) / 60, as double."""
    return (whole_seconds(end) - whole_seconds(start)) / F.lit(60)
