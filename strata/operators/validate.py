"""Post-run row-count validation."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


# Error conditions of a table that does not exist; any other error is raised.
MISSING = ("TABLE_OR_VIEW_NOT_FOUND", "PATH_NOT_FOUND", "SCHEMA_NOT_FOUND")

log = logging.getLogger("strata.validate")


class ValidationError(ValueError):
    """At least one table's row count differs from its expected count."""


def validate_row_counts(
    spark: SparkSession,
    expected: Mapping[str, int],
    reader: Callable[[str], DataFrame],
) -> DataFrame:
    """(table_name, expected, actual, ok) for every table in ``expected``.

    ``reader`` maps a table name to its DataFrame. Each count is a scan of
    the table's Parquet footers and row groups, never a collect of rows. A
    table that does not exist counts as a mismatch with null actual.
    """
    def count(name: str) -> int | None:
        try:
            return reader(name).count()
        except LookupError:
            return None  # no table of that name is known
        except AnalysisException as error:
            if error.getCondition() in MISSING:
                return None
            raise

    # Every table is counted, concurrently, before anything is judged.
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(expected)))) as pool:
        actuals = list(pool.map(count, expected))
    rows = [
        (name, int(want), actual, actual is not None and actual == int(want))
        for (name, want), actual in zip(expected.items(), actuals)
    ]
    schema = "table_name string, expected bigint, actual bigint, ok boolean"
    return spark.createDataFrame(rows, schema).orderBy("table_name")


def assert_valid(report: DataFrame) -> DataFrame:
    """Raise ``ValidationError`` naming every mismatching table; return the report otherwise."""
    rows = report.collect()
    for r in rows:
        log.info("%s %s: expected %s, actual %s", "ok" if r["ok"] else "MISMATCH", r["table_name"], r["expected"], r["actual"])
    bad = sorted(r["table_name"] for r in rows if not r["ok"])
    if bad:
        counts = "; ".join(f"{r['table_name']}: expected {r['expected']}, actual {r['actual']}" for r in rows)
        raise ValidationError(f"row counts differ from expected for: {', '.join(bad)} ({counts})")
    return report
