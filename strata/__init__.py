"""Strata: composable PySpark operators that turn raw trip and vehicle-report
files into trusted reporting tables (bronze -> silver -> gold).

Every transform is a lazy ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst prunes columns, pushes filters into
the Parquet scan and keeps the work inside whole-stage code generation. Only
sinks, validation and the pipeline runner trigger actions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
