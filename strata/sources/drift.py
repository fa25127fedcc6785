"""Landed files whose columns differ in name, type and number, read as one table.

Publishers rename a column's case, widen a type or add a column from one month
to the next. Names that differ only in case are one column, a column that a file
lacks is null there, and types are joined to one that holds every value. The
result depends on the files alone, not on the order in which they landed.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources.lineage import add_lineage

# Each type holds all values of those before it in its row.
_WIDER = (
    ("tinyint", "smallint", "int", "bigint"),
    ("tinyint", "smallint", "int", "double"),
    ("tinyint", "smallint", "float", "double"),
    ("date", "timestamp_ntz"),
)


class SchemaConflictError(ValueError):
    """No type holds all values of a column."""


def _holds(wide: str, narrow: str) -> bool:
    return wide == narrow or any(wide in row and narrow in row[: row.index(wide)] for row in _WIDER)


def joined_type(a: str, b: str) -> str | None:
    """The narrowest type that holds all values of both, if there is one."""
    both = [t for row in _WIDER for t in row if _holds(t, a) and _holds(t, b)]
    return a if a == b else min(both, key=lambda t: sum(_holds(t, other) for row in _WIDER for other in row), default=None)


def landed_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the Parquet files that match, also in matching folders."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    return sorted(r["path"] for r in found.load(pattern).select("path").collect())


def _schemas(spark: SparkSession, files: list[str]) -> dict[str, list[str]]:
    """Files by schema, as JSON. Only footers are read, several at a time."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        found = pool.map(lambda file: spark.read.parquet(file).schema.json(), files)
        by = defaultdict(list)
        for file, schema in zip(files, found):
            by[schema].append(file)
    return by


def _losing(scans: list[DataFrame], kinds: list[dict[str, tuple[str, str]]], target: dict[str, str]) -> set[str]:
    """Columns of which some value would not survive the cast to its target type."""
    losing = set()
    for scan, columns in zip(scans, kinds):
        doubtful = {key: name for key, (name, kind) in columns.items() if key in target and not _holds(target[key], kind)}
        if doubtful:
            there = {k: F.col(f"`{n}`").try_cast(target[k]).try_cast(columns[k][1]) for k, n in doubtful.items()}
            checks = [F.count_if(~there[k].eqNullSafe(F.col(f"`{n}`"))).alias(k) for k, n in doubtful.items()]
            losing |= {k for k, lost in scan.agg(*checks).first().asDict().items() if lost}
    return losing


def scan_drifting(spark: SparkSession, pattern: str, declared: str = "", source: str | None = None) -> DataFrame:
    """Every file that matches ``pattern`` as one table; no value is lost or changed.

    ``declared`` lists the expected columns (as DDL). They come first, under the
    names and types given there; a type gives way to a wider one only if a file
    holds a value that does not fit. Other columns follow by name, spelt as in
    most files. A column without any type for all its values raises
    ``SchemaConflictError``. With ``source``, lineage columns are added. Files
    of one schema are read by one scan, so the plan grows with the number of
    schemas, not of files.
    """
    by = _schemas(spark, landed_files(spark, pattern))
    scans = [spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(*files) for schema, files in by.items()]
    kinds = [{f.name.lower(): (f.name, f.dataType.simpleString()) for f in scan.schema} for scan in scans]
    expected = {f.name.lower(): f for f in StructType.fromDDL(declared)} if declared else {}
    joined: dict[str, str | None] = {}
    names = defaultdict(Counter)
    for files, columns in zip(by.values(), kinds):
        for key, (name, kind) in columns.items():
            known = joined.get(key, kind)
            joined[key] = known and joined_type(known, kind)
            names[key][name] += len(files)
    target = {key: f.dataType.simpleString() for key, f in expected.items()}
    for key in _losing(scans, kinds, target):
        target[key] = joined[key] and joined_type(joined[key], target[key])
    target |= {key: joined[key] for key in sorted(joined) if key not in target}
    if unclear := sorted(key for key, kind in target.items() if kind is None):
        found = {key: sorted({columns[key][1] for columns in kinds if key in columns}) for key in unclear}
        raise SchemaConflictError(f"no type holds all values of these columns: {found}")
    spelt = {key: expected[key].name if key in expected else min(names[key], key=lambda n: (-names[key][n], n)) for key in target}
    parts = []
    for scan, columns in zip(scans, kinds):
        rows = add_lineage(scan, source) if source is not None else scan
        lineage = rows.columns[len(scan.columns) :]
        values = [F.col(f"`{columns[k][0]}`") if k in columns else F.lit(None) for k in target]
        parts.append(rows.select(*[v.cast(target[k]).alias(spelt[k]) for k, v in zip(target, values)], *lineage))
    return reduce(DataFrame.unionAll, parts)

