"""File and table scans."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_parquet_glob(spark: SparkSession, pattern: str, schema: StructType | str | None = None) -> DataFrame:
    """Read every Parquet file matching ``pattern`` as one table.

    The schema comes from the file footers unless one is given. The scan is
    lazy, so Catalyst prunes columns and pushes filters into it.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(pattern)


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a headed CSV file, inferring column types unless a schema is given.

    Quoted values keep their leading and trailing spaces; empty unquoted
    fields are null. Inference costs one extra pass over the file, which is
    acceptable for a dimension but should be replaced by ``schema`` for
    large inputs.
    """
    reader = (
        spark.read.option("header", "true")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", "false")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a named catalog table."""
    return spark.table(name)


def scan_date_range(spark: SparkSession, name: str, start, end, col: str = "pickup_date") -> DataFrame:
    """Rows of a date-partitioned table with ``col`` in [start, end].

    The predicate is on the partition column, so Spark lists and reads only
    the matching date folders.
    """
    return spark.table(name).filter(F.col(col).between(F.lit(start), F.lit(end)))


def landed_files(data_dir: str, name: str) -> str:
    """Everything landed for a table: files and folders called ``<name>*.parquet``."""
    return os.path.join(data_dir, f"{name}*.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table: one file, several files or a folder of part files."""
    return spark.read.parquet(landed_files(data_dir, name))
