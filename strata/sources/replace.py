"""Replacing whole partitions of a table so that it stays whole if the job stops.

Spark first deletes a partition's files and then moves the new ones in. Here the
new rows are stored beside the table first, and the catalog points the partitions
there while their own folders are rewritten. Whoever reads the table by name sees
all old rows of a partition or all new ones. A replacement that stopped midway is
finished by the next call from the rows it had stored.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from strata.session import scoped_conf
from strata.sources.layers import Layers


def _place(layers: Layers, table: str, part: str) -> str:
    return os.path.join(layers.root, "replacements", table, part)


def _note(spark: SparkSession, layers: Layers, table: str, ready: bool, emptied: Sequence[str] = ()) -> None:
    note = spark.createDataFrame([(ready, list(emptied))], "ready boolean, emptied array<string>")
    note.coalesce(1).write.mode("overwrite").parquet(_place(layers, table, "note"))


def _waiting(spark: SparkSession, layers: Layers, table: str) -> list[str] | None:
    """Partitions to empty, if stored rows wait to be moved in; a note that is half written says they are in."""
    try:
        note = spark.read.parquet(_place(layers, table, "note")).first()
    except AnalysisException:
        return None
    return note["emptied"] if note and note["ready"] else None


# Larger than any stored file, so that each is read and written by one task of its own.
WHOLE_FILE = str(4 << 30)


def _move_in(spark: SparkSession, layers: Layers, layer: str, table: str, by: str, emptied: Sequence[str]) -> None:
    """Write the stored rows over their partitions, file by file as they were dealt, without a shuffle."""
    name, path, stored = layers.name(layer, table), layers.path(layer, table), _place(layers, table, "rows")
    # Without any row there are no files to read a schema from.
    rows = spark.read.schema(spark.table(name).schema).parquet(stored)
    values = [r[by] for r in rows.select(by).distinct().collect()]

    part = lambda value: f"PARTITION ({by} = '{value}')"

    def point(folder: str) -> None:
        place = lambda value: f"LOCATION '{os.path.join(folder, f'{by}={value}')}'"
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(lambda value: spark.sql(f"ALTER TABLE {name} {part(value)} SET {place(value)}"), values))
        spark.catalog.refreshTable(name)

    if values:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(part, values))}")
    point(stored)
    settings = {
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.files.maxPartitionBytes": WHOLE_FILE,
        "spark.sql.files.openCostInBytes": WHOLE_FILE,
    }
    with scoped_conf(spark, settings):
        rows.write.mode("overwrite").partitionBy(by).format(layers.fmt).save(path)
    point(path)
    layers.empty_partitions(spark, layer, table, by, emptied)
    _note(spark, layers, table, False)


def finish_replacement(spark: SparkSession, layers: Layers, layer: str, table: str, by: str) -> None:
    """Finish a replacement that stopped midway, if there is one."""
    layers.register(spark, layer, table, partitioned=True)
    emptied = _waiting(spark, layers, table)
    if emptied is not None:
        _move_in(spark, layers, layer, table, by, emptied)


def replace_partitions(
    df: DataFrame,
    layers: Layers,
    layer: str,
    table: str,
    by: str,
    arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    values: Sequence = (),
) -> None:
    """Give every partition that ``df`` has rows of these rows instead of its own.

    Partitions among ``values`` without such rows are emptied. ``df`` may read the table. ``by`` is its only partition column, without
    nulls. ``arrange`` deals the rows to tasks, each of which writes one file per
    partition. Partitions are changed one by one in the catalog, so they should
    number thousands at most.
    """
    spark = df.sparkSession
    finish_replacement(spark, layers, layer, table, by)
    stored = _place(layers, table, "rows")
    arrange(df).write.mode("overwrite").partitionBy(by).parquet(stored)
    filled = {str(r[by]) for r in spark.read.schema(df.schema).parquet(stored).select(by).distinct().collect()} if values else set()
    emptied = sorted({str(v) for v in values} - filled)
    _note(spark, layers, table, True, emptied)
    _move_in(spark, layers, layer, table, by, emptied)
