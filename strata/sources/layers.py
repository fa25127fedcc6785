"""Layer namespaces (bronze, silver, gold) and table sinks.

Tables are registered as ``<prefix>_<layer>.<table>`` in the session catalog
and always written with an explicit path, so a rerun in a new session (whose
catalog has forgotten the table while its files remain) replaces the files
instead of failing. Overwrite replaces both rows and schema.

Parquet overwrite is not atomic: a reader racing the write can see a partly
written table. Jobs that rewrite a table they also read stage the result
first (see ``strata.operators.upsert``).
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LAYERS = ("bronze", "silver", "gold")


def sink_overwrite(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> None:
    """Replace a table's rows and schema. Runs one write job, with no shuffle."""
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("path", path)
        .option("overwriteSchema", "true")
        .saveAsTable(name)
    )


def sink_partitioned(
    df: DataFrame, name: str, path: str, by: Sequence[str] | str = "pickup_date", fmt: str = "parquet", gather: bool = True
) -> None:
    """As ``sink_overwrite``, one directory per value of ``by``; replaces all partitions.

    A rebalance on the partition columns gathers each date's rows into few
    tasks so the table is not shredded into tasks x dates small files, and
    adaptive execution splits a date that holds an outsized share of rows into
    advisory-sized pieces instead of funnelling it through one task. Without
    ``gather`` rows are written where they are, which suits rows that are
    gathered already or come from files of such a table.
    """
    cols = [by] if isinstance(by, str) else list(by)
    (
        (df.hint("rebalance", *cols) if gather else df)
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("path", path)
        .option("overwriteSchema", "true")
        .partitionBy(*cols)
        .saveAsTable(name)
    )


def sink_bucketed(
    df: DataFrame,
    name: str,
    path: str,
    bucket_col: str,
    buckets: int,
    by: Sequence[str] | str | None = "pickup_date",
    fmt: str = "parquet",
) -> None:
    """As ``sink_partitioned``, with rows also hashed into ``buckets`` buckets of ``bucket_col``.

    One shuffle on the bucket column puts each bucket in one task, which
    writes at most one file per date, and the catalog records the bucketing:
    a later join or aggregate on ``bucket_col`` reads the table without
    shuffling it, so merging revisions moves only the revisions. Tasks are
    sized by bucket, not by date, so a date holding an outsized share of rows
    only makes its files larger.
    """
    writer = (
        df.repartition(buckets, bucket_col)
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("path", path)
        .option("overwriteSchema", "true")
    )
    if by:
        writer = writer.partitionBy(*([by] if isinstance(by, str) else list(by)))
    writer.bucketBy(buckets, bucket_col).saveAsTable(name)


@dataclass(frozen=True)
class Layers:
    """Where one deployment's layer tables live.

    ``prefix`` names the catalog namespaces; ``root`` is a folder that every
    executor can reach, holding one sub-folder per layer and table.
    """

    prefix: str
    root: str
    fmt: str = "parquet"

    def schema(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.schema(layer)}.{table}"

    def path(self, layer: str, table: str) -> str:
        return os.path.join(self.root, layer, table)

    def create(self, spark: SparkSession) -> None:
        """Create the three namespaces if absent; an existing one is not an error."""
        for layer in LAYERS:
            location = os.path.join(self.root, layer)
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.schema(layer)}` LOCATION '{location}'")

    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: Sequence[str] | str | None = None,
        bucket: tuple[str, int] | None = None,
        gather: bool = True,
    ) -> None:
        if bucket:
            sink_bucketed(df, self.name(layer, table), self.path(layer, table), bucket[0], bucket[1], partition_by, self.fmt)
        elif partition_by:
            sink_partitioned(df, self.name(layer, table), self.path(layer, table), partition_by, self.fmt, gather)
        else:
            sink_overwrite(df, self.name(layer, table), self.path(layer, table), self.fmt)

    def read(self, spark: SparkSession, layer: str, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a layer table by name, or from its folder when the catalog forgot it.

        A partitioned table reads back with its partition column last, so
        ``columns`` restores a canonical order.
        """
        try:
            df = spark.table(self.name(layer, table))
        except AnalysisException:
            df = spark.read.format(self.fmt).load(self.path(layer, table))
        return df.select(*columns) if columns else df

    def replace_partitions(
        self, spark: SparkSession, layer: str, source: str, target: str, by: str, dates: Sequence[dt.date]
    ) -> None:
        """Give the partitions ``dates`` of ``target`` the rows of ``source``; other partitions stay as they are.

        ``source`` holds rows of these dates only, laid out like ``target``, so
        they are written straight out, without a shuffle. A date without rows
        in ``source`` is emptied.
        """
        self.register(spark, layer, target, partitioned=True)
        name, rows = self.name(layer, target), self.read(spark, layer, source)
        columns = spark.table(name).columns
        # The mode stored with the table, which full overwrites set to static,
        # wins over the session's and the writer's.
        mode = f"ALTER TABLE {name} SET SERDEPROPERTIES ('partitionOverwriteMode' = '%s')"
        spark.sql(mode % "dynamic")
        rows.select(*columns).write.insertInto(name, overwrite=True)
        spark.sql(mode % "static")
        filled = {r[by] for r in rows.select(by).distinct().collect()}
        self.empty_partitions(spark, layer, target, by, sorted(set(dates) - filled))

    def empty_partitions(self, spark: SparkSession, layer: str, table: str, by: str, values: Sequence) -> None:
        """Remove all rows of the partitions with these values."""
        name = self.name(layer, table)
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in spark.table(name).schema if f.name != by)
        for value in values:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({by} = '{value}') SELECT {nothing} WHERE false")

    def put(self, df: DataFrame, layer: str, table: str, by: Sequence[str], gather: bool = True) -> None:
        """Give the partitions that ``df`` has rows of these rows; all others keep their files.

        Writing the same rows again leaves the table as it is, so a step that
        stopped midway can be repeated. A table that does not exist yet is
        created, also when there are no rows; a column it lacks is an error.
        Rows are gathered by partition first. Without ``gather`` the tasks that
        read them write them, which moves nothing and suits rows that come
        straight from files and go to one partition.
        """
        spark, name = df.sparkSession, self.name(layer, table)
        if not self.register(spark, layer, table, partitioned=True):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {self.fmt} "
                f"PARTITIONED BY ({', '.join(by)}) LOCATION '{self.path(layer, table)}'"
            )
        stored = spark.table(name).columns
        if unknown := sorted(set(df.columns) - set(stored)):
            raise ValueError(f"{name} has no column {', '.join(unknown)}")
        # The mode stored with the table, which full overwrites set to static,
        # wins over the session's and the writer's.
        spark.sql(f"ALTER TABLE {name} SET SERDEPROPERTIES ('partitionOverwriteMode' = 'dynamic')")
        rows = df.select(*stored)
        (rows.hint("rebalance", *by) if gather else rows).write.insertInto(name, overwrite=True)

    def register(self, spark: SparkSession, layer: str, table: str, partitioned: bool = False) -> bool:
        """Register a table whose files exist but which this session's catalog
        does not know (a new session over an in-memory catalog).

        Returns False when there are no files. Partitions are recovered from
        the folder layout; a bucketed table is registered without its bucket
        spec, so it reads correctly but joins on the bucket key shuffle.
        """
        if self.exists_in_catalog(spark, layer, table):
            return True
        try:
            spark.read.format(self.fmt).load(self.path(layer, table)).schema
        except AnalysisException:
            return False
        self.create(spark)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(layer, table)} USING {self.fmt} "
            f"LOCATION '{self.path(layer, table)}'"
        )
        if partitioned:
            spark.sql(f"ALTER TABLE {self.name(layer, table)} RECOVER PARTITIONS")
        return True

    def exists_in_catalog(self, spark: SparkSession, layer: str, table: str) -> bool:
        return spark.catalog.tableExists(table, self.schema(layer))

    def buckets(self, spark: SparkSession, layer: str, table: str) -> int | None:
        """The table's bucket count as recorded in the catalog, if bucketed."""
        try:
            rows = spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(layer, table)}").collect()
        except AnalysisException:
            return None
        for r in rows:
            if r["col_name"] == "Num Buckets":
                return int(r["data_type"])
        return None

    def exists(self, spark: SparkSession, layer: str, table: str) -> bool:
        try:
            self.read(spark, layer, table)
            return True
        except AnalysisException:
            return False


def layer_tables(spark: SparkSession, layers: Layers) -> DataFrame:
    """Create the layer namespaces if absent and list each one's tables.

    Returns ``(layer, table_name)`` rows with lower-case names. The listing is
    catalog metadata, a handful of names per namespace.
    """
    layers.create(spark)
    rows = []
    for layer in LAYERS:
        for t in spark.catalog.listTables(layers.schema(layer)):
            if not t.isTemporary:
                rows.append((layer, t.name.lower()))
    schema = "layer string, table_name string"
    return spark.createDataFrame(rows, schema).orderBy(F.col("layer"), F.col("table_name"))
