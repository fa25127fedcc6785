"""Merging the small files that frequent loads leave in the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import shared_root
from strata.sources.layers import Layers
from strata.sources.replace import finish_replacement, replace_partitions

TARGET_BYTES = 128 << 20


def files_by_date(table: DataFrame, by: str = "pickup_date") -> DataFrame:
    """Rows, files and bytes of each date. Only file metadata is read."""
    files = table.groupBy(by, "_metadata.file_path").agg(F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes"))
    return files.groupBy(by).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))


def compact(
    spark: SparkSession, layers: Layers, layer: str = "silver", table: str = "trips_clean", by: str = "pickup_date", target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Rewrite the dates whose rows fit into fewer files of ``target_bytes``; other dates stay as they are.

    A date larger than the target is dealt to as many tasks as it needs files,
    so no task holds much more than one file. The table stays whole if the job
    stops midway (see ``sources.replace``). Returns each date's ``clean_rows``
    and its ``files_before`` and ``files_after``.
    """

    def arrange(rows: DataFrame) -> DataFrame:
        # Equal rows of a date may share a file; which one a row goes to must
        # not change if its task runs again.
        files = F.broadcast(wanted.select(by, "wanted"))
        dealt = rows.join(files, by).withColumn("__file", F.pmod(F.xxhash64(*rows.columns), "wanted"))
        return dealt.repartition(by, "__file").select(*rows.columns)

    shared_root(spark)
    read = lambda: layers.read(spark, layer, table)
    # After a stop, the rows stored for the replacement are moved in as they are.
    finish_replacement(spark, layers, layer, table, by)
    before = files_by_date(read(), by).withColumn("wanted", F.greatest(F.ceil(F.col("bytes") / target_bytes), F.lit(1)))
    before = before.checkpoint()
    wanted = before.filter("files > wanted")
    if not wanted.isEmpty():
        replace_partitions(read().join(F.broadcast(wanted.select(by)), by, "left_semi"), layers, layer, table, by, arrange)
    after = files_by_date(read(), by)
    return before.join(after.select(by, F.col("files").alias("files_after")), by).select(
        by, F.col("rows").alias("clean_rows"), F.col("files").alias("files_before"), "files_after"
    )
