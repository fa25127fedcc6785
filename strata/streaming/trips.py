"""Streaming trip operators.

The batch rules are reused unchanged. Event time is the typed ``pickup_ts``
(a watermark needs an instant, not a wall-clock ``timestamp_ntz``), rows are
cleaned and bounded to the data set's period before the watermark is set, so
one stray far-future pickup cannot make every later row late, and every
stateful operator keeps state only until the watermark passes it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import cents, mean_half_up
from strata.functions.rules import first_violation, keep_condition
from strata.operators.derive import typed_trips
from strata.operators.enrich import enrich_left
from strata.sources.lineage import add_lineage

PERIOD_START = dt.date(2024, 1, 1)
PERIOD_END = dt.date(2024, 3, 31)


def start_available(writer, checkpoint: str, path: str | None = None, partition_by: list[str] | None = None):
    """Start a query that processes every available file and then stops."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start(path) if path is not None else w.start()


def run_available(writer, checkpoint: str, path: str | None = None, partition_by: list[str] | None = None):
    """As ``start_available``, waiting until the query has stopped."""
    query = start_available(writer, checkpoint, path, partition_by)
    query.awaitTermination()
    return query


def stream_ingest(stream: DataFrame, table_path: str, checkpoint: str, source: str) -> None:
    """Append newly landed files to the raw table with lineage, exactly once.

    The file sink commits each micro-batch in its own log and the source
    records the files it has read in the checkpoint, so a stop and restart
    neither loses nor repeats rows. ``_ingested_at`` is the instant of the
    micro-batch that appended the row.
    """
    rows = add_lineage(stream, source)
    run_available(rows.writeStream.format("parquet").outputMode("append"), checkpoint, table_path)


def clean_stream(stream: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Typed rows passing the batch rules with pickup dates in [start, end]; repeats kept."""
    typed = typed_trips(stream)
    in_period = F.col("pickup_date").between(F.lit(start), F.lit(end))
    return typed.filter(keep_condition() & in_period)


def stream_cleanse(stream: DataFrame, clean_path: str, rejected_path: str, checkpoint_root: str) -> None:
    """Split the stream into a clean sink (partitioned by pickup date) and a rejected sink.

    One query and one checkpoint per sink, running side by side; each keeps
    its own progress, so a restart repeats no row in either. Rows with a null
    or NaN measure that break no rule go to neither sink.
    """
    labelled = typed_trips(stream).withColumn("rejection_reason", first_violation())
    clean = labelled.filter(keep_condition())
    rejected = labelled.filter(F.col("rejection_reason").isNotNull())
    queries = [
        start_available(
            clean.writeStream.format("parquet").outputMode("append"),
            os.path.join(checkpoint_root, "clean"),
            clean_path,
            partition_by=["pickup_date"],
        ),
        start_available(
            rejected.writeStream.format("parquet").outputMode("append"),
            os.path.join(checkpoint_root, "rejected"),
            rejected_path,
        ),
    ]
    for query in queries:
        query.awaitTermination()


def stream_dedup(clean: DataFrame, key: str = "trip_id", delay: str = "2 hours") -> DataFrame:
    """At most one row per key; state for a key is dropped once the watermark passes it."""
    return clean.withWatermark("pickup_ts", delay).dropDuplicatesWithinWatermark([key])


def hourly_windows(clean: DataFrame, size: str = "1 hour", delay: str = "2 hours") -> DataFrame:
    """Trips and exact mean fare per tumbling pickup window, emitted once final."""
    agg = (
        clean.withWatermark("pickup_ts", delay)
        .groupBy(F.window("pickup_ts", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("total_trips"), F.sum(cents("fare_amount")).alias("__cents"))
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "total_trips",
        mean_half_up("__cents", "total_trips").alias("avg_fare"),
    )


def zone_windows(clean: DataFrame, size: str = "1 hour", delay: str = "2 hours") -> DataFrame:
    """Trips per tumbling pickup window and pickup zone, emitted once final."""
    agg = (
        clean.withWatermark("pickup_ts", delay)
        .groupBy(F.window("pickup_ts", size).alias("w"), F.col("PULocationID"))
        .agg(F.count(F.lit(1)).alias("total_trips"))
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "PULocationID", "total_trips"
    )


def name_zone_windows(windows: DataFrame, zones: DataFrame) -> DataFrame:
    """Attach zone name and borough to finalised zone windows (one row per lookup match)."""
    joined = enrich_left(windows, zones, "PULocationID", "LocationID", ["Zone", "Borough"])
    return joined.select("window_start", "window_end", "PULocationID", "Zone", "Borough", "total_trips")


def split_late(
    spark: SparkSession, stream: DataFrame, on_time_path: str, late_path: str, checkpoint: str,
    delay_minutes: int = 120, window_minutes: int = 60,
) -> None:
    """Set aside rows whose window had closed when they arrived.

    A window is closed once its end is at or before the watermark; a row
    behind the watermark whose window is still open counts and is on time.

    The watermark of a micro-batch is the latest pickup seen in earlier
    micro-batches minus the delay, which is how Spark's own watermark
    advances. Each batch's rows are split against it into an on-time sink and
    a late sink, and the running latest pickup is recorded per batch in the
    checkpoint folder. Batch ids make a replayed batch overwrite its own
    output, so a restart writes nothing twice.
    """
    progress = os.path.join(checkpoint, "event_time_progress")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Each batch records the latest pickup seen up to and including it,
        # so the next batch reads one single-row file, however long the
        # stream has run.
        latest = None
        if batch_id > 0:
            latest = spark.read.parquet(os.path.join(progress, f"batch={batch_id - 1}")).first()["max_pickup"]
        mark = None if latest is None else latest - dt.timedelta(minutes=delay_minutes)
        size = 60 * window_minutes
        window_end = (F.floor(F.unix_seconds("pickup_ts") / size) + 1) * size
        late_cond = F.lit(False) if mark is None else window_end <= F.unix_seconds(F.lit(mark))
        tagged = batch.withColumn("__late", late_cond).withColumn("watermark", F.lit(mark).cast("timestamp"))
        tagged.filter(~F.col("__late")).drop("__late", "watermark").write.mode("overwrite").parquet(
            os.path.join(on_time_path, f"batch_id={batch_id}")
        )
        tagged.filter(F.col("__late")).drop("__late").write.mode("overwrite").parquet(
            os.path.join(late_path, f"batch_id={batch_id}")
        )
        seen = batch.agg(F.max("pickup_ts").alias("m")).select(
            F.greatest(F.col("m"), F.lit(latest).cast("timestamp")).alias("max_pickup")
        )
        seen.write.mode("overwrite").parquet(os.path.join(progress, f"batch={batch_id}"))

    run_available(stream.writeStream.foreachBatch(handle), os.path.join(checkpoint, "query"))
