"""Session helpers: the UTC pin and the shared working folder.

Trip durations and pickup dates depend on the session time zone, because the
landed timestamps are wall-clock values without a zone. Every job pins the
session to UTC so that a daylight-saving change never alters a duration.

Staging tables, stream checkpoints and lineage cuts must live in storage that
every executor can reach. The folder comes from ``spark.checkpoint.dir``; a
local session without that setting gets a fresh temporary folder instead,
while a cluster session without it is refused.
"""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def pin_utc(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return (spark.conf.get("spark.master", None) or "").startswith("local")


@contextlib.contextmanager
def scoped_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings for the actions inside the block, then restore them."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for staging data and checkpoints.

    Read from ``spark.checkpoint.dir``. Only a local session may fall back to
    a new temporary folder, which is then recorded in the session so that
    later calls agree.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at storage shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="strata-")
        spark.conf.set(CHECKPOINT_KEY, root)
    # DataFrame.checkpoint() writes under the context's checkpoint folder;
    # point it at the shared root when nothing else has.
    context = getattr(spark, "sparkContext", None)
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root, unique to this call."""
    return os.path.join(shared_root(spark), "strata", f"{label}-{uuid.uuid4().hex[:12]}")


def scale_settings(input_bytes: int, cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of Parquet on ``cores`` executor cores.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    (never fewer than two per core); adaptive execution then coalesces small
    partitions, splits skewed join partitions and rebalanced writes, and
    converts joins to broadcasts from run-time sizes. Scan splits match the
    shuffle target, so a task's working set stays the same throughout.
    Streaming state lives in RocksDB, off the JVM heap, so de-duplication and
    window state can outgrow executor memory.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.session.timeZone": "UTC",
    }


def build_session(app_name: str = "strata", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
