"""What each stage of a run states about itself, kept as readable text.

Figures are written when a stage ends, also when it fails, to the folder
``figures`` beside the layer tables: one line of JSON per figure, under the run
and the stage. They are not a layer table, so the catalog does not list them.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import os
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "place int, figure string, value double, note string"
STAGES = ("ingest", "cleaning", "reporting", "validation")


def new_run() -> str:
    """A name for a run; names sort by the time the runs began."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"


def _write(spark: SparkSession, root: str, run: str, stage: str, found: dict, error: BaseException | None) -> None:
    rows = [(i, name, None if value is None else float(value), None) for i, (name, value) in enumerate(found.items())]
    if error is not None:
        rows.append((len(rows), "failed", 1.0, f"{type(error).__name__}: {error}".splitlines()[0]))
    path = os.path.join(root, "figures", f"run={run}", f"stage={stage}")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


@contextlib.contextmanager
def stated(spark: SparkSession, root: str, run: str, stage: str) -> Iterator[dict]:
    """Collect a stage's figures in the dictionary given, and write them when it ends.

    If the stage raises, what it had stated so far is kept, with the error as
    the note of a last figure called ``failed``.
    """
    found: dict = {}
    try:
        yield found
    except Exception as error:
        _write(spark, root, run, stage, found, error)
        raise
    _write(spark, root, run, stage, found, None)


def read_figures(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """``run``, ``stage``, ``figure``, ``value`` and ``note`` of the given run, or of all, in the order stated."""
    rows = spark.read.schema(f"{SCHEMA}, run string, stage string").json(os.path.join(root, "figures"))
    if run is not None:
        rows = rows.filter(F.col("run") == run)
    order = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("stage"))
    return rows.orderBy("run", order, "place").select("run", "stage", "figure", "value", "note")
