"""Arrow helper shared by the operators that read whole texts."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import strata

# Texts handled together inside a task. Small, so that one batch of very long
# texts and what is derived from it stay far below a worker's memory.
ROWS_PER_STEP = 256


_shipped: set[str] = set()


def ship_library(context: SparkContext) -> None:
    """Give executors this library, once per application; they need not have it installed."""
    if context.applicationId not in _shipped:
        package = Path(strata.__file__).parent
        archive = Path(tempfile.mkdtemp(prefix="strata-library-")) / package.name
        context.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))
        _shipped.add(context.applicationId)


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand over no more rows at once than are handled together.

    Each task holds a batch twice, in the JVM and in Python; Spark's default of
    10,000 whole texts takes many times the memory of the work on them. The
    setting stays, since it counts when a query runs. A smaller one is kept.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= ROWS_PER_STEP:
        spark.conf.set(key, str(ROWS_PER_STEP))


def map_batches(
    df: DataFrame,
    schema: str,
    build: Callable[[], Callable[[pa.RecordBatch], dict[str, object]]],
) -> DataFrame:
    """Run a function over small Arrow batches of ``df``, inside its partitions.

    ``build`` is called once per task and returns the function, so expensive
    set-up (vocabularies, compiled patterns, models) is not repeated per batch.
    The function returns the columns of ``schema``, all of one length.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    ship_library(df.sparkSession.sparkContext)
    bound_batches(df.sparkSession)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = build()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_STEP):
                columns = work(batch.slice(start, ROWS_PER_STEP))
                yield pa.RecordBatch.from_arrays(
                    [
                        c.cast(f.type) if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type)
                        for f in arrow
                    ],
                    schema=arrow,
                )

    return df.mapInArrow(run, schema)


def add_from_text(
    df: DataFrame, text_col: str, added: dict[str, str], build: Callable[[], Callable[[list], dict[str, object]]]
) -> DataFrame:
    """``df`` with columns added that a function makes of its texts, without a join.

    ``added`` maps the new columns to their types. Other columns may have any
    names and types, and keep their values; one named like a new column gives
    way to it.
    """
    place, names = df.columns.index(text_col), [f"c{i}" for i in range(len(df.columns))]

    def build_row():
        work = build()
        return lambda batch: {**dict(zip(names, batch.columns)), **work(batch.column(place).to_pylist())}

    kinds = [f.dataType.simpleString() for f in df.schema]
    schema = ", ".join(f"{name} {kind}" for name, kind in [*zip(names, kinds), *added.items()])
    kept = [F.col(name).alias(old) for name, old in zip(names, df.columns) if old.lower() not in map(str.lower, added)]
    return map_batches(df.toDF(*names), schema, build_row).select(*kept, *added)
