"""The trip pipeline: ingest -> clean -> report -> validate.

Each stage reads only the tables the previous stage wrote, so a stage can be
rerun on its own, and a failed stage raises before the next one starts.
Row counts are taken with ``DataFrame.observe`` during the writes instead of
separate counting jobs, and the fare fences are computed once per run and
reused for the outlier table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import pct_half_up
from strata.functions.rules import first_violation
from strata.operators.derive import TYPED_COLUMNS, typed_trips
from strata.operators.enrich import assert_unique_keys
from strata.operators.outliers import Fences, fence_bounds, iqr_outliers, outlier_kpis
from strata.operators.quality import clean_trips, clean_trips_by_date
from strata.operators.reports import (
    demand_by_zone_from,
    fare_by_distance_from,
    fare_quartiles_from,
    gold_rollup,
    trips_by_hour_from,
)
from strata.operators.validate import assert_valid, validate_row_counts
from strata.session import pin_utc, shared_root
from strata.sources.drift import scan_drifting
from strata.sources.figures import new_run, stated
from strata.sources.files import scan_csv, scan_parquet_glob
from strata.sources.layers import Layers
from strata.sources.lineage import LINEAGE, add_lineage

DEFAULT_SOURCE = "trip feed Q1 2024"

log = logging.getLogger("strata.pipeline")

# Every table the pipeline writes, as (layer, table).
PIPELINE_TABLES = (
    ("bronze", "trips_raw"),
    ("silver", "trips_clean"),
    ("silver", "trips_rejected"),
    ("gold", "trips_by_hour"),
    ("gold", "demand_by_zone"),
    ("gold", "fare_by_distance"),
    ("gold", "outliers"),
)
LAYER_OF = {table: layer for layer, table in PIPELINE_TABLES}

CLEAN_KEY = "trip_id"


@dataclass
class PipelineConfig:
    """Where the landed files are and where the layer tables go.

    ``landing`` is a glob over the raw trip Parquet files; ``zones`` is the
    zone lookup, a headed CSV or a Parquet file per ``zones_format``.
    ``expected_counts`` maps table names to row counts checked after the run.
    ``clean_buckets`` buckets the clean table by trip id, for deployments that
    merge corrections all the time. ``rejected_by`` partitions the rejected table,
    which a stream of corrections needs to be by ``pickup_date``. ``run`` names the run under which its figures
    are kept.
    """

    landing: str
    zones: str
    layers: Layers
    zones_format: str = "csv"
    source_label: str = DEFAULT_SOURCE
    expected_counts: Mapping[str, int] | None = None
    check_zone_keys: bool = False
    k: float = 1.5
    rel_error: float = 0.01
    exact_fences: bool = True
    clean_buckets: int | None = None
    rejected_by: str | None = None
    stats: dict = field(default_factory=dict)
    run: str = field(default_factory=new_run)


def run_together(*actions: Callable[[], object]) -> list:
    """Run independent Spark actions as concurrent jobs and wait for all.

    Spark schedules jobs submitted from separate threads side by side, so two
    writes that each leave cores idle (a short table, a skewed last task)
    share the cluster instead of queueing. The first failure is raised after
    every job has finished.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]


def load_zones(spark: SparkSession, cfg: PipelineConfig) -> DataFrame:
    if cfg.zones_format == "csv":
        return scan_csv(spark, cfg.zones)
    return spark.read.format(cfg.zones_format).load(cfg.zones)


def ingest_files(
    spark: SparkSession,
    landing: str,
    layers: Layers,
    source_label: str = DEFAULT_SOURCE,
    run: str | None = None,
    columns: str | None = None,
) -> int:
    """Land every file matching ``landing`` as the raw table with lineage.

    ``columns`` is for files whose columns differ: it lists the expected ones (as
    DDL, may be empty), and the files are joined by ``sources.drift``.

    Creates the layer namespaces if absent, replaces any earlier load (rows
    and schema) and returns the number of rows read. Like every stage, it keeps
    its figures under ``run`` (see ``strata.sources.figures``).
    """
    pin_utc(spark)
    layers.create(spark)
    obs = Observation("ingest")
    with stated(spark, layers.root, run or new_run(), "ingest") as figures:
        if columns is None:
            raw = add_lineage(scan_parquet_glob(spark, landing), source_label)
        else:
            raw = scan_drifting(spark, landing, columns, source_label)
        layers.write(raw.observe(obs, F.count(F.lit(1)).alias("rows")), "bronze", "trips_raw")
        figures["rows_read"] = rows = int(obs.get["rows"])
        figures["rows_written"] = layers.read(spark, "bronze", "trips_raw").count()
    log.info("ingested %d rows from %s into %s", rows, landing, layers.name("bronze", "trips_raw"))
    return rows


def ingest(spark: SparkSession, cfg: PipelineConfig) -> int:
    rows = ingest_files(spark, cfg.landing, cfg.layers, cfg.source_label, cfg.run)
    cfg.stats["raw_rows"] = rows
    return rows


def clean_layout(spark: SparkSession, buckets: int | None) -> tuple[str, int] | None:
    """The clean table's bucketing by trip id, or none.

    Buckets let merges of revisions read the table without a shuffle, and
    multiply with dates into files. Their number is the caller's choice at
    every size; Spark's own limit is checked before anything is written.
    """
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    if buckets and not 0 < buckets <= most:
        raise ValueError(f"clean_buckets must be between 1 and {most}, not {buckets}")
    return (CLEAN_KEY, buckets) if buckets else None


def clean_table(
    spark: SparkSession, raw: DataFrame, layers: Layers, buckets: int | None = None, run: str | None = None,
    rejected_by: str | None = None,
) -> dict[str, int]:
    """Write the clean table (partitioned by pickup date, all partitions
    replaced, bucketed by trip id on request) and the rejected table from ``raw``;
    returns the observed raw, clean and rejected counts. A trip that several
    landed files hold is one clean trip.

    Two writes: the clean branch shuffles whole rows once, to their date, and
    looks for repeats only among trips whose id comes again (with map-side partial
    aggregation, so a large group of copies collapses before the shuffle); with
    buckets it shuffles once to drop repeats and once to lay them out. The
    rejected branch is a filter with no shuffle.
    """
    pin_utc(spark)
    clean_obs = Observation("clean")
    layout = clean_layout(spark, buckets)
    cleaned = clean_trips(raw, origin=LINEAGE) if layout else clean_trips_by_date(raw, origin=LINEAGE)
    cleaned = cleaned.observe(clean_obs, F.count(F.lit(1)).alias("rows"))

    rej_obs = Observation("rejected")
    typed = typed_trips(raw).observe(
        rej_obs,
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(first_violation().isNotNull()).alias("rejected_rows"),
    )
    rejected = typed.withColumn("rejection_reason", first_violation()).filter(
        F.col("rejection_reason").isNotNull()
    )
    with stated(spark, layers.root, run or new_run(), "cleaning") as figures:
        run_together(
            lambda: layers.write(cleaned, "silver", "trips_clean", partition_by="pickup_date", bucket=layout, gather=False),
            lambda: layers.write(rejected, "silver", "trips_rejected", partition_by=rejected_by),
        )
        counts = {
            "raw_rows": int(rej_obs.get["raw_rows"]),
            "clean_rows": int(clean_obs.get["rows"]),
            "rejected_rows": int(rej_obs.get["rejected_rows"]),
        }
        figures.update(retention_frame(spark, counts).first().asDict())
        log.info("cleaned: %s", figures)
    return counts


def retention_frame(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """The cleaning summary row: counts and the retained percentage."""
    summary = spark.createDataFrame(
        [(counts["raw_rows"], counts["clean_rows"], counts["rejected_rows"])],
        "raw_rows bigint, clean_rows bigint, rejected_rows bigint",
    )
    return summary.withColumn("retained_pct", pct_half_up("clean_rows", "raw_rows"))


def clean(spark: SparkSession, cfg: PipelineConfig) -> DataFrame:
    """Cleaning stage over the bronze table; returns the summary row."""
    raw = cfg.layers.read(spark, "bronze", "trips_raw")
    counts = clean_table(spark, raw, cfg.layers, cfg.clean_buckets, cfg.run, cfg.rejected_by)
    cfg.stats.update(counts)
    return retention_frame(spark, counts)


def read_clean(spark: SparkSession, layers: Layers) -> DataFrame:
    """The clean table with its columns in canonical order (the partition
    column reads back last)."""
    stored = layers.read(spark, "silver", "trips_clean")
    return stored.select(*clean_columns_from(stored.columns))


def clean_columns_from(raw_columns: list[str]) -> list[str]:
    """Canonical clean-table column order: raw columns, then the typed ones."""
    return [c for c in raw_columns if c not in TYPED_COLUMNS] + list(TYPED_COLUMNS)


def report_tables(
    spark: SparkSession,
    silver: DataFrame,
    zones: DataFrame,
    layers: Layers,
    k: float = 1.5,
    rel_error: float = 0.01,
    check_zone_keys: bool = False,
    exact_fences: bool = True,
    run: str | None = None,
) -> tuple[list[tuple[str, int]], Fences]:
    """Write the four reporting tables; returns [(table_name, row_count)] and the fences.

    The three aggregates and the exact fare quartiles come from one scan of
    the clean table (``gold_rollup``); the outlier table is a second scan
    filtered by the fences, which are computed once and reused, so the
    outliers and any figures derived from them agree. The fences are exact
    quartiles by default, so a rerun reproduces the outlier table (see
    ``fence_bounds``). With ``check_zone_keys`` a repeated lookup id stops the
    job before any demand table is written.
    """
    pin_utc(spark)
    with stated(spark, layers.root, run or new_run(), "reporting") as figures:
        if check_zone_keys:
            assert_unique_keys(zones, "LocationID")

        def write(table: str, df: DataFrame) -> tuple[str, int]:
            obs = Observation(table)
            layers.write(df.observe(obs, F.count(F.lit(1)).alias("rows")), "gold", table)
            figures[table] = int(obs.get["rows"])
            return table, figures[table]

        # One scan of the clean table feeds all three aggregates and the exact
        # fare quartiles; the small rollup is stored once in the shared folder.
        shared_root(spark)
        rollup = gold_rollup(silver).checkpoint(eager=True)
        if exact_fences:
            fences = Fences.of(fare_quartiles_from(rollup, k))
        else:
            fences = Fences.of(fence_bounds(silver, "fare_amount", k, rel_error, exact=False))
        figures.update(asdict(fences))
        written = run_together(
            lambda: write("trips_by_hour", trips_by_hour_from(rollup)),
            lambda: write("demand_by_zone", demand_by_zone_from(rollup, zones)),
            lambda: write("fare_by_distance", fare_by_distance_from(rollup)),
            lambda: write("outliers", iqr_outliers(silver, fences)),
        )
        log.info("reporting tables written: %s; fences %s", written, fences)
        return written, fences


def report(spark: SparkSession, cfg: PipelineConfig) -> DataFrame:
    """Reporting stage over the silver table; returns (table_name, row_count)."""
    silver = read_clean(spark, cfg.layers)
    rows, fences = report_tables(
        spark, silver, load_zones(spark, cfg), cfg.layers, cfg.k, cfg.rel_error, cfg.check_zone_keys, cfg.exact_fences,
        cfg.run,
    )
    cfg.stats["fences"] = fences
    cfg.stats.update({f"{t}_rows": n for t, n in rows})
    # Dashboard figures from the stored outliers, so they share its fences.
    kpis = outlier_kpis(cfg.layers.read(spark, "gold", "outliers")).first().asDict()
    cfg.stats["outlier_kpis"] = kpis
    log.info("outlier figures: %s", kpis)
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def register_tables(spark: SparkSession, layers: Layers) -> list[str]:
    """Register the pipeline's tables found in storage with this session's
    catalog (for a new session over an in-memory catalog); returns their names."""
    found = []
    for layer, table in PIPELINE_TABLES:
        if layers.register(spark, layer, table, partitioned=table == "trips_clean"):
            found.append(table)
    return found


def table_reader(spark: SparkSession, layers: Layers):
    """Map a pipeline table name to its DataFrame."""

    def read(name: str) -> DataFrame:
        return layers.read(spark, LAYER_OF[name], name)

    return read


def validate(spark: SparkSession, layers: Layers, expected: Mapping[str, int], run: str | None = None) -> DataFrame:
    """Count every expected table, then raise if any count differs."""
    with stated(spark, layers.root, run or new_run(), "validation") as figures:
        checked = validate_row_counts(spark, expected, table_reader(spark, layers))
        rows = checked.collect()
        figures.update(tables_checked=len(rows), tables_failed=sum(not r["ok"] for r in rows))
        for r in rows:
            figures |= {f"{r['table_name']}_expected": r["expected"], f"{r['table_name']}_actual": r["actual"]}
        return assert_valid(checked)


def run_pipeline(spark: SparkSession, cfg: PipelineConfig) -> DataFrame:
    """Ingest, clean and report in order, then validate; returns (layer, table_name, row_count).

    A stage that raises stops the run, so later stages never read a
    half-built layer.
    """
    pin_utc(spark)
    ingest(spark, cfg)
    clean(spark, cfg)
    report(spark, cfg)
    sizes = run_together(*[lambda l=layer, t=table: cfg.layers.read(spark, l, t).count() for layer, table in PIPELINE_TABLES])
    counts = [(layer, table, int(n)) for (layer, table), n in zip(PIPELINE_TABLES, sizes)]
    result = spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")
    if cfg.expected_counts is not None:
        validate(spark, cfg.layers, cfg.expected_counts, cfg.run)
    return result
