"""Command line: run the layer pipeline, or one job over a folder of landed tables.

    python -m strata pipeline --landing 'landing/trips/*.parquet' \
        --zones landing/taxi_zone_lookup.csv --root warehouse/taxi --prefix taxi
    python -m strata job trips_by_hour --data landing/tables
    python -m strata jobs

``pipeline`` prints the figures that each stage states, also when a stage fails,
and then the (layer, table, rows) summary; ``job`` prints the job's result. Spark settings come from ``spark-submit`` or the environment; without
a cluster master a local session is used.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession


def _jobs() -> dict:
    from strata.plans import batch
    from strata.streaming import jobs as stream_jobs

    found = {}
    for module in (batch, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                found[name] = fn
    return found


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("strata")
    if not SparkSession.getActiveSession():
        builder = builder.config("spark.sql.session.timeZone", "UTC")
    spark = builder.getOrCreate()
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("pipeline", help="ingest, clean, report and validate")
    p.add_argument("--landing", required=True, help="glob of landed trip Parquet files")
    p.add_argument("--zones", required=True, help="zone lookup file")
    p.add_argument("--zones-format", default="csv")
    p.add_argument("--root", required=True, help="folder for the layer tables, shared by all executors")
    p.add_argument("--prefix", default="taxi", help="catalog namespace prefix")
    p.add_argument("--expected", help="JSON object of table name to expected row count")
    p.add_argument("--check-zone-keys", action="store_true")

    j = sub.add_parser("job", help="run one job over a folder of landed tables")
    j.add_argument("name")
    j.add_argument("--data", required=True, help="folder holding the landed tables")
    j.add_argument("--rows", type=int, default=50, help="rows to print")

    sub.add_parser("jobs", help="list the available jobs")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name, fn in sorted(_jobs().items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32} {doc[0] if doc else ''}")
        return 0

    if args.command == "job" and args.name not in _jobs():
        print(f"unknown job {args.name!r}; see 'python -m strata jobs'", file=sys.stderr)
        return 2

    spark = _session()
    if args.command == "pipeline":
        from strata.plans import pipeline
        from strata.sources.figures import read_figures
        from strata.sources.layers import Layers

        cfg = pipeline.PipelineConfig(
            landing=args.landing,
            zones=args.zones,
            zones_format=args.zones_format,
            layers=Layers(args.prefix, args.root),
            expected_counts=json.loads(args.expected) if args.expected else None,
            check_zone_keys=args.check_zone_keys,
        )
        try:
            tables = pipeline.run_pipeline(spark, cfg)
        finally:
            for r in read_figures(spark, cfg.layers.root, cfg.run).collect():
                value = "-" if r["value"] is None else f"{r['value']:,.10g}"
                print(f"{r['stage']:12}{r['figure']:28}{value:>16}  {r['note'] or ''}".rstrip())
        tables.show(truncate=False)
        return 0

    _jobs()[args.name](spark, args.data).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
