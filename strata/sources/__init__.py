"""Sources and sinks: file scans, lineage columns and layer tables."""

from strata.sources.files import read_table, scan_csv, scan_date_range, scan_parquet_glob, scan_table
from strata.sources.layers import (
    LAYERS,
    Layers,
    layer_tables,
    sink_bucketed,
    sink_overwrite,
    sink_partitioned,
)
from strata.sources.lineage import add_lineage

__all__ = [
    "LAYERS",
    "Layers",
    "add_lineage",
    "layer_tables",
    "read_table",
    "scan_csv",
    "scan_date_range",
    "scan_parquet_glob",
    "scan_table",
    "sink_bucketed",
    "sink_overwrite",
    "sink_partitioned",
]
