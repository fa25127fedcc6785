"""Row-level lineage for landed files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINEAGE = ("_source_file", "_ingested_at", "_source")


def add_lineage(df: DataFrame, source: str, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Add ``_source_file``, ``_ingested_at`` and ``_source``.

    ``_source_file`` is the full path of the file each row was read from, taken
    from the scan's hidden ``_metadata`` column, so this must be applied
    directly to a file scan. ``_ingested_at`` is one instant for the whole
    write (``current_timestamp`` is fixed once per query) unless a value is
    injected, and ``_source`` is the constant label.
    """
    ts = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    return df.withColumns(
        {
            "_source_file": F.col("_metadata.file_path"),
            "_ingested_at": ts,
            "_source": F.lit(source),
        }
    )
