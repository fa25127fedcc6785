"""DuckDB SQL stating what each batch report returns, one ``sql/<name>.sql`` file per report.

Each file states in plain DuckDB SQL what the Spark job of the same name in
``strata.plans.batch`` returns, over the landed tables registered as views
under their own names (``trip_records``, ``zone_lookup``,
``trip_corrections``, ``vehicle_positions``). Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("strata.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }


ORACLE_SQL: dict[str, str] = _load()
