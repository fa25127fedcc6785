"""Helpers shared by the tests: DuckDB views over a table folder and row comparison."""

import math
import os

import duckdb

TABLES = ("trip_records", "zone_lookup", "trip_corrections", "vehicle_positions", "stop_schedule", "arrival_updates")


def duck_for(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: repr(tuple(norm(v, 3) for v in r)))


def rows_of(df):
    return _sorted(df.collect())


def duck_rows(con, sql):
    return _sorted(con.sql(sql).fetchall())


def same_value(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, want):
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(same_value(x, y) for x, y in zip(g, w)), (g, w)


def rank_ok(values, q, p, rel_error=0.01):
    """An approximate p-quantile q is acceptable if it is one of the values and
    some 1-based position it occupies lies within ceil(rel_error * n) of p * n."""
    vals = sorted(values)
    n = len(vals)
    if q not in vals:
        return False
    first = vals.index(q) + 1
    last = n - vals[::-1].index(q)
    tol = math.ceil(rel_error * n)
    target = p * n
    return first - tol <= target <= last + tol
