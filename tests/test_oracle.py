"""Every batch report against its DuckDB statement of the same result, at sf0.01 and on
the odd tables (nulls, repeated rows, repeated lookup keys)."""

import os

import pytest

from strata.plans import batch
from strata.streaming import jobs as stream_jobs
from strata.plans.oracle import ORACLE_SQL

from tablecompare import assert_same_rows, duck_for, duck_rows, rows_of

JOB_OF = {"typed_trips": "typed_trips_job"}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    name_in_code = JOB_OF.get(name, name)
    job = getattr(batch, name_in_code, None) or getattr(stream_jobs, name_in_code)
    got = job(spark, path)
    con = duck_for(path)
    assert [c.lower() for c in got.columns] == [c.lower() for c in con.sql(ORACLE_SQL[name]).columns]
    assert_same_rows(rows_of(got), duck_rows(con, ORACLE_SQL[name]))
