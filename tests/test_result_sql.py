"""Every analysis with result SQL returns what the SQL states, on two data sets.

The SQL is an independent statement of each result (endpoints in join form,
windows written out), run by DuckDB over the same Parquet tables.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tickerflow import jobs
from tickerflow.plans.sql import result_sql

SQL = result_sql()
FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_result_sql(spark, name, folder):
    path = data_dir(folder)
    got = getattr(jobs, name)(spark, path)
    con = duck(path)
    rel = con.sql(SQL[name])
    assert got.columns == list(rel.columns), (got.columns, rel.columns)
    assert_same_rows(got.collect(), rel.fetchall())
