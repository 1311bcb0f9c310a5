"""Each report with an SQL statement returns the same rows as that SQL."""

from __future__ import annotations

import os

import pytest

from helpers import canonical_rows, duckdb_rows, find_job
from shopworks.plans.sql import report_sql

SQL = report_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_report_sql(spark, data_root, folder, name):
    source = os.path.join(data_root, folder)
    df = find_job(name)(spark, source)
    got_cols = df.columns
    got = canonical_rows(df.collect())
    want_cols, rows = duckdb_rows(SQL[name], source)
    assert got_cols == want_cols
    want = canonical_rows(rows)
    assert len(got) == len(want)
    assert got == want
