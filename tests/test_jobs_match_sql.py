"""Test that jobs with an equivalent SQL query return the same columns and rows as DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from keyloom.__main__ import find_jobs
from keyloom.portable_sql import get_duckdb_sql
from tests.datasets import TABLES, assert_same_rows

JOBS = {name: job for name, job in find_jobs().items() if get_duckdb_sql(job)}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_duckdb_on_sample_tables(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in TABLES.values():
            conn.read_parquet(table.path(sample_dir)).create_view(table.name)
        expected = conn.sql(get_duckdb_sql(JOBS[name]))
        result_df = JOBS[name](spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
