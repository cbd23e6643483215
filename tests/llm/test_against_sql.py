"""Compare corpus jobs with their equivalent SQL queries, where available, in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from stockscope.llm import queries, queries_sql
from stockscope.plans.catalog import jobs
from tests.llm.corpora import to_multiset

JOBS_WITH_SQL = [name for name in jobs([queries]) if hasattr(queries_sql, name.upper())]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, small_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "conversations"):
            conn.sql(f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'")
        sql_result = conn.sql(getattr(queries_sql, name.upper()))
        columns = sql_result.columns
        expected = sql_result.fetchall()

    actual = getattr(queries, name)(spark, small_dir)

    assert actual.columns == columns
    assert to_multiset(actual) == to_multiset(expected)
