"""Compare each job expressible in SQL with its reference query, on realistic and dirty data."""

from __future__ import annotations

import importlib
import importlib.util
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from stockscope.plans.catalog import Job, jobs
from tests.tables import to_multiset, get_physical_plan, query_duckdb


def get_reference_sql(job: Job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS_WITH_SQL = [name for name, job in jobs().items() if get_reference_sql(job)]

FORBIDDEN_OPERATORS = ("Cartesian", "NestedLoop", "Python", "Pandas")


@pytest.fixture(scope="module", autouse=True)
def checked_intermediate_plans(spark):
    """Check the plan at each checkpoint and write, since both truncate the result's lineage."""
    dataframe_cls = type(spark.range(0))

    def with_plan_check(save):
        def check_and_save(df: DataFrame):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            assert not any(operator in plan for operator in FORBIDDEN_OPERATORS)
            return save(df)

        return check_and_save

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "checkpoint", with_plan_check(dataframe_cls.checkpoint)
        )
        patch.setattr(
            dataframe_cls, "write", property(with_plan_check(dataframe_cls.write.fget))
        )
        yield


@pytest.fixture(scope="module")
def outcome_of(request, spark, small_dir, dirty_dir, empty_dir):
    """Yield a function that returns a job's result for a given dataset.

    On tables this small a job uses only one core, so the selected batch jobs are submitted
    to a thread pool up front.
    """
    data_dirs = {"small_dir": small_dir, "dirty_dir": dirty_dir, "empty_dir": empty_dir}

    def execute_job(name: str, tables: str) -> tuple[DataFrame, Counter]:
        result_df = jobs()[name](spark, data_dirs[tables])
        return result_df, to_multiset(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            (case["name"], case["tables"]): pool.submit(execute_job, **case)
            for case in cases
            if not case["name"].startswith("stream_")
        }
        yield lambda *case: (
            futures[case].result() if case in futures else execute_job(*case)
        )
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "dirty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(outcome_of, request, name, tables):
    columns, expected = query_duckdb(
        request.getfixturevalue(tables), get_reference_sql(jobs()[name])
    )

    result_df, actual = outcome_of(name, tables)

    assert result_df.columns == columns
    assert actual == to_multiset(expected)
    assert (
        expected or tables != "dirty_dir"
    ), "the dirty tables should give every job some rows"
    plan = get_physical_plan(result_df)
    assert not any(operator in plan for operator in FORBIDDEN_OPERATORS)
