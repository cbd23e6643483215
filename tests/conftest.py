from __future__ import annotations

import os

import pytest

from stockscope.plans.catalog import jobs
from stockscope.session import get_local_session
from tests.dirty_tables import generate_dirty_tables
from tests.tables import to_multiset, write_tables


@pytest.fixture(scope="session")
def spark():
    # A time zone with DST exposes any code that shifts the timezone-naive ingestion timestamps.
    session = get_local_session(
        cores=4, settings={"spark.sql.session.timeZone": "America/New_York"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark settings for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1, size=600)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def run_job(spark, tmp_path):
    """Run the named job on the given table rows and return its result as a multiset."""
    return lambda name, **tables: to_multiset(
        jobs()[name](spark, write_tables(tmp_path / "in", **tables))
    )
