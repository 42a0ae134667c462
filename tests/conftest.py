"""Fixtures shared by all tests."""

from __future__ import annotations

from functools import partial

import pytest

from peerrank.runtime import MAX_GROUP_ROWS_SETTING, get_session, small_table
from peerrank.sources.store import TableStore

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a list of tuples and a schema."""
    return partial(small_table, spark)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["whole groups", "split groups"])
def either_plan(request, configure):
    """Run a test with both the small-group plan and the plan for groups too large for one task."""
    if request.param == "split groups":
        configure(MAX_GROUP_ROWS_SETTING, "0")
        configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
