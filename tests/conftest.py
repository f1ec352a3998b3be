"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory containing sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from metricroll.cluster import session_builder
from metricroll.operators import ordering
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    # Allow one retry per task so that tests can inject a task failure.
    session = (
        session_builder("metricroll-tests")
        .master("local[4,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.tables(), like=small_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir):
    tables = {
        name: rows if name == "metric_specs" else []
        for name, rows in odd_tables.tables().items()
    }
    return odd_tables.write(tmp_path_factory.mktemp("empty"), tables, like=small_dir)


@pytest.fixture
def small_slices(monkeypatch):
    """Lower the slice threshold so that a few dozen rows count as a large group."""
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 40)


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test."""
    original_conf = {}

    def override(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
