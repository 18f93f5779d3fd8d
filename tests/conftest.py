"""Shared Spark session and data directory fixtures."""

import pytest
from pyspark.sql import SparkSession

from reelrank.plans.limits import SETTING_PREFIX
from tests.odd_tables import build_edge_case_tables
from tests.support import data_dir, write_tables

# Thresholds low enough that a few dozen rows trigger the query plans meant for very large tables.
TINY_LIMITS = {
    "broadcast_bytes": 0,
    "group_rows": 20,
    "tile_vectors": 16,
    "few_queries": 2,
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark: SparkSession) -> SparkSession:
    """Return a session that disables broadcasting and splits all but the smallest groups."""
    session = spark.newSession()
    for name, value in TINY_LIMITS.items():
        session.conf.set(SETTING_PREFIX + name, value)
    return session


@pytest.fixture(params=["spark", "splitting_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test once with the default query plans and once with the large-table plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{name: [] for name in build_edge_case_tables()}
    )
