"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from aislekit.session import build_session
from tests.odd_rows import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with a time zone far from UTC, so jobs that depend on the session time zone fail."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_option(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config default until the test ends."""
    overridden_keys = []

    def set_conf(key: str, value: str) -> None:
        spark.conf.set(key, value)
        overridden_keys.append(key)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(set_option: Callable[[str, str], None]) -> None:
    """Disable coalescing of the eight shuffle partitions, so groups span partitions as they do on large data."""
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")


def _data_dir_for_scale(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the 2,000-product dataset."""
    return _data_dir_for_scale("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the directory of the 20,000-product dataset."""
    return _data_dir_for_scale("sf0.1")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the directory of the 200-product dataset."""
    return _data_dir_for_scale("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the hand-built edge case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the regular and edge case datasets."""
    if request.param == "odd_dir":
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(request.param)
