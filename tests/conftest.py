"""Shared fixtures for the local Spark session and the feed table directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import get_session
from tallyhouse.sources.store import Store
from tests.awkward_feeds import write_edge_case_feeds, write_empty_feeds
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_session(local_cores=4)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Configure Spark so that small inputs exercise the code paths for large datasets."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_feeds(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_feeds(tmp_path_factory.mktemp("empty"))
