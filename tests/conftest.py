"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starloom.operators.lookup import BROADCAST_LIMIT_SETTING
from starloom.session import build_session, setting
from tests.awkward import write_edge_case_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """A local session that retries failed tasks and stages, as a cluster would."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.stage.maxConsecutiveAttempts": "30",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny() -> str:
    """Path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    """Path to the sample dataset with 80,000 ratings."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to an edge-case dataset with hot keys, duplicates, nulls and malformed text."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a dataset of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable broadcast joins so that every join uses the code path for large tables."""
    with setting(spark, BROADCAST_LIMIT_SETTING, "-1"):
        yield
