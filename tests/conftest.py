"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from aneroid.session import build_session
from tests import awkward_data

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session in a non-UTC time zone with DST, since results must not depend on the zone."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
        "spark.driver.memory": "4g",
        # Disable checksum files, which would multiply the thousands of small files the tests write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        # Test queries are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("aneroid-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        message = "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        pytest.fail(message, pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory for scale factor 0.01."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Return the sample data directory for scale factor 0.1."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables that cover boundary conditions."""
    return awkward_data.write(
        awkward_data.generate_tables(), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables."""
    return awkward_data.write({}, tmp_path_factory.mktemp("empty"))
