from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("tracklake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    active = SparkSession.getActiveSession()
    if active is None:
        # Only a test session gets its own checkpoint folder, and only when unset.
        probe = builder.getOrCreate()
        if not probe.sparkContext.getCheckpointDir():
            probe.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tracklake-test-"))
        session = probe
    else:
        session = active
    session.sparkContext.setLogLevel("ERROR")
    yield session
