from __future__ import annotations

import os
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.expected import SqlOracle


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("ledgersieve-tests")
        .config("spark.driver.memory", "6g")
        .config("spark.default.parallelism", 2)
        .config("spark.sql.shuffle.partitions", 8)
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        # Use a zone with daylight saving time to expose any time zone dependence.
        .config("spark.sql.session.timeZone", "Australia/Sydney")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
    )
    # Start in a temp directory so that Python workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> SqlOracle:
    """SQL oracle for the sample tables."""
    return SqlOracle(data_root / "sf0.01")


@pytest.fixture(scope="session")
def dense(tmp_path_factory) -> SqlOracle:
    """SQL oracle for small edge-case tables with many ties, nulls and boundary values."""
    return SqlOracle(awkward.write(tmp_path_factory.mktemp("dense")))
