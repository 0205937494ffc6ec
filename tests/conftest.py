"""Shared fixtures: one local Spark session, the data folders and a comparison with DuckDB.

Tests read the data folder from the TEST_DATA_DIR environment variable; it
holds one subfolder per scale (sf0.001, sf0.01, sf0.1) and ``odd``, a small
copy of the tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from comparing import assert_same, duck
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("paddock-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return scale_dir("odd")


@pytest.fixture
def compare():
    def run(spark_df, root: str, sql: str, ordered: bool = False):
        assert_same(spark_df, duck(root, sql), ordered)

    return run
