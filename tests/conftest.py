"""Shared fixtures: one local Spark session and the folder of sample tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("recordflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="recordflow-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def line_table(spark, rows, with_received=False):
    """A line table from (file, byte_offset, value) tuples."""
    if with_received:
        schema = "file string, byte_offset bigint, value string, received_at timestamp"
    else:
        schema = "file string, byte_offset bigint, value string"
    return spark.createDataFrame(rows, schema)


def byte_lines(spark, rows):
    """A line table whose values are raw bytes."""
    return spark.createDataFrame(rows, "file string, byte_offset bigint, value binary")
