"""Shared fixtures: a local Spark session and the test table folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import DataFrame, SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="stationstats-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("stationstats-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows table folder next to the scale folders")
    return path


LANDED_SCHEMA = "source_file string, line_no bigint, line string, received_at timestamp"


def landed(spark: SparkSession, lines: list[str], source_file: str = "f.csv") -> DataFrame:
    """Landed rows for ``lines``, numbered from 1, all in one delivery."""
    at = dt.datetime(2026, 1, 1)
    rows = [(source_file, i + 1, text, at) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LANDED_SCHEMA)
