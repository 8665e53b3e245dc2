"""Shared fixtures: one local Spark session and helpers that build small inputs."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))

from trip_files import GOLDEN_TRIPS, write_trips  # found through the line above


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("zonecast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="zonecast-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def golden_dir(spark, tmp_path) -> str:
    folder = str(tmp_path / "golden")
    os.makedirs(folder)
    for family in ("yellow", "fhvhv"):
        rows = [t[1:] for t in GOLDEN_TRIPS if t[0] == family]
        write_trips(spark, folder, family, rows)
    return folder
