"""Shared fixtures: one local Spark session and the test-table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and the ``odd`` copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="giftgrid-tests-")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("giftgrid-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("spark.giftgrid.outputDir", os.path.join(scratch, "out"))
    yield session
    session.stop()


@pytest.fixture()
def fresh_output(spark):
    """Point result storage at a new folder for one test."""
    out = tempfile.mkdtemp(prefix="giftgrid-out-")
    old = spark.conf.get("spark.giftgrid.outputDir")
    spark.conf.set("spark.giftgrid.outputDir", out)
    yield out
    spark.conf.set("spark.giftgrid.outputDir", old)
