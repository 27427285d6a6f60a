"""Shared Spark session and table folders for the tests.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("layerflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return f"{os.path.dirname(data_dir.rstrip('/'))}/odd" if not os.path.isdir(f"{data_dir}/odd") else f"{data_dir}/odd"


@pytest.fixture(scope="session")
def march_dir(spark, odd_dir, tmp_path_factory) -> str:
    """The odd record tables of one month, for jobs whose cost grows with the number of days."""
    folder = str(tmp_path_factory.mktemp("march"))
    for name in ("picture_messages", "asteroid_pages"):
        rows = spark.read.parquet(f"{odd_dir}/{name}.parquet").filter("ingest_day between '2024-03-10' and '2024-03-25'")
        rows.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{odd_dir}/target_rules.parquet").coalesce(1).write.parquet(f"{folder}/target_rules.parquet")
    return folder
