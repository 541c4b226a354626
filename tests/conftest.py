"""Shared fixtures for the Spark session and test data directories."""

import contextlib
import os

import pytest
from pyspark.sql import SparkSession

from candleflow.plans.workspace import Workspace
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Results must be timezone-independent, so use a large, fractional UTC offset with DST.
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
    )
    # Start Spark in a temp directory so that workers cannot import the package, as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["sf0.01", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{data_root}/{request.param}"


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "run"))
