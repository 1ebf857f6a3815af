"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playmart.session import start_session
from playmart.warehouse.scratch import Scratch
from playmart.warehouse.storage import Warehouse
from tests.made_up import write_edge_case_datasets

# Tests run many plans on tiny inputs, so favor fast JIT compilation over full optimization.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "playmart-tests",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_spark(spark) -> SparkSession:
    """Return a session with auto-broadcast off and unusual configs that must not affect results."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small synthetic datasets with nulls, ties, duplicates and hot keys."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_datasets(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(awkward_spark, tmp_path) -> Warehouse:
    return Warehouse(awkward_spark, str(tmp_path / "ware house"))


@pytest.fixture
def scratch(awkward_spark):
    with Scratch(awkward_spark) as scratch_dir:
        yield scratch_dir
