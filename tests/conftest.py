"""Shared fixtures for the Spark session and test directories."""

import os

import pytest
from pyspark.sql import SparkSession

from pedalcast.storage.store import Store
from tests.physical_plans import assert_scales, watching_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.codegen.cache.maxEntries": 2000,
        "spark.buffer.pageSize": "1m",
        "spark.python.sql.dataFrameDebugging.enabled": False,
        # Tests that simulate shuffle output loss may fail several inputs of one stage in a row.
        "spark.stage.maxConsecutiveAttempts": 20,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A time zone with DST exposes any step that treats a wall-clock timestamp as an instant.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the shared data directory with the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session", autouse=True)
def intermediate_plans_scale():
    """Check the plan of every checkpoint and write for scalability, since both truncate lineage."""
    with watching_plans(assert_scales):
        yield


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span several tasks, as large ones do."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    yield
    spark.conf.unset(conf_key)
