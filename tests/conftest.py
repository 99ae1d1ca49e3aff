"""Shared fixtures: one local SparkSession for the test suite and a fresh warehouse per test."""

import os
import uuid
from pathlib import Path

import pytest

from tierforge import Warehouse, build_session
from tierforge.session import MIN_SLICE_ROWS

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        # Allow one retry per task, since a cluster would also retry failed tasks.
        "spark.master": "local[*,2]",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Thousands of tiny jobs run faster with the optimising JIT compiler (C2) disabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("tests", spark_conf)


@pytest.fixture(scope="session")
def sample_estate() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(
        spark, str(tmp_path / "warehouse"), namespace=f"test_{uuid.uuid4().hex}"
    )


@pytest.fixture
def table(warehouse):
    return warehouse.table("target")


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def configure(spark):
    """Override the Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Simulate a large table by splitting groups into small slices and disabling shuffle partition coalescing."""
    configure(
        {MIN_SLICE_ROWS.key: 4, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
