"""Shared fixtures for the Spark session and the test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from fleettally.partitioning.hot_keys import HOT_KEY_ROWS_SETTING
from fleettally.session import build_session
from tests.datasets import generate_edge_case_tables, write_dataset
from tests.support import override_setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "fleettally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The inputs are tiny, so JIT compilation takes longer than running the code.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 "
            "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A zone far from UTC, with daylight saving time, exposes any time zone dependence.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def data(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the realistic, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_hot_keys(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small inputs exercise the skew-handling paths."""
    with override_setting(spark, HOT_KEY_ROWS_SETTING, "2"):
        yield
