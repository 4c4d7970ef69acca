from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from costlane.runtime import TASK_ROWS_SETTING, session_builder
from tests.support.compare import connect_to_tables
from tests.support.odd_world import write_fuzzed_dataset

# The tests run many different plans on small inputs, so the optimizing JIT compiler is not worth its overhead.
QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        help="compare all ready-made runs on this folder under TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session with a large UTC offset and daylight saving time to expose time zone dependencies."""
    session = (
        session_builder("costlane-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", QUICK_START_JVM)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    return str(
        Path(
            os.environ["TEST_DATA_DIR"],
            request.config.getoption("--tables") or "sf0.01",
        )
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_fuzzed_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    return connect_to_tables(data_dir)


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the per-task row limit so that small inputs exercise the distributed code path."""
    spark.conf.set(TASK_ROWS_SETTING, "5")
    yield
    spark.conf.unset(TASK_ROWS_SETTING)
