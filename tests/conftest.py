"""Shared pytest fixtures for the SparkSession, the input data and an empty per-test lake."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tierflow.session import LOCAL_JVM_OPTIONS, create_local_session
from tierflow.sources.files import owned_paths
from tierflow.sources.tables import Lake

pytest.register_assert_rewrite("tests.compare")

# The suite runs thousands of tiny jobs, so favour fast JIT compilation over peak performance.
JVM_OPTIONS = f"{LOCAL_JVM_OPTIONS} -XX:TieredStopAtLevel=1"


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.001,awkward",
        help="inputs on which queries are compared with their SQL: folders in TEST_DATA_DIR, 'awkward' or 'empty'",
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = create_local_session(
        settings={"spark.driver.extraJavaOptions": JVM_OPTIONS}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the input tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def start_new_run(monkeypatch: pytest.MonkeyPatch) -> Callable[[], None]:
    """Return a callback that simulates a new process by resetting the library's registry of created directories."""
    return lambda: monkeypatch.setattr(owned_paths, "_made", set())
