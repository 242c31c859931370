from __future__ import annotations

import os
from pathlib import Path

import pytest

from starloom.session import build_session
from tests.support.awkward import write_edge_case_dataset
from tests.support.change_model import ChangeLogModel
from tests.support.compare import connect_duckdb

EDGE_CASES = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default=EDGE_CASES,
        help="folder under TEST_DATA_DIR to run the queries on; by default a copy of sf0.01 with awkward rows added",
    )


def pytest_configure(config):
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # The suite's many short jobs run faster without the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("starloom-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    root = Path(os.environ["TEST_DATA_DIR"])
    name = request.config.getoption("--data", EDGE_CASES)
    if name != EDGE_CASES:
        return str(root / name)
    return str(
        write_edge_case_dataset(root / "sf0.01", tmp_path_factory.mktemp(EDGE_CASES))
    )


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    """Return the path to a dataset large enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture(scope="session")
def log(data_dir) -> ChangeLogModel:
    return ChangeLogModel.of_folder(data_dir)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
