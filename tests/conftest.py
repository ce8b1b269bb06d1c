"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from keyfold.session import get_session
from keyfold.sources.store import Store
from tests.brute_force.model import ExportedDataset
from tests.odd_data import EdgeCaseDataGenerator, write_tables
from tests.support import get_env_dir_or_skip


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="odd:1",
        help="what to compare the queries on: odd:SEED, empty, or the name of a folder under TEST_DATA_DIR",
    )
    parser.addoption(
        "--as-if-large",
        action="store_true",
        help="take the code paths meant for large, skewed inputs",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    large_input_settings = {
        "spark.keyfold.smallInputBytes": "0",
        "spark.keyfold.minBlockRows": "5",
    }
    session = get_session(
        settings={
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            # Tests run many short jobs that finish before the optimizing JIT compiler would pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            **(
                large_input_settings
                if pytestconfig.getoption("as_if_large", False)
                else {}
            ),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> ExportedDataset:
    """Return a realistic dataset large enough to evaluate estimates and models."""
    return ExportedDataset(os.path.join(get_env_dir_or_skip("TEST_DATA_DIR"), "sf0.1"))


@pytest.fixture(scope="session")
def data(tmp_path_factory, pytestconfig) -> ExportedDataset:
    """Return the dataset selected by --data for comparing query results."""
    name, _, seed = pytestconfig.getoption("data", "odd:1").partition(":")
    if seed or name == "empty":
        return ExportedDataset(
            write_tables(
                tmp_path_factory.mktemp("tables"),
                EdgeCaseDataGenerator(int(seed)).tables() if seed else {},
            )
        )
    return ExportedDataset(os.path.join(get_env_dir_or_skip("TEST_DATA_DIR"), name))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
