"""Shared fixtures for Spark sessions, datasets and warehouses."""

import os
from pathlib import Path

import pytest

from daybook.session import start_session
from daybook.sources.lines import CsvFolder
from daybook.sources.warehouse import Warehouse
from tests.awkward_bank import generate_edge_case_tables, write_dataset
from tests.side_by_side import ParallelTestPlugin

pytest.register_assert_rewrite("tests.support")


def pytest_configure(config):
    config.pluginmanager.register(ParallelTestPlugin())


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    }
    session = start_session("daybook-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Return a session with automatic broadcast joins disabled, so jobs shuffle as they would on a cluster.

    The session time zone has daylight saving time, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


@pytest.fixture(params=["spark", "shuffling_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def samples():
    """The folder that holds the sample datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a file to a source folder and returns that folder."""
    folder = tmp_path / "source"
    folder.mkdir()

    def write_source_file(name: str, *lines: str, encoding: str = "utf-8") -> CsvFolder:
        (folder / name).write_bytes("\n".join(lines).encode(encoding))
        return CsvFolder(spark, folder)

    return write_source_file
