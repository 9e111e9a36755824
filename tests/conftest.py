"""Shared fixtures for the Spark session and test data directories."""

import pytest

from orderlake.session import build_session, with_settings
from orderlake.sources.warehouse import Warehouse
from tests import awkward
from tests.support import NO_BROADCAST, sample_dir, write_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a large, fractional-hour UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the team's warehouse"))


@pytest.fixture
def no_broadcast(spark):
    with with_settings(spark, NO_BROADCAST):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("awkward"), **awkward.generate_datasets())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, awkward_dir, empty_dir):
    return {"sample": sample_dir("sf0.01"), "awkward": awkward_dir, "empty": empty_dir}[
        request.param
    ]
