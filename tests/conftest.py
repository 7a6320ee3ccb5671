"""Shared fixtures for the Spark session and input table folders."""

import os

import pytest

from cartcast.operators.skew import GROUP_LIMIT_SETTING
from cartcast.session import build_session, sql_settings
from tests import shops


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def tiny_groups(spark):
    """Treat every group with more than seven rows as skewed."""
    with sql_settings(spark, {GROUP_LIMIT_SETTING: "7"}):
        yield


def _sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_folder():
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def worked_folder(tmp_path_factory):
    return shops.write_tables(tmp_path_factory.mktemp("worked"), shops.worked_example())


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return shops.write_tables(
        tmp_path_factory.mktemp("odd"), shops.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return shops.write_tables(tmp_path_factory.mktemp("empty"), {})
