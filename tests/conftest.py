"""Spark session and dataset fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from salesmill.incremental.warehouse import Warehouse
from salesmill.plans.feeds import Feeds
from salesmill.session import build_session, temporary_settings
from tests.awkward import build_edge_case_feeds
from tests.shop import SHOP_FEEDS
from tests.support import write_feeds


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "salesmill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to a dataset of 30,000 transaction lines and their lookup tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("awkward"), build_edge_case_feeds())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def shop(spark, tmp_path_factory) -> Feeds:
    return Feeds(spark, write_feeds(tmp_path_factory.mktemp("shop"), SHOP_FEEDS))


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> Feeds:
    return Feeds(spark, awkward_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def make_feeds(spark, tmp_path_factory):
    """Return a factory that builds ``Feeds`` in a temporary directory from rows keyed by feed name."""
    return lambda **feeds: Feeds(
        spark, write_feeds(tmp_path_factory.mktemp("feeds"), feeds)
    )


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
