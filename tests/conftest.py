from __future__ import annotations

import pytest

from candlemill.session import build_session
from candlemill.sources.store import Store
from tests.support import write_dataset

TIME_ZONE_CONF = "spark.sql.session.timeZone"


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def in_new_york(configure):
    """Use a non-UTC session time zone that observes daylight saving time."""
    configure(TIME_ZONE_CONF, "America/New_York")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Run a predefined query on a dataset containing only the given rows."""
    return lambda query, **tables: query(
        spark, write_dataset(tmp_path_factory.mktemp("data"), **tables)
    )
