import os

import pytest

from rxledger.session import build_session
from rxledger.sources.store import TableStore
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["ordinary", "odd"])
def folder(request, data_root, tmp_path_factory):
    """Return a directory of exported tables, parametrized over typical and edge-case data."""
    if request.param == "ordinary":
        return f"{data_root}/sf0.01"
    path = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(path)
    return str(path)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))
