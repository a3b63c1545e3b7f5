from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from facetframe import StoredTable
from facetframe.operators.joins import BROADCAST_BYTES_CONF, ROWS_PER_TASK_CONF
from facetframe.session import build_session
from tests.odd_tables import write_edge_case_tables

_NO_BROADCAST_CONFIG = {
    BROADCAST_BYTES_CONF: "0",
    ROWS_PER_TASK_CONF: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with a UTC offset and daylight saving time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session(4, config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins to force the large-table code path, with a salting threshold of ten rows per key."""
    for key, value in _NO_BROADCAST_CONFIG.items():
        spark.conf.set(key, value)
    yield
    for key in _NO_BROADCAST_CONFIG:
        spark.conf.unset(key)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide the sample tables with default settings and the edge-case tables with broadcast joins disabled."""
    if request.param == "odd":
        request.getfixturevalue("no_broadcasts")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "table"))
