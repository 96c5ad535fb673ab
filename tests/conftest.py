import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chartmill.session import (
    BROADCAST_THRESHOLD_BYTES_CONF,
    SKEW_THRESHOLD_ROWS_CONF,
    build_session,
)
from chartmill.sources.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.building import session_settings, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 snapshots."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small snapshot with nulls, duplicates, ties, malformed values and skewed keys."""
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Force the large-data code paths on small inputs: split skewed keys and disable broadcast joins."""
    settings = {
        SKEW_THRESHOLD_ROWS_CONF: "12",
        BROADCAST_THRESHOLD_BYTES_CONF: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request) -> None:
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
