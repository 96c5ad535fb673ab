from collections.abc import Iterator

import pytest

from tests.building import session_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    """Use three partitions to cut task startup overhead across many short stages while still distributing rows."""
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.minPartitionNum": "3"},
    ):
        yield
