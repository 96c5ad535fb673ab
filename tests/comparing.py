"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per snapshot table."""
    connection = duckdb.connect()
    for path in Path(snapshot_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists have the same rows and duplicate counts, ignoring order."""
    missing = Counter(expected) - Counter(actual)
    unexpected = Counter(actual) - Counter(expected)
    assert not missing and not unexpected, (
        f"{missing.total()} rows are missing, such as {sorted(missing, key=repr)[:3]}; "
        f"{unexpected.total()} are surplus, such as {sorted(unexpected, key=repr)[:3]}"
    )


def assert_matches_sql(
    df: DataFrame, sql: str, snapshot_dir: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the DuckDB result. Doubles are compared without tolerance."""
    actual = df.toArrow()
    with connect_duckdb(snapshot_dir) as connection:
        expected = pa.table(connection.sql(sql))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))
    if ordered:
        assert arrow_to_tuples(actual) == arrow_to_tuples(expected)
