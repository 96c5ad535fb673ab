"""Helpers for building small test inputs."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from chartmill.functions.clinical import abnormal_flag
from chartmill.schemas import (
    LANDED_PAGES_SCHEMA,
    RAW_RESOURCES_SCHEMA,
    RESOURCE_KINDS,
    WAREHOUSE_TABLES,
    ColumnTypes,
)

NOON = datetime(2024, 5, 6, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_SNAPSHOT_TABLES = {
    **WAREHOUSE_TABLES,
    "observations": {
        name: data_type
        for name, data_type in WAREHOUSE_TABLES["observations"].items()
        if name != "is_abnormal"
    },
    "bundle_pages": LANDED_PAGES_SCHEMA,
    **{kind.raw_table: RAW_RESOURCES_SCHEMA for kind in RESOURCE_KINDS},
}


def _build_arrow_table(columns: ColumnTypes, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table, defaulting omitted timestamps to NOON and other omitted columns to null."""
    timestamp_defaults = {
        name: NOON
        for name, data_type in columns.items()
        if data_type == "timestamp_ntz"
    }
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist([{**timestamp_defaults, **row} for row in rows], schema)


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a schema string such as 'key string, amount bigint'."""
    columns = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(
        _build_arrow_table(
            columns, [dict(zip(columns, row, strict=True)) for row in rows]
        )
    )


def make_table_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame with the schema of the named snapshot table."""
    df = spark.createDataFrame(_build_arrow_table(_SNAPSHOT_TABLES[table_name], rows))
    return (
        df.withColumn("is_abnormal", abnormal_flag())
        if table_name == "observations"
        else df
    )


def write_snapshot(snapshot_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write each snapshot table as three Parquet files. Omitted tables are written empty."""
    for name, columns in _SNAPSHOT_TABLES.items():
        (snapshot_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            arrow_table = _build_arrow_table(columns, tables.get(name, [])[part::3])
            pq.write_table(
                arrow_table, snapshot_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(snapshot_dir)


def make_bundle(*resources, next_url: str | None = None) -> str:
    """Return the JSON body of a FHIR Bundle page containing the given resources."""
    links = [{"relation": "next", "url": next_url}] if next_url else []
    return json.dumps(
        {
            "resourceType": "Bundle",
            "link": links,
            "entry": [{"resource": resource} for resource in resources],
        }
    )


def write_landing_page(
    landing_dir: Path, resource_type: str, page_id: int, body: str
) -> None:
    """Write one response as a downloader would, ensuring every resource type has a landing directory."""
    for kind in RESOURCE_KINDS:
        (landing_dir / kind.resource_type).mkdir(parents=True, exist_ok=True)
    (landing_dir / resource_type / f"{page_id}.json").write_text(body, encoding="utf-8")


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
