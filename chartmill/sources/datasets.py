"""Read tables by name from a data folder.

A data folder is either a live warehouse or a snapshot. A snapshot contains one `<name>.parquet` per
table: exports of the warehouse tables and, optionally, raw input pending ingestion
(`bundle_pages` and the four `*_resources` tables).
"""

from pyspark.sql import DataFrame, SparkSession

from chartmill.functions.clinical import abnormal_flag
from chartmill.schemas import (
    LANDED_PAGES_SCHEMA,
    RAW_RESOURCES_SCHEMA,
    RESOURCE_KINDS,
    STORED_TABLES,
    ResourceKind,
    to_ddl,
)
from chartmill.sources import files
from chartmill.sources.warehouse import Warehouse

Tables = dict[str, DataFrame]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a snapshot or warehouse. Return an empty DataFrame if it was never loaded."""
    export_path = f"{folder}/{name}.parquet"
    if files.exists(spark, export_path):
        df = spark.read.schema(to_ddl(STORED_TABLES[name])).parquet(export_path)
        # Exports may omit `is_abnormal`, since it is derived from the value and reference range.
        return (
            df.withColumn("is_abnormal", abnormal_flag())
            if name == "observations"
            else df
        )
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"no warehouse or snapshot at {folder}")
    return Warehouse(spark, folder).read(name)


def read_clinical_tables(
    spark: SparkSession, folder: str, kinds=RESOURCE_KINDS
) -> Tables:
    """Read the clinical tables for the given resource kinds, keyed by table name."""
    return {kind.table: read_table(spark, folder, kind.table) for kind in kinds}


def read_page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read a snapshot's raw server responses, one row per page."""
    return spark.read.schema(to_ddl(LANDED_PAGES_SCHEMA)).parquet(
        f"{folder}/bundle_pages.parquet"
    )


def read_raw_resources(
    spark: SparkSession, folder: str, kind: ResourceKind
) -> DataFrame:
    """Read a snapshot's raw resources of the given kind, one JSON string per row."""
    return spark.read.schema(to_ddl(RAW_RESOURCES_SCHEMA)).parquet(
        f"{folder}/{kind.raw_table}.parquet"
    )
