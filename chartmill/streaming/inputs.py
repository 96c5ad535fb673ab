"""Streaming sources for warehouse tables and directories of raw resources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.plans.compaction import COMPACTION_TAG_PREFIX
from chartmill.schemas import RAW_RESOURCES_SCHEMA, ColumnTypes, to_ddl
from chartmill.sources import files
from chartmill.sources.landing import UNLIMITED_FILE_AGE_OPTIONS
from chartmill.sources.tables import Table


def _stream_parquet_folder(
    spark: SparkSession, folder: str, schema: ColumnTypes
) -> DataFrame:
    return (
        spark.readStream.schema(to_ddl(schema))
        .options(recursiveFileLookup=True, **UNLIMITED_FILE_AGE_OPTIONS)
        .parquet(folder)
    )


def stream_raw_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw resources from the Parquet files that arrive in a directory."""
    return _stream_parquet_folder(spark, folder, RAW_RESOURCES_SCHEMA)


def stream_table(table: Table, checkpoint: str) -> DataFrame:
    """Stream a table's existing rows and all later appends, exactly once for the given checkpoint.

    The table version at the stream's first start is recorded in the checkpoint. Files written by later
    compactions are excluded, because they contain rows that the stream has already processed.
    """
    spark = table.spark
    marker_dir = f"{checkpoint}/first_version"
    if not files.glob_paths(spark, marker_dir, "*"):
        files.make_folder(spark, f"{marker_dir}/{files.get_basename(table.create())}")
    first_version = files.get_basename(files.glob_paths(spark, marker_dir, "*")[0])
    load_path = F.regexp_extract("_metadata.file_path", r"/(v\d+/load=[^/]*)/[^/]*$", 1)
    version = F.substring_index(load_path, "/", 1)
    in_first_version = (version == first_version) | load_path.isin(
        table.kept_by(first_version)
    )
    is_later_append = (version > first_version) & ~load_path.contains(
        f"/load={COMPACTION_TAG_PREFIX}"
    )
    return _stream_parquet_folder(spark, table.folder, table.columns).filter(
        in_first_version | is_later_append
    )
