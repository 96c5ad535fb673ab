"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from chartmill.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint directory. Only local sessions fall back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
    )


@cache
def _get_application_folder(spark: SparkSession, root: str) -> str:
    folder = files.OwnFolder(spark, root, "chartmill")
    folder.remove_at_exit()
    return folder.path


def scratch_folder(spark: SparkSession, prefix: str) -> files.OwnFolder:
    """Return a unique directory on shared storage, as a context manager that deletes it on exit."""
    return files.OwnFolder(
        spark, _get_application_folder(spark, get_checkpoint_root(spark)), prefix
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage. Data written there is deleted when the application exits."""
    return scratch_folder(spark, prefix).path


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch space and read it back, truncating its lineage and freezing its contents."""
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
