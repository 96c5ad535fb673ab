"""Helpers for running Python functions on Arrow batches in Spark."""

from collections.abc import Callable, Iterator, Sequence
from os import pathsep
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Batches = Iterator[pa.RecordBatch]

_PYTHON_BATCH_SIZE = 256


def batch_udf(function: Callable[..., pa.Array], returns: str) -> Callable[..., Column]:
    """Create a vectorized UDF from a function that maps Arrow arrays to an Arrow array."""
    _add_package_to_worker_path(SparkSession.active())
    return F.arrow_udf(function, returns)


def row_udf(function: Callable, returns: str) -> Callable[..., Column]:
    """Create an Arrow UDF from a row-wise function. Rows are converted to Python objects in small batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def apply_to_rows(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), _PYTHON_BATCH_SIZE):
            values = (
                column.slice(start, _PYTHON_BATCH_SIZE).to_pylist()
                for column in columns
            )
            chunks.append(pa.array(list(map(function, *values)), arrow_type))
        return pa.concat_arrays(chunks)

    return batch_udf(apply_to_rows, returns)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], returns: str
) -> DataFrame:
    """Apply `function` to the iterator of Arrow batches in each partition of `rows`."""
    _add_package_to_worker_path(rows.sparkSession)
    return rows.mapInArrow(function, returns)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    returns: str,
) -> DataFrame:
    """Group `rows` by `keys` and apply `function` to each group. The caller must bound the group size."""
    _add_package_to_worker_path(rows.sparkSession)

    def apply_to_group(group: pa.Table) -> pa.Table:
        return function(group.combine_chunks())

    return rows.groupBy(*keys).applyInArrow(apply_to_group, returns)


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH in local mode. On a cluster, ship it with `--py-files`."""
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(pathsep) if path
    ]
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = pathsep.join([*paths, root])
