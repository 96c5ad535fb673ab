"""Deduplication for insert-only loads: keep the first record per id and every record with a null id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.operators.prefilter import prefilter_by_keys


def _get_first_per_group(
    records: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire first row of each group, with the group's row count as `copies`.

    Uses an aggregate instead of a window so that heavily duplicated ids are reduced before the shuffle.
    """
    value_cols = [name for name in records.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by))
    grouped = records.groupBy(*keys).agg(
        first_row.alias("_first"), F.count("*").alias("copies")
    )
    return grouped.select(*keys, "_first.*", "copies")


def deduplicate_records(
    records: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first record per id with its `copies` count, and every null-id record with `copies` set to 1.

    The input is scanned once. Null-id records are grouped only with their exact duplicates from the
    same input partition, which keeps those groups small, and are then exploded back into rows.
    """
    is_null_id = F.col(key).isNull()
    null_id_group = F.when(
        is_null_id, F.struct(F.spark_partition_id().alias("input_partition"), *order_by)
    )
    first_records = _get_first_per_group(
        records.withColumn("_own_group", null_id_group), [key, "_own_group"], order_by
    )
    unit_counts = F.array_repeat(F.lit(1).cast("long"), F.col("copies").cast("int"))
    copies = F.explode(F.when(is_null_id, unit_counts).otherwise(F.array("copies")))
    return first_records.select(*records.columns, copies.alias("copies"))


def get_new_records(
    batch: DataFrame,
    batch_size: int,
    existing: DataFrame,
    key: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Return the records to insert: the first record of each id not in `existing`, plus all null-id records.

    `batch` is scanned several times and should be cached; `batch_size` is its row count. The
    deduplication and the anti join against the existing ids share one shuffle.
    """
    with_id = batch.filter(F.col(key).isNotNull())
    existing_ids = prefilter_by_keys(existing.select(key), with_id, batch_size, key)
    new_records = (
        _get_first_per_group(with_id, [key], order_by)
        .drop("copies")
        .join(existing_ids, key, "left_anti")
    )
    return new_records.unionByName(batch.filter(F.col(key).isNull()).hint("rebalance"))
