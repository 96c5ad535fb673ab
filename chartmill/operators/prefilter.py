"""Prefiltering of a large table by the join keys of a smaller batch."""

from collections.abc import Sequence
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.operators.frames import union_by_name
from chartmill.session import get_broadcast_threshold_bytes
from chartmill.sources.scratch import materialize

_MASKS_PER_BLOCK = 8
_BYTES_PER_BLOCK = 96

# This density gives a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32

# Allow a Bloom filter of a few kilobytes even if the broadcast threshold is lower.
_MIN_BLOCK_LIMIT = 20
_MAX_PUSHDOWN_KEYS = 128


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, batch_size: int, key: str
) -> DataFrame:
    """Drop most rows of `table` whose key is not in `batch`. `batch_size` is the batch's row count.

    The table is filtered during the scan and is never shuffled. Small key sets are pushed down as
    predicates, so the scan skips files and pages that cannot match. Larger sets use a blocked Bloom
    filter of three bytes per key. If that would be too large to broadcast, the keys are processed one
    range at a time; when files are sorted by key, each pass reads only its own range.
    """
    if batch_size <= _MAX_PUSHDOWN_KEYS:
        return table.filter(
            _build_equality_filter(
                key, [value for (value,) in batch.select(key).collect()]
            )
        )
    max_blocks = max(
        get_broadcast_threshold_bytes(table.sparkSession) // _BYTES_PER_BLOCK,
        _MIN_BLOCK_LIMIT,
    )
    num_passes = ceil(batch_size / (max_blocks * _KEYS_PER_BLOCK))
    blocks = ceil(batch_size / num_passes / _KEYS_PER_BLOCK)
    if num_passes == 1:
        return _apply_bloom_filter(table, batch, key, blocks)
    range_filters = _build_key_range_filters(batch, key, num_passes)
    return union_by_name(
        materialize(
            _apply_bloom_filter(
                table.filter(in_range), batch.filter(in_range), key, blocks
            )
        )
        for in_range in range_filters
    )


def _build_equality_filter(key: str, values: Sequence) -> Column:
    """Build a balanced OR tree of equality predicates.

    Parquet's page index checks each equality, but only the minimum and maximum of an IN list.
    """
    if len(values) <= 1:
        return F.col(key) == values[0] if values else F.lit(False)
    return _build_equality_filter(key, values[::2]) | _build_equality_filter(
        key, values[1::2]
    )


def _build_key_range_filters(batch: DataFrame, key: str, count: int) -> list[Column]:
    """Build predicates that split the whole key space into ranges with roughly equal numbers of batch rows."""
    partitioned = (
        batch.select(key)
        .dropna()
        .repartitionByRange(count, key)
        .withColumn("_share", F.spark_partition_id())
    )
    lower_bounds = sorted(
        bound for _, bound in partitioned.groupBy("_share").agg(F.min(key)).collect()
    )
    bound_filters = [
        F.lit(True),
        *(F.col(key) >= bound for bound in lower_bounds[1:]),
        F.lit(False),
    ]
    return [
        current_filter & ~next_filter
        for current_filter, next_filter in pairwise(bound_filters)
    ]


def _apply_bloom_filter(
    table: DataFrame, batch: DataFrame, key: str, blocks: int
) -> DataFrame:
    block_index = F.pmod(F.hash(key), F.lit(blocks))
    bit_exprs = {
        f"_mask_{index}": f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {6 * index}) & 63))"
        for index in range(_MASKS_PER_BLOCK)
    }
    mask_aggs = [F.expr(f"bit_or({bit}) AS {mask}") for mask, bit in bit_exprs.items()]
    bloom_filter = batch.groupBy(block_index.alias("_block")).agg(*mask_aggs)
    has_all_bits = F.expr(
        " AND ".join(f"({mask} & {bit}) != 0" for mask, bit in bit_exprs.items())
    )
    return table.join(
        F.broadcast(bloom_filter),
        (block_index == F.col("_block")) & has_all_bits,
        "left_semi",
    )
