"""Split all-pairs comparisons within arbitrarily large groups into tasks of bounded size.

A group's rows are hashed into blocks. A tile is a pair of blocks, `low` <= `high`, and compares every row in
one block with every row in the other. A tile emits only edges; candidate pairs are never materialized as rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_KEYS = ["low", "high"]

_MIN_BLOCK_SIZE = 32


def choose_block_size(group_size: Column, max_block_size: Column) -> Column:
    """Return the clamped square root of the group size, which balances parallelism against row replication."""
    return F.least(
        F.greatest(F.sqrt(group_size), F.lit(_MIN_BLOCK_SIZE)), max_block_size
    )


def hash_to_block(num_blocks: Column, *keys: str) -> Column:
    """Hash the key columns to a deterministic block id in [0, `num_blocks`)."""
    return F.pmod(F.xxhash64(*keys), num_blocks)


def replicate_to_tiles(
    df: DataFrame, block_id: Column, num_blocks: Column, num_active_blocks: Column
) -> DataFrame:
    """Add `block` and replicate each row to its tiles. The first `num_active_blocks` are paired with every block."""
    num_partners = F.when(F.col("block") < num_active_blocks, num_blocks).otherwise(
        num_active_blocks
    )
    replicated_df = df.withColumn("block", block_id).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    tile_columns = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return replicated_df.withColumns(tile_columns).drop("partner")


def tile_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a square boolean mask of the row pairs to compare in this tile, selecting each pair once."""
    block_ids = tile["block"].to_numpy()
    if tile["low"][0] == tile["high"][0]:
        return ~np.tri(len(block_ids), dtype=bool)
    return block_ids[:, None] < block_ids
