"""Assign documents to shards using Maglev consistent hashing.

Each shard has its own permutation of a prime number of slots. In round-robin order, each shard takes the
first free slot in its permutation (Eisenbud et al., "Maglev", NSDI 2016). Slot counts differ by at most one
between shards, and adding or removing a shard moves few documents between the others.
"""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.llm.columns import restore_input_columns, prefix_input_columns

DEFAULT_NUM_SLOTS = 65_537

# Caps the broadcast table at tens of megabytes, regardless of corpus size.
_MAX_SLOTS = 2**21


def make_shard_names(num_shards: int) -> list[str]:
    """Return sequential shard names: `shard-00000`, `shard-00001` and so on."""
    return [f"shard-{index:05d}" for index in range(num_shards)]


def build_slot_table(
    shards: Sequence[str], num_slots: int = DEFAULT_NUM_SLOTS
) -> list[str]:
    """Return the shard assigned to each slot. The result does not depend on the order of `shards`."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("there must be at least one shard, and no name twice")
    if not max(2, len(shards)) <= num_slots <= _MAX_SLOTS or any(
        num_slots % n == 0 for n in range(2, isqrt(num_slots) + 1)
    ):
        raise ValueError(
            f"slots must be a prime between the number of shards and {_MAX_SLOTS}"
        )
    slot_to_shard: dict[int, str] = {}
    round_robin = cycle(
        [(shard, _slot_permutation(shard, num_slots)) for shard in sorted(shards)]
    )
    for shard, permutation in islice(round_robin, num_slots):
        slot_to_shard[
            next(slot for slot in permutation if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(num_slots)]


def _slot_permutation(shard: str, num_slots: int) -> Iterator[int]:
    """Return the shard's slot permutation. Any stride visits every slot once because `num_slots` is prime."""
    digest = sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % num_slots
    stride = int.from_bytes(digest[8:16]) % (num_slots - 1) + 1
    return ((offset + i * stride) % num_slots for i in range(num_slots))


def assign_shards(
    docs: DataFrame, shards: Sequence[str], num_slots: int = DEFAULT_NUM_SLOTS
) -> DataFrame:
    """Add `slot` and `shard` columns to the documents without a shuffle.

    The slot depends only on `doc_id`, so duplicate ids are co-located and an edited document keeps its
    shard. A null id falls back to hashing `text`, which may itself be null or empty. Empty input returns
    an empty DataFrame.
    """
    shard_names = sorted(shards)
    shard_to_index = {name: str(index) for index, name in enumerate(shard_names)}
    shard_indices = F.split(
        F.lit(
            ",".join(
                shard_to_index[shard] for shard in build_slot_table(shards, num_slots)
            )
        ),
        ",",
    )
    lookup_df = (
        docs.sparkSession.range(1, numPartitions=1)
        .select(F.posexplode(shard_indices).alias("slot", "owner"))
        .select(
            "slot", F.get(F.lit(shard_names), F.col("owner").cast("int")).alias("shard")
        )
    )
    shard_key = F.coalesce(F.col("doc_id").cast("string"), "text")
    slotted_df = prefix_input_columns(
        docs, slot=F.pmod(F.xxhash64(shard_key), F.lit(num_slots)).cast("int")
    )
    return restore_input_columns(
        slotted_df.join(F.broadcast(lookup_df), "slot", "left"), "slot", "shard"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    shards: Sequence[str],
    num_slots: int = DEFAULT_NUM_SLOTS,
) -> DataFrame:
    """Write Parquet partitioned by shard to a new `path` and return `shard`, `n_docs` and `n_bytes`.

    Large shards are split across multiple write tasks. Empty shards get no partition directory.
    """
    sharded_df = assign_shards(docs, shards, num_slots)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    written_df = docs.sparkSession.read.schema(sharded_df.schema).parquet(path)
    n_bytes = F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    return written_df.groupBy("shard").agg(
        F.count("*").alias("n_docs"), n_bytes.alias("n_bytes")
    )
