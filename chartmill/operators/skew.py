"""Skew detection, and joins that distribute skewed keys across tasks."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from chartmill.session import get_broadcast_threshold_bytes, get_skew_threshold_rows
from chartmill.sources.scratch import materialize

# Beyond this many keys per shuffle partition, a key holds less than a tenth of an average task's rows.
_SKEWED_KEYS_PER_SHUFFLE_PARTITION = 10
_MIN_SKEWED_KEY_LIMIT = 2000
_SAMPLED_ROWS_AT_THRESHOLD = 100
_MAX_SPLITS_PER_SHUFFLE_PARTITION = 4


@dataclass(frozen=True)
class SkewedKeys:
    """Skew detection result: `is_heavy` matches the rows of skewed keys, which together need about `pieces` tasks."""

    is_heavy: Column
    pieces: int


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> SkewedKeys | None:
    """Estimate from a sample which keys exceed the per-task row threshold; return None if none do.

    The estimate only affects partitioning, never query results.
    """
    spark = df.sparkSession
    threshold = get_skew_threshold_rows(spark)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLED_ROWS_AT_THRESHOLD / threshold)
    # Hash integral keys as long, since the other side of a join may use a different integer width.
    integral_cols = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }
    key_hash = F.xxhash64(
        *(F.col(key).cast("long") if key in integral_cols else key for key in keys)
    )
    skewed_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .agg((F.count("*") / fraction).alias("rows"))
        .filter(F.col("rows") > threshold)
        .orderBy(F.desc("rows"))
        .take(
            max(
                _SKEWED_KEYS_PER_SHUFFLE_PARTITION * num_partitions,
                _MIN_SKEWED_KEY_LIMIT,
            )
        )
    )
    if not skewed_keys:
        return None
    max_splits = _MAX_SPLITS_PER_SHUFFLE_PARTITION * num_partitions
    num_splits = min(ceil(sum(key.rows for key in skewed_keys) / threshold), max_splits)
    return SkewedKeys(key_hash.isin([key.key_hash for key in skewed_keys]), num_splits)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on same-named key columns using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Perform a `null_safe_join`, salting skewed keys. The dimension may be any size, with one row per key.

    Fact rows of skewed keys are distributed across several tasks, and only those keys' dimension rows
    are replicated. The salt is derived from a row's content and its input partition, so it is stable
    across task retries and even identical rows are distributed. `sized_by` is a cheaper DataFrame to
    use for skew detection.
    """
    skew = find_skewed_keys(facts if sized_by is None else sized_by, keys)
    if skew is None:
        return null_safe_join(facts, dimension, keys, how)
    num_salts = F.when(skew.is_heavy, skew.pieces).otherwise(1)
    hashable_cols = [
        name
        for name, data_type in facts.dtypes
        if "map<" not in data_type and "variant" not in data_type
    ]
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), num_salts)
    )
    salted_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return null_safe_join(salted_facts, salted_dimension, [*keys, "_salt"], how).drop(
        "_salt"
    )


class LookupTable:
    """A computed dimension table with one row per key, materialized and sized once.

    Joins broadcast a small table to avoid shuffling the facts, and otherwise use a salted join.
    Set `is_stored` to skip materialization when the dimension is already a plain scan.
    """

    def __init__(
        self, dimension: DataFrame, keys: Sequence[str], is_stored: bool = False
    ):
        self.rows = dimension if is_stored else materialize(dimension)
        self.keys = keys
        size_bytes = (
            self.rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
            or 0
        )
        self._is_small = size_bytes <= get_broadcast_threshold_bytes(
            dimension.sparkSession
        )

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join `facts` to the dimension, adding its non-key columns."""
        if self._is_small:
            return null_safe_join(facts, F.broadcast(self.rows), self.keys, how)
        return salted_join(facts, self.rows, self.keys, how)
