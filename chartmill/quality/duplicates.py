"""Detect duplicate patients stored under different IDs, which ID-based deduplication at load time misses."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.functions.clinical import UNKNOWN_NAME
from chartmill.functions.dates import real_day
from chartmill.operators.components import connected_components
from chartmill.operators.skew import salted_join
from chartmill.sources.datasets import read_table
from chartmill.sources.scratch import materialize

_SPELLING_KEYS = ["birth_date", "name"]


def cluster_patients(patients: DataFrame) -> DataFrame:
    """Cluster patients with the same birth date whose lowercased names are within edit distance 1.

    Matching is transitive. Returns the members of clusters with two or more patients, along with the
    cluster ID (its minimum patient ID) and size. Patients without an ID, name or valid birth date are excluded.
    """
    valid_patients = patients.filter(
        F.col("patient_id").isNotNull()
        & (F.col("full_name") != UNKNOWN_NAME)
        & real_day(F.col("birth_date")).isNotNull()
    ).select("patient_id", "birth_date", F.lower("full_name").alias("name"))
    nodes = materialize(
        valid_patients.groupBy(*_SPELLING_KEYS).agg(
            F.min("patient_id").alias("node"), F.count("*").alias("patients")
        )
    )
    components = connected_components(_link_similar_names(nodes), "node", "neighbour")
    labelled_nodes = nodes.join(components, "node", "left").withColumn(
        "cluster_id", F.coalesce("root", "node")
    )
    cluster_sizes = labelled_nodes.groupBy("cluster_id").agg(
        F.sum("patients").alias("cluster_size")
    )
    clustered_nodes = salted_join(
        labelled_nodes, cluster_sizes.filter(F.col("cluster_size") > 1), ["cluster_id"]
    )
    return salted_join(valid_patients, clustered_nodes, _SPELLING_KEYS).select(
        "patient_id", "cluster_id", "cluster_size"
    )


def _link_similar_names(nodes: DataFrame) -> DataFrame:
    """Build edges that connect exactly the names within edit distance 1, without pairwise comparison.

    Each name yields one deletion variant (`stem`) per character position (`gap`), plus the full name at
    position 0. Two names are one edit apart if they share a variant at the same position, or one is a variant
    of the other. Each name is therefore linked to the name equal to its variant, falling back to the minimum
    node with the same variant and position. The alphabet size bounds the names per (variant, position).
    """
    deletion_pos = F.col("gap")
    characters = F.posexplode(
        F.array_prepend(F.regexp_extract_all("name", F.lit("(?s)."), 0), "")
    )
    deletion_variants = (
        nodes.repartition("node")
        .select("node", "birth_date", characters.alias("gap", "character"))
        .withColumn(
            "stem",
            F.struct(_hash_deletion_variant(seed=1), _hash_deletion_variant(seed=2)),
        )
    )
    variant_window = Window.partitionBy("stem", "birth_date").orderBy("gap")
    full_name_node = F.min(F.when(deletion_pos == 0, F.col("node"))).over(
        variant_window
    )
    min_node_at_pos = F.min("node").over(
        variant_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return deletion_variants.select(
        "node", F.coalesce(full_name_node, min_node_at_pos).alias("neighbour")
    )


def _hash_deletion_variant(seed: int) -> Column:
    """Compute a 64-bit hash of the name with the character at `gap` deleted, in constant time per position.

    A string's hash is the XOR of its (position, character) hashes. Deleting a character shifts the suffix
    left by one position, so cumulative XORs give each variant's hash without building the string.
    """
    deletion_pos = F.col("gap")
    node_window = Window.partitionBy("node")
    char_hash, shifted_hash = (
        F.when(deletion_pos > 0, F.xxhash64(F.lit(seed), pos, "character"))
        for pos in (deletion_pos, deletion_pos - 1)
    )
    prefix_hash = (
        F.bit_xor(char_hash).over(node_window.orderBy("gap")).bitwiseXOR(char_hash)
    )
    suffix_hash = (
        F.bit_xor(shifted_hash)
        .over(node_window)
        .bitwiseXOR(F.bit_xor(shifted_hash).over(node_window.orderBy("gap")))
    )
    return F.coalesce(
        prefix_hash.bitwiseXOR(suffix_hash),
        F.bit_xor(char_hash).over(node_window),
        F.lit(0),
    )


def duplicate_patient_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return clusters of patient records that likely belong to the same person."""
    return cluster_patients(read_table(spark, folder, "patients"))
