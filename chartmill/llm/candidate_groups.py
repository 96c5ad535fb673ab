"""Split size bands into small candidate groups such that any two similar sets still share a group.

Each set is a `node` with blocking keys, and each key belongs to a size band. For every key it retains, a set is
assigned to the group (`leader`, `band`), where `leader` is the minimum node with that key. A set therefore belongs
to few groups regardless of how many keys it shares.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.llm.classes import find_connected_components
from chartmill.llm.shingles import NUM_BANDS, JaccardSimilarity
from chartmill.llm.steps import Materializer
from chartmill.operators.skew import LookupTable, find_skewed_keys, salted_join

GROUP_KEYS = ["leader", "band"]


def group_by_band_keys(
    keys_df: DataFrame, skew_source_df: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Group nodes by their `JaccardSimilarity.keys`, dropping each node's most frequent keys as boilerplate.

    A node's `centrality` is the sum of its keys' set counts. Among near-duplicates, the original has the highest.
    """
    num_spare_keys = F.get(
        F.lit([similarity.spare_keys(band) for band in range(NUM_BANDS)]), F.col("band")
    )
    ranked_df = (
        _find_shared_keys(keys_df, skew_source_df)
        .repartition("node")
        .withColumn("rank", _frequency_rank("node", "band"))
    )
    ranked_df = ranked_df.withColumn(
        "centrality", F.sum("sets").over(Window.partitionBy("node", "band"))
    )
    return (
        ranked_df.filter(F.col("rank") > num_spare_keys)
        .select(*GROUP_KEYS, "node", "centrality")
        .distinct()
    )


def group_by_rare_shingles(
    members_df: DataFrame,
    sets_df: DataFrame,
    similarity: JaccardSimilarity,
    materialize: Materializer,
) -> DataFrame:
    """Refine groups whose members' sets (`node`, `shingles`) all overlap heavily, using prefix filtering.

    If a shingle is the rarest that two sets share, their overlap is at most its rank in either set, by descending
    frequency (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008). A set therefore
    retains a shingle only if that overlap could meet the threshold with some set containing it. The shingles of a
    connected component's center rank as the most frequent and collapse into one key, so only shingles outside the
    center need a row each.
    """
    diffs_df = materialize(_diff_against_center(members_df, sets_df, materialize))
    node_cols = ["node", "bands", "size"]
    added_df = diffs_df.select(
        *node_cols, "shared", "crowd", F.explode("added").alias("shingle")
    )
    added_df = added_df.selectExpr(
        *node_cols, "shared", "xxhash64(crowd, shingle) AS key"
    )
    key_counts = LookupTable(
        added_df.groupBy("key").agg(F.count("*").alias("sets")).filter("sets > 1"),
        ["key"],
    )
    added_df = key_counts.join(added_df).select(
        *node_cols, "key", (F.col("shared") + _frequency_rank("node")).alias("rank")
    )
    ranked_df = added_df.union(
        diffs_df.selectExpr(*node_cols, "xxhash64(crowd) AS key", "shared AS rank")
    )

    threshold_pct = similarity.percent
    rare_df = ranked_df.filter(f"100L * rank >= {threshold_pct}L * size")
    max_match_size = f"{100 + threshold_pct}L * rank div {threshold_pct} - size"
    rare_df = materialize(
        rare_df.selectExpr(
            "node",
            "size",
            "key",
            "explode(bands) AS band",
            f"{max_match_size} AS reach",
        )
    )
    agg_exprs = (
        F.min("node").alias("leader"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    with_bounds_df = LookupTable(
        rare_df.groupBy("key", "band").agg(*agg_exprs), ["key", "band"]
    ).join(rare_df)
    return with_bounds_df.filter("least_size <= reach AND size <= most_reach").select(
        *GROUP_KEYS, "node"
    )


def _diff_against_center(
    members_df: DataFrame, sets_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return each node's `bands`, the number of shingles `shared` with its center, and the shingles `added` to it.

    Each connected component of overlapping groups (`crowd`) has one center, so sets in the same group always share it.
    """
    components = find_connected_components(
        materialize(members_df.selectExpr("leader AS one", "node AS other"))
    )
    members_df = components.join(members_df, "left").withColumn(
        "crowd", F.coalesce("root", "node")
    )
    centers_df = members_df.groupBy("crowd").agg(
        F.max_by("node", F.struct("centrality", "node")).alias("node")
    )
    centers_df = (
        centers_df.join(sets_df, "node")
        .groupBy("crowd")
        .agg(F.min("shingles").alias("centre"))
    )
    nodes_df = members_df.groupBy("node").agg(
        F.min("crowd").alias("crowd"), F.collect_set("band").alias("bands")
    )
    return (
        LookupTable(centers_df, ["crowd"])
        .join(nodes_df.join(sets_df, "node"))
        .selectExpr(
            "node",
            "crowd",
            "bands",
            "size(shingles) AS size",
            "array_except(shingles, centre) AS added",
        )
        .selectExpr("*", "size - size(added) AS shared")
    )


def _frequency_rank(*partition_cols: str) -> Column:
    """Rank keys within each window partition by descending frequency (`sets`)."""
    return F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc("sets"), "key")
    )


def _find_shared_keys(keys_df: DataFrame, skew_source_df: DataFrame) -> DataFrame:
    """Return the keys shared by multiple `sets`, with their `band` and `leader`.

    A window function counts the sets in one shuffle, but only suits keys whose rows fit in one task. Skewed keys,
    detected from `skew_source_df`, use an aggregation and a salted join instead.
    """
    agg_exprs = {"leader": F.min("node"), "sets": F.count("*")}
    skewed_keys = find_skewed_keys(skew_source_df, ["key"])
    unskewed_df = keys_df.filter(~skewed_keys.is_heavy) if skewed_keys else keys_df
    counted_df = unskewed_df.withColumns(
        {name: expr.over(Window.partitionBy("key")) for name, expr in agg_exprs.items()}
    )
    if skewed_keys:
        skewed_df = keys_df.filter(skewed_keys.is_heavy)
        totals_df = skewed_df.groupBy("key").agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        counted_df = counted_df.unionByName(
            salted_join(skewed_df.distinct(), totals_df, ["key"])
        )
    return counted_df.filter(F.col("sets") > 1).withColumn(
        "band", F.pmod("key", F.lit(NUM_BANDS)).cast("int")
    )
