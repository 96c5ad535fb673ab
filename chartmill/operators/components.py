"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of steps
grows with the logarithm of a component's size, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.operators.skew import salted_join
from chartmill.sources.scratch import materialize


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (`node`, `root`) for each non-root node, where `root` is the minimum node of its component."""
    edges = _materialize_edges(
        links.select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("parent"),
        )
    )
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(_materialize_edges(_large_star(edges))))
    return edges.withColumnRenamed("parent", "root")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(F.col("node") != F.col("parent")).distinct())


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    min_parents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return salted_join(edges, min_parents, ["parent"], "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    with_min_parent = salted_join(edges, _get_min_parents(edges), ["node"])
    return with_min_parent.select(child.alias("node"), F.col("least").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.select("node", F.lit(True).alias("has_parent")).union(
        edges.select("parent", F.lit(False))
    )
    nodes = endpoints.groupBy("node").agg(
        F.bool_or("has_parent").alias("has_parent"), F.count("*").alias("degree")
    )
    return nodes.filter(F.col("has_parent") & (F.col("degree") > 1)).isEmpty()
