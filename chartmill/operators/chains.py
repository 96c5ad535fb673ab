"""Parallel traversal of linked lists of any length across many groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.operators.skew import LookupTable, salted_join
from chartmill.sources.scratch import materialize

MAX_NODES_PER_ARRAY = 2000


def find_reachable_nodes(
    nodes: DataFrame, max_nodes_per_array: int = MAX_NODES_PER_ARRAY
) -> DataFrame:
    """Return one (`group`, `value`) row for each node reachable from its group's head node.

    `nodes` has one row per `group` and `name`, with the name of the `next` node or null, a `rank`
    that is lowest on the group's head node, and a non-null `value`. It is scanned several times. A
    dangling link (to a name that has no row) ends the traversal with a null `value`.

    Small groups are collected into an array and traversed within one row. Larger groups are never
    collected in one task: they use pointer jumping, which takes O(log n) joins for a longest path of n.
    """
    group_sizes = nodes.groupBy("group").agg(F.count("*").alias("size"))
    large_groups = group_sizes.filter(F.col("size") > max_nodes_per_array)
    if large_groups.isEmpty():
        return _traverse_in_array(nodes)
    nodes_with_size = LookupTable(large_groups, ["group"]).join(nodes, "left")
    small_group_nodes = nodes_with_size.filter(F.col("size").isNull())
    large_group_nodes = materialize(nodes_with_size.filter(F.col("size").isNotNull()))
    return _traverse_in_array(small_group_nodes).unionByName(
        _traverse_by_pointer_jumping(large_group_nodes)
    )


def _traverse_in_array(nodes: DataFrame) -> DataFrame:
    """Traverse each group as an array, addressing nodes by index. Index -1 marks a dangling link."""

    def index_of(name: Column) -> Column:
        return (F.array_position("members.name", name) - 1).cast("int")

    def extend_path(path: Column, _: Column) -> Column:
        next_index = F.get("successors", F.element_at(path, -1))
        return F.when(
            ~F.array_contains(path, next_index), F.array_append(path, next_index)
        ).otherwise(path)

    paths = (
        nodes.groupBy("group")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("rank", "name", "next", "value"))
            ).alias("members")
        )
        .withColumn("successors", F.transform("members.next", index_of))
        .withColumn("path", F.aggregate("successors", F.array(F.lit(0)), extend_path))
    )
    values = F.transform("path", lambda index: F.get("members", index)["value"])
    return paths.select("group", F.explode(values).alias("value"))


def _traverse_by_pointer_jumping(nodes: DataFrame) -> DataFrame:
    """Traverse each group by pointer jumping.

    After n iterations, `visited` holds the first 2**n nodes of each path and `jumps` points 2**n links ahead.
    """
    keys = ["group", "name"]
    visited = nodes.groupBy("group").agg(F.min_by("name", "rank").alias("name"))
    jumps = nodes.filter(F.col("next").isNotNull()).select(*keys, "next")
    previous_count = None
    while True:
        jump_targets = visited.join(jumps, keys).select(
            "group", F.col("next").alias("name")
        )
        visited = materialize(visited.union(jump_targets).distinct())
        visited_count = visited.count()
        if visited_count == previous_count:
            return visited.join(nodes, keys, "left").select("group", "value")
        previous_count = visited_count
        first_hops = jumps.select(
            "group", F.col("name").alias("origin"), F.col("next").alias("name")
        )
        jumps = materialize(
            salted_join(first_hops, jumps, keys).select(
                "group", F.col("origin").alias("name"), "next"
            )
        )
