"""Co-occurrence counts: the number of owners that share each pair of items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.operators.skew import LookupTable
from chartmill.sources.scratch import materialize

_ITEMS_PER_TILE = 64


def count_cooccurrences(
    df: DataFrame, items_per_tile: int = _ITEMS_PER_TILE
) -> DataFrame:
    """Compute exact counts of the item pairs shared by at least two owners, from (`owner`, `item`) rows.

    Returns `item_a` < `item_b`, `owners_both`, `owners_a`, `owners_b` and the total number of `owners`.
    Three optimizations avoid generating every pair for every owner:

    - Items with a single owner cannot be in a qualifying pair and are pruned.
    - The owner with the most items is excluded from pair generation. Each of their qualifying pairs is
      also generated by another owner, so their contribution is added from a flag on the two items.
    - The remaining baskets are split into tiles. Identical tiles are aggregated, and the tiles of a
      large basket are distributed across tasks.
    """
    owner_items = materialize(df.select("owner", "item").distinct())
    basket_sizes = owner_items.groupBy("owner").agg(F.count("*").alias("items"))
    owner_count, top_owner = basket_sizes.agg(
        F.count("*"), F.max_by("owner", "items")
    ).first()
    is_top_owner = F.col("owner") == F.lit(top_owner)
    item_stats = owner_items.groupBy("item").agg(
        F.count("*").alias("owners"), F.bool_or(is_top_owner).alias("widest_has")
    )
    shared_items = LookupTable(item_stats.filter(F.col("owners") > 1), ["item"])
    candidates = shared_items.join(owner_items.filter(~is_top_owner))
    baskets = candidates.groupBy("owner").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    pairs = _count_pairs(baskets, items_per_tile)
    for side in ("a", "b"):
        pairs = pairs.join(
            shared_items.rows.toDF(
                f"item_{side}", f"owners_{side}", f"widest_has_{side}"
            ),
            f"item_{side}",
        )
    owners_both = F.col("baskets") + (
        F.col("widest_has_a") & F.col("widest_has_b")
    ).cast("long")
    return pairs.select(
        "item_a",
        "item_b",
        owners_both.alias("owners_both"),
        "owners_a",
        "owners_b",
        F.lit(owner_count).alias("owners"),
    ).filter(F.col("owners_both") > 1)


def _count_pairs(baskets: DataFrame, items_per_tile: int) -> DataFrame:
    """Count the `baskets` that contain each pair. Pairs are aggregated as they are generated."""
    basket_size = F.size("items")
    step = F.lit(items_per_tile)
    tiles = (
        baskets.filter(basket_size > 1)
        .withColumn("row_start", F.explode(F.sequence(F.lit(1), basket_size, step)))
        .withColumn(
            "column_start", F.explode(F.sequence("row_start", basket_size, step))
        )
        .withColumns(
            {
                "rows": F.slice("items", "row_start", step),
                "columns": F.slice("items", "column_start", step),
            }
        )
        .groupBy("rows", "columns")
        .agg(F.count("*").alias("baskets"))
    )
    return (
        tiles.select("baskets", "columns", F.explode("rows").alias("item_a"))
        .select("baskets", "item_a", F.explode("columns").alias("item_b"))
        .filter(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )
