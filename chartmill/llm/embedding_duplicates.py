"""Near-duplicate embedding detection: verify candidate pairs within projection forest leaves, then cluster them.

A pair that shares several leaves is counted only in the one with the lowest id. Each leaf can therefore emit edge
counts and a few spanning edges, without materializing every pair in a large cluster of near-duplicates.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.llm.classes import find_component_roots, find_connected_components
from chartmill.llm.columns import restore_input_columns, prefix_input_columns
from chartmill.llm.projection_forest import (
    ProjectionForest,
    to_scaled_matrix,
    build_forest,
)
from chartmill.llm.steps import Materializer, stored_steps
from chartmill.llm.tiles import (
    TILE_KEYS,
    hash_to_block,
    replicate_to_tiles,
    tile_pair_mask,
)
from chartmill.llm.workers import map_groups
from chartmill.operators.frames import union_by_name
from chartmill.operators.skew import LookupTable

# Each tree shuffles the vectors again. Processing a few trees' worth of leaves per pass bounds disk usage.
_TREES_PER_PASS = 2


def find_embedding_duplicates(
    embeddings: DataFrame, forest: ProjectionForest = ProjectionForest()
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to the input rows (`vec_id`, `embedding`, `label`).

    Two vectors are linked if they have the same label and dimension, share a leaf, and their double-precision cosine
    similarity is at least the forest's threshold. Identical vectors always share a leaf. `n_links` counts the other
    directly linked ids, `component_id` is the minimum id in the connected component, and `kept` flags rows with that id.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or has a null or
    non-finite element. A row with a null id has no component and is kept. For duplicate ids, the minimum valid
    (label, vector) is compared and its result applies to all rows with that id. Empty input returns no rows.
    """
    with stored_steps(embeddings) as store:
        vectors = store(_select_valid_embeddings(embeddings))
        points = store(
            vectors.groupBy("label", "vector").agg(
                F.min("id").alias("node"), F.count("*").alias("copies")
            )
        )
        leaf_matches = _compare_leaves(points, forest, store)

        exact_duplicates = LookupTable(
            points.filter(F.col("copies") > 1), ["label", "vector"]
        )
        vectors = exact_duplicates.join(vectors, "left").select(
            "id", F.coalesce("node", "id").alias("node"), "copies"
        )
        edges = (
            vectors.filter(F.col("id") != F.col("node"))
            .select("id", "node")
            .union(leaf_matches.select("node", "root"))
        )
        components = find_connected_components(store(edges.toDF("one", "other")))

        edge_counts = LookupTable(
            leaf_matches.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            ["node"],
        )
        n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
        degrees = edge_counts.join(vectors, "left").select(
            F.col("id").alias("node"), n_links.alias("n_links")
        )
        results = LookupTable(
            components.join(degrees.filter(F.col("n_links") > 0), "left"), ["node"]
        )
    return restore_input_columns(
        results.join(
            prefix_input_columns(embeddings, node=F.col("vec_id").cast("long")), "left"
        ),
        n_links=F.coalesce("n_links", F.lit(0)),
        component_id=F.coalesce("root", "node"),
        kept=F.col("root").isNull(),
    )


def _select_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Drop invalid embeddings and deduplicate to one (`id`, `label`, `vector`) row per id."""
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        "label",
        F.col("embedding").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    rows = rows.dropna().filter(is_finite & F.exists("vector", lambda x: x != 0))
    return (
        rows.groupBy("id")
        .agg(F.min(F.struct("label", "vector")).alias("least"))
        .select("id", "least.*")
    )


def _compare_leaves(
    points: DataFrame, forest: ProjectionForest, store: Materializer
) -> DataFrame:
    """Return (`node`, `n_links`, `root`) rows: each node's edge count and minimum reachable node, per tile."""
    leaves, n_trees = build_forest(points, forest, store)
    n_blocks = F.ceil(
        F.coalesce(2 * F.col("count") / forest.leaf_size, F.lit(1))
    ).alias("blocks")
    leaves_by_node = leaves.groupBy("node")
    assigned_points = store(
        leaves_by_node.agg(
            F.collect_list(F.struct("leaf", n_blocks)).alias("places")
        ).join(points, "node")
    )
    members = assigned_points.select(
        "node",
        "vector",
        "copies",
        F.col("places.leaf").alias("leaves"),
        F.inline("places"),
    )
    compare_tile = partial(_find_tile_edges, forest.threshold)
    n_passes = ceil(n_trees / _TREES_PER_PASS)

    def run_pass(pass_index: int) -> DataFrame:
        batch = members.filter(F.pmod("leaf", F.lit(n_passes)) == pass_index)
        n_blocks = F.col("blocks")
        tiles = replicate_to_tiles(
            batch, hash_to_block(n_blocks, "node"), n_blocks, n_blocks
        )
        return store(
            map_groups(
                tiles,
                ["leaf", *TILE_KEYS],
                compare_tile,
                "node long, n_links long, root long",
            )
        )

    return union_by_name(map(run_pass, range(n_passes)))


def _find_tile_edges(threshold: float, tile: pa.Table) -> pa.Table:
    vectors = to_scaled_matrix(tile["vector"].combine_chunks())
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = tile_pair_mask(tile) & (
        vectors @ vectors.T / np.outer(norms, norms) >= threshold
    )
    if adjacency.any():
        adjacency &= ~_already_compared_mask(
            tile, (adjacency | adjacency.T).any(axis=1)
        )
    nodes, (src_indices, dst_indices) = tile["node"].to_numpy(), np.nonzero(adjacency)
    degrees = (adjacency | adjacency.T) @ tile["copies"].to_numpy()
    linked_nodes, roots = find_component_roots(nodes[src_indices], nodes[dst_indices])
    degrees_by_node = degrees[np.argsort(nodes)]
    return pa.table(
        {
            "node": linked_nodes,
            "n_links": degrees_by_node[degrees_by_node > 0],
            "root": roots,
        }
    )


def _already_compared_mask(tile: pa.Table, has_edges: np.ndarray) -> np.ndarray:
    """Return a square mask of row pairs that both have edges and share a leaf with a lower id than this tile's."""
    leaf_lists = tile["leaves"].combine_chunks()
    leaf_ids = leaf_lists.flatten().to_numpy()
    row_indices = np.repeat(np.arange(len(tile)), leaf_lists.value_lengths())
    is_earlier = has_edges[row_indices] & (leaf_ids < tile["leaf"][0].as_py())
    earlier_leaves, col_indices = np.unique(leaf_ids[is_earlier], return_inverse=True)
    membership = np.zeros((len(tile), len(earlier_leaves)), np.float32)
    membership[row_indices[is_earlier], col_indices] = 1
    return membership @ membership.T > 0
