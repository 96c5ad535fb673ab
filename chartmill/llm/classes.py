"""Compute connected components from an edge list, labelling each node with the minimum node in its component."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartmill.llm.workers import Batches, map_batches
from chartmill.operators.components import connected_components
from chartmill.operators.skew import LookupTable


def find_connected_components(
    edges_df: DataFrame, links_per_task: int = 1_000_000
) -> LookupTable:
    """Map each non-root `node` to its component's `root` (minimum node), given materialized edges (`one`, `other`).

    Each task first reduces its own edges to star graphs, in chunks of bounded size. This shortens paths and saves
    iterations of the distributed algorithm that then merges the stars.
    """
    coalesced_df = edges_df.select("one", "other").coalesce(
        edges_df.count() // links_per_task + 1
    )
    star_edges_df = map_batches(
        coalesced_df,
        partial(_reduce_to_star_edges, links_per_task),
        "one long, other long",
    )
    return LookupTable(
        connected_components(star_edges_df, "one", "other"), ["node"], is_stored=True
    )


def find_component_roots(
    src_nodes: np.ndarray, dst_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the minimum node reachable from each."""
    nodes, endpoints = np.unique(np.stack([src_nodes, dst_nodes]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return nodes, nodes[roots]


def _reduce_to_star_edges(links_per_task: int, batches: Batches) -> Batches:
    for batch in batches:
        chunk, num_edges = [batch], len(batch)
        while num_edges < links_per_task and (batch := next(batches, None)) is not None:
            chunk.append(batch)
            num_edges += len(batch)
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        yield pa.record_batch(list(find_component_roots(*endpoints)), ["one", "other"])
