"""Naive reference implementation of connected components, labelling each node with its component's minimum id."""

from collections.abc import Iterable


def least_linked(
    nodes: Iterable[int | None], edges: Iterable[tuple[int, int]]
) -> dict[int | None, int | None]:
    component_ids, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
