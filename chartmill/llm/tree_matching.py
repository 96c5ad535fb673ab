"""Simple tree matching (Yang, "Identifying Syntactic Differences Between Two Programs", 1991).

Finds the maximum matching between two trees that preserves labels, parents and sibling order. A tree is
serialized as a JSON shape, `[label, child, child, ...]`, and a node's slot is its preorder index.
"""

import json
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class _Tree(NamedTuple):
    label: str
    size: int
    children: tuple["_Tree", ...]


def _build_tree(shape: list) -> _Tree:
    children = tuple(map(_build_tree, shape[1:]))
    return _Tree(shape[0], 1 + sum(child.size for child in children), children)


@lru_cache(maxsize=256)
def align(shape: str, exemplar: str) -> list[int | None]:
    """Map each slot in a page's shape to the matching exemplar slot, or None if it is unmatched."""
    tree = _build_tree(json.loads(shape))
    matches = dict(_match_subtrees(tree, 0, _build_tree(json.loads(exemplar)), 0))
    return [matches.get(slot) for slot in range(tree.size)]


def _match_subtrees(
    left: _Tree, left_slot: int, right: _Tree, right_slot: int
) -> list[tuple[int, int]]:
    """Return the slot pairs in a maximum matching of two subtrees."""
    if left.label != right.label:
        return []
    if left == right:
        return [
            (left_slot + offset, right_slot + offset) for offset in range(left.size)
        ]
    pairs = [(left_slot, right_slot)]
    if not left.children or not right.children:
        return pairs
    (row_trees, rows), (column_trees, columns) = _deduplicate_trees(
        left.children
    ), _deduplicate_trees(right.children)
    child_matchings = [
        [_match_subtrees(left_child, 0, right_child, 0) for right_child in column_trees]
        for left_child in row_trees
    ]
    scores = np.array([[len(matching) for matching in row] for row in child_matchings])
    row_slots = list(
        accumulate((child.size for child in left.children), initial=left_slot + 1)
    )
    column_slots = list(
        accumulate((child.size for child in right.children), initial=right_slot + 1)
    )
    for row, column in _align_sequences(scores, rows, columns):
        matching = child_matchings[rows[row]][columns[column]]
        pairs += (
            (row_slots[row] + left_offset, column_slots[column] + right_offset)
            for left_offset, right_offset in matching
        )
    return pairs


def _deduplicate_trees(trees: tuple[_Tree, ...]) -> tuple[list[_Tree], np.ndarray]:
    tree_to_index: dict[_Tree, int] = {}
    indices = np.array(
        [tree_to_index.setdefault(tree, len(tree_to_index)) for tree in trees]
    )
    return list(tree_to_index), indices


def _align_sequences(
    scores: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> list[tuple[int, int]]:
    """Return the index pairs of the highest-scoring sequence alignment, in linear space (Hirschberg, 1975)."""
    if not len(columns):
        return []
    if len(rows) == 1:
        best_column = int(scores[rows[0], columns].argmax())
        return [(0, best_column)] if scores[rows[0], columns[best_column]] else []

    def compute_prefix_scores(
        row_ids: np.ndarray, column_ids: np.ndarray
    ) -> np.ndarray:
        best_scores = np.zeros(len(column_ids) + 1, np.int64)
        for row in row_ids:
            best_scores[1:] = np.maximum.accumulate(
                np.maximum(best_scores[1:], best_scores[:-1] + scores[row, column_ids])
            )
        return best_scores

    mid = len(rows) // 2
    split = int(
        (
            compute_prefix_scores(rows[:mid], columns)
            + compute_prefix_scores(rows[mid:][::-1], columns[::-1])[::-1]
        ).argmax()
    )
    suffix_pairs = _align_sequences(scores, rows[mid:], columns[split:])
    return _align_sequences(scores, rows[:mid], columns[:split]) + [
        (mid + row, split + column) for row, column in suffix_pairs
    ]
