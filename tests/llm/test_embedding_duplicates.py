"""Test near-duplicate embedding detection against a brute-force all-pairs comparison."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from chartmill.llm.embedding_duplicates import find_embedding_duplicates
from chartmill.llm.projection_forest import ProjectionForest, build_forest
from chartmill.llm.steps import stored_steps
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    collect_and_check_passthrough,
    table,
    with_clashing_columns,
)
from tests.llm.graphs import least_linked

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def create_embeddings_df(spark, rows):
    return table(spark, "vec_id long, embedding array<double>, label int", rows)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, generate a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * normalize_vectors(orthogonal)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_components(vectors: np.ndarray) -> list[tuple]:
    edges = np.argwhere(
        np.triu(normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93, 1)
    ).tolist()
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = least_linked(range(len(vectors)), edges)
    return [
        (node, degrees[node], root, node == root)
        for node, root in component_ids.items()
    ]


def run_link_embeddings(
    spark, vectors: np.ndarray, forest: ProjectionForest
) -> list[tuple]:
    embeddings_df = create_embeddings_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    return sorted(
        collect_rows(find_embedding_duplicates(embeddings_df, forest), *RESULT_COLUMNS)
    )


def test_deep_trees_recall_pairs_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(0)
    originals = normalize_vectors(rng.standard_normal((1500, 48)) + 0.5)
    vectors = np.vstack(
        [
            originals,
            make_vectors_at_cosine(originals[:750], 0.9301, rng),
            make_vectors_at_cosine(originals[750:], 0.9299, rng),
        ]
    )
    actual, expected = np.array(
        [
            run_link_embeddings(spark, vectors, ProjectionForest(leaf_size=64)),
            brute_force_components(vectors),
        ]
    )[:, :, 1]
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum() > 0


def test_adds_trees_until_recall_target_is_met_for_correlated_vectors(spark):
    rng = np.random.default_rng(2)
    forest = ProjectionForest(leaf_size=8)
    originals = make_vectors_at_cosine(
        normalize_vectors(np.ones((3000, 64))), np.sqrt(0.8), rng
    )
    vectors = np.vstack(
        [originals, make_vectors_at_cosine(originals, 0.9301, rng)]
    ).tolist()
    rows = [
        *((node, 0, vector) for node, vector in enumerate(vectors)),
        (-1, 1, vectors[0]),
    ]
    vectors_df = table(spark, "node long, label int, vector array<double>", rows)
    leaves_by_node = defaultdict(set)
    with stored_steps(vectors_df) as store:
        for assignment in (
            build_forest(store(vectors_df), forest, store)[0]
            .select("node", "leaf")
            .toArrow()
            .to_pylist()
        ):
            leaves_by_node[assignment["node"]].add(assignment["leaf"])
    assert (
        np.mean(
            [
                bool(leaves_by_node[node] & leaves_by_node[node + 3000])
                for node in range(3000)
            ]
        )
        >= forest.recall
    )
    assert len(leaves_by_node[-1]) == forest.min_trees


def test_edges_in_added_trees_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(ProjectionForest, "trees_for", lambda forest, num_vectors: 1)
    rng = np.random.default_rng(3)
    originals = normalize_vectors(rng.standard_normal((100, 32)))
    vectors = np.vstack([originals, make_vectors_at_cosine(originals, 0.9301, rng)])
    assert run_link_embeddings(
        spark, vectors, ProjectionForest(recall=0.9999, leaf_size=128)
    ) == brute_force_components(vectors)


def test_edges_in_dense_clusters_chains_and_duplicates_are_counted_once(
    spark, either_size
):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.standard_normal((100, 32)))
    cluster = make_vectors_at_cosine(originals[[0] * 80], 0.995, rng)
    chain = [originals[1:2]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    vectors = rng.permutation(
        np.vstack([originals, cluster, *chain, cluster[[3] * 30], 5 * originals[2:4]])
    )
    assert run_link_embeddings(
        spark, vectors, ProjectionForest(leaf_size=40)
    ) == brute_force_components(vectors)


def test_handles_edge_case_rows(spark):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, infinity],
    ] * 2
    cases = [
        *(
            ((vec_id, vector, 1), (0, vec_id, True))
            for vec_id, vector in enumerate(invalid_vectors, 100)
        ),
        ((1, [1.0, 1.0], 1), (3, 1, True)),
        ((2, [1e300, 1.1e300], 1), (3, 1, False)),
        ((3, [1e-300, 1e-300], 1), (3, 1, False)),
        ((4, [1.0, 1.0], 1), (3, 1, False)),
        ((4, [1.0, 1.0], 1), (3, 1, False)),
        ((4, [9.0, 0.0], 1), (3, 1, False)),
        ((5, [1.0, 1.0], 2), (0, 5, True)),
        ((6, [1.0, 1.0], None), (0, 6, True)),
        ((7, [1.0, 1.0], None), (0, 7, True)),
        ((8, [1.0, 1.0, 0.0], 1), (0, 8, True)),
        ((None, [1.0, 1.0], 1), (0, None, True)),
    ]
    embeddings_df = with_clashing_columns(
        create_embeddings_df(spark, [row for row, _ in cases]), "id", "vector", "kept"
    )
    actual = collect_and_check_passthrough(
        find_embedding_duplicates(embeddings_df), *RESULT_COLUMNS, but=["label"]
    )
    assert_same_rows(actual, [(row[0], *expected) for row, expected in cases])


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(create_embeddings_df(spark, [])).count() == 0


def test_tree_count_increases_with_depth():
    assert (
        ProjectionForest().trees_for(0)
        == ProjectionForest(threshold=1).trees_for(10**10)
        == 8
        < ProjectionForest().trees_for(10**10)
    )
    with pytest.raises(ValueError):
        ProjectionForest(recall=1)
