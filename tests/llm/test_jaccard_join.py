"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartmill.llm import jaccard_join
from chartmill.llm.classes import find_connected_components
from chartmill.llm.duckdb_sql import SHINGLE_CLASSES
from chartmill.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from chartmill.llm.queries import shingle_classes
from chartmill.llm.shingles import (
    NUM_BANDS,
    JaccardSimilarity,
    bitmap_signatures,
    intersection_size,
    overlap_upper_bounds,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.building import (
    collect_and_check_passthrough,
    create_documents_df,
    replace_random_words,
    make_edge_case_documents,
    generate_random_text,
    table,
    with_clashing_columns,
)
from tests.llm.graphs import least_linked


def shingle_set(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(1, len(words) - size + 1))
        }
        if words
        else set()
    )


def brute_force_links(
    rows, similarity: JaccardSimilarity
) -> dict[tuple[int, int], float]:
    doc_shingles = [
        (doc_id, shingle_set(text, similarity.words))
        for doc_id, text in rows
        if doc_id is not None
    ]
    edges = {}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        doc_shingles, 2
    ):
        overlap = len(left_shingles & right_shingles)
        union_size = len(left_shingles) + len(right_shingles) - overlap
        if (
            left_id != right_id
            and overlap
            and 100 * overlap >= similarity.percent * union_size
        ):
            edges[min(left_id, right_id), max(left_id, right_id)] = overlap / union_size
    return edges


def make_near_duplicates() -> list[tuple[int, str]]:
    """Build distinct texts: a cluster near the threshold, a chain across size bands, and texts sharing a passage."""
    chain_words = generate_random_text("chain", 300).split()
    texts = [
        *(
            replace_random_words(generate_random_text("crowd", 200), n, 1 + n % 5)
            for n in range(60)
        ),
        *(
            " ".join(chain_words[:length])
            for length in (
                11,
                12,
                13,
                20,
                22,
                24,
                92,
                102,
                113,
                124,
                136,
                150,
                250,
                275,
            )
        ),
        *(
            f"{generate_random_text('passage', 80)} {generate_random_text(n, 2 + n)}"
            for n in range(25)
        ),
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def make_test_documents() -> list[tuple]:
    duplicate_cases = [
        (200, make_near_duplicates()[7][1]),
        (201, "Two Words"),
        (202, "two\twords\n"),
        (203, "É x"),
        (204, "é x"),
    ]
    return [
        *make_near_duplicates(),
        *duplicate_cases,
        (None, "two words"),
        (205, generate_random_text("another text", 40)),
        *make_edge_case_documents(),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from([30, 80, 90, 100]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_join_keys_and_pass_overlap_bound(
    overlap, left_fraction, percent, seed
):
    similarity = JaccardSimilarity(percent=percent)
    num_differences = overlap * (100 - percent) // percent
    hashes = np.random.default_rng(seed).integers(
        2**64, size=overlap + num_differences, dtype=np.uint64
    )
    num_left_only = round(left_fraction * num_differences)
    shingle_sets = [
        np.sort(hashes[: num_left_only + overlap]),
        np.sort(hashes[num_left_only:]),
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    band = int(sizes.min()).bit_length()
    assert (
        np.intersect1d(*map(similarity.keys, shingle_sets)) % NUM_BANDS == band
    ).sum() > similarity.spare_keys(band)
    assert (
        overlap_upper_bounds(bitmap_signatures(shingle_sets), sizes, 0, np.array([1]))[
            0
        ]
        >= intersection_size(*shingle_sets)
        == overlap
    )
    assert similarity.is_reached(overlap, sizes.sum()) and not similarity.is_reached(
        overlap, sizes.sum() + 1
    )


def test_overlap_bound_prunes_unrelated_sets():
    shingle_sets = [
        JaccardSimilarity().shingles(generate_random_text(n, 300).encode())
        for n in range(20)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bounds = overlap_upper_bounds(
        bitmap_signatures(shingle_sets), sizes, 0, np.arange(1, 20)
    )
    assert not JaccardSimilarity().is_reached(bounds, sizes[0] + sizes[1:]).any()


@pytest.mark.parametrize(
    ("similarity", "block_size", "is_huge"),
    [
        (JaccardSimilarity(3, 90), 256, False),
        (JaccardSimilarity(3, 90), 3, False),
        (JaccardSimilarity(5, 80), 4, True),
    ],
)
def test_clusters_match_brute_force(spark, request, similarity, block_size, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    rows = make_test_documents()
    component_ids = least_linked(dict(rows), brute_force_links(rows, similarity))
    expected = [
        (doc_id, len(shingle_set(text, similarity.words)), component_ids[doc_id])
        for doc_id, text in rows
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows), "n_shingles")
    assert_same_rows(
        collect_rows(cluster_near_duplicates(docs_df, similarity, block_size)), expected
    )


def test_dense_cluster_near_threshold_needs_few_tile_rows_per_document(
    spark, monkeypatch
):
    rows = list(
        enumerate(
            replace_random_words(generate_random_text("crowd", 150), n, (n + 1) % 7)
            for n in range(500)
        )
    )
    tile_row_counts = []
    original_map_groups = jaccard_join.map_groups

    def spy_map_groups(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_map_groups(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", spy_map_groups)
    actual = dict(
        collect_rows(
            cluster_near_duplicates(create_documents_df(spark, rows)),
            "doc_id",
            "component_id",
        )
    )
    assert actual == least_linked(
        dict(rows), brute_force_links(rows, JaccardSimilarity())
    )
    assert len(set(actual.values())) > 100 and sum(tile_row_counts) < 10 * len(rows)


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = make_near_duplicates()
    pairs = collect_rows(
        find_similar_pairs(
            create_documents_df(spark, [*rows, (200, rows[7][1])]), block_size=8
        )
    )
    expected = {**brute_force_links(rows, JaccardSimilarity()), (7, 200): 1.0}
    assert_same_rows(pairs, [(*pair, jaccard) for pair, jaccard in expected.items()])


def test_deduplication_keeps_one_document_per_cluster(spark):
    rows = make_test_documents()
    component_ids = least_linked(
        dict(rows), brute_force_links(rows, JaccardSimilarity())
    )
    actual = collect_and_check_passthrough(
        drop_near_duplicates(with_clashing_columns(create_documents_df(spark, rows))),
        "doc_id",
        "text",
    )
    assert_same_rows(
        actual, [row for row in dict.fromkeys(rows) if component_ids[row[0]] == row[0]]
    )


def test_connected_components_match_reference_when_edges_span_tasks(spark):
    nodes = random.Random(0).sample(range(1000), 120)
    edges = [
        *zip(nodes[:59], nodes[1:60], strict=True),
        *((nodes[60], node) for node in nodes[60:]),
    ]
    components = find_connected_components(
        table(spark, "one long, other long", edges), links_per_task=25
    )
    assert_same_rows(
        collect_rows(components.rows),
        [pair for pair in least_linked(nodes, edges).items() if pair[0] != pair[1]],
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_sample_results_match_duckdb(spark, sample):
    assert_matches_sql(shingle_classes(spark, sample), SHINGLE_CLASSES, sample)
