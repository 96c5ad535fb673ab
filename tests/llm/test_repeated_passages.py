"""Tests for repeated passage detection against a brute-force search over every window."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartmill.llm.anchors import find_anchored_runs
from chartmill.llm.arrays import sizes_to_offsets, concat_ranges
from chartmill.llm.corpus import read_corpus_table
from chartmill.llm.queries import repeated_bytes
from chartmill.llm.radix_sort import find_repeated_windows
from chartmill.llm.repeated_passages import find_repeats, remove_repeats
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    collect_and_check_passthrough,
    create_documents_df,
    replace_random_words,
    make_edge_case_documents,
    generate_random_text,
    with_clashing_columns,
)

repetitive_bytes_strategy = st.lists(
    st.sampled_from([b"a", b"b", b"ab" * 9, b"\0" * 30, b"abc" * 100]), max_size=12
).map(b"".join)


def brute_force_repeated_spans(
    rows, window_size: int
) -> dict[tuple, tuple[list[tuple[int, int]], bytes]]:
    """Return the repeated spans and remaining bytes for each distinct (doc_id, text)."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        dict.fromkeys(rows), key=lambda row: (row[0] is not None, row[0])
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id, text] = [
            run.span() for run in re.finditer(b"\1+", removal_mask)
        ], kept_bytes
    return results


def make_test_documents() -> list[tuple]:
    passage = generate_random_text("passage", 60)
    line = generate_random_text("line", 14)
    original = generate_random_text("original", 300)
    texts = [
        *(
            f"{generate_random_text(n, n)} {passage} {generate_random_text(-n, n % 7)}"
            for n in range(25)
        ),
        *(
            f"{generate_random_text((1, n), 20)}\n{line}\n{generate_random_text((2, n), 20)}"
            for n in range(25)
        ),
        *(replace_random_words(original, n, n % 5) for n in range(15)),
        *(
            generate_random_text("edge", 40, "abc")[:length]
            for length in (99, 99, 100, 100, 101)
        ),
        *(
            f"{generate_random_text(n, 3)} {(generate_random_text((3, n), 1) + ' ') * 60}"[
                : 110 + 3 * n
            ]
            for n in range(20)
        ),
        "q" * 101,
        f"{generate_random_text('self', 40)} and {generate_random_text('self', 40)}",
    ]
    random.Random(0).shuffle(texts)
    boundary_rows = [
        (300, original[-60:]),
        (301, original[:60]),
        (302, original[-60:] + original[:60]),
    ]
    return [
        *enumerate(texts),
        *boundary_rows,
        (None, passage),
        *make_edge_case_documents(),
    ]


@settings(deadline=None, database=None)
@given(repetitive_bytes_strategy, st.integers(1, 40))
def test_radix_sort_finds_exactly_the_repeated_windows(data, window_size):
    starts = np.arange(max(0, len(data) - window_size + 1))
    actual = find_repeated_windows(
        np.frombuffer(data, np.uint8), starts, np.zeros(len(starts)), window_size
    )
    assert sorted(actual) == [
        start
        for start in starts
        if data.find(data[start : start + window_size]) < start
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(repetitive_bytes_strategy, min_size=1, max_size=4),
    st.integers(1, 20),
    st.integers(0, 20),
)
def test_duplicate_windows_share_an_anchor_with_multiple_runs(
    texts, ngram_size, extra_bytes
):
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    window_size = ngram_size + extra_bytes
    runs = find_anchored_runs(
        np.frombuffer(data, np.uint8), offsets, window_size, ngram_size
    )
    starts = concat_ranges(runs.starts, runs.sizes)
    assert (
        starts.tolist()
        == concat_ranges(
            offsets[:-1], np.maximum(0, np.diff(offsets) - window_size + 1)
        ).tolist()
    )
    anchor_by_window = {}
    for start, anchor in zip(starts, np.repeat(runs.anchors, runs.sizes), strict=True):
        if data[start : start + window_size] in anchor_by_window:
            assert (
                anchor_by_window[data[start : start + window_size]] == anchor
                and (runs.anchors == anchor).sum() > 1
            )
        anchor_by_window[data[start : start + window_size]] = anchor


@pytest.mark.parametrize(
    ("window", "bucket_size", "is_huge"),
    [(100, 2000, False), (100, 3, True), (13, 5, False)],
)
def test_spans_match_brute_force(spark, request, window, bucket_size, is_huge):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    rows = make_test_documents()
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows), "Spans"
    ).repartition(3)
    actual = collect_and_check_passthrough(
        find_repeats(docs_df, window, bucket_size),
        "doc_id",
        "text",
        "spans",
        "kept_bytes",
    )
    assert_same_rows([row[:2] for row in actual], rows)
    expected = brute_force_repeated_spans(rows, window)
    for doc_id, text, spans, kept_bytes in actual:
        assert (
            [(span["start"], span["end"]) for span in spans],
            kept_bytes,
        ) == expected[doc_id, text], doc_id


def test_removal_respects_utf8_boundaries_and_drops_documents_left_blank(spark):
    rows = [
        (1, "é0123456789é"),
        (2, "<ũ0123456789è>"),
        (3, " 0123456789\n"),
        (4, None),
        (5, " "),
    ]
    assert_same_rows(
        collect_rows(remove_repeats(create_documents_df(spark, rows), 10)),
        [rows[0], (2, "<>"), *rows[3:]],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(create_documents_df(spark, [])).count() == 0


def test_sample_results_match_brute_force(spark, sample):
    rows = collect_rows(read_corpus_table(spark, sample, "documents"), "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in brute_force_repeated_spans(
            rows, 100
        ).items()
    ]
    assert_same_rows(collect_rows(repeated_bytes(spark, sample)), expected)
