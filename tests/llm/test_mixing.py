"""Tests for domain posteriors and the sampling rates fitted from them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartmill.llm.corpus import read_corpus_table
from chartmill.llm.mixing import sample_copy_counts, fit_mixture, resample
from chartmill.llm.queries import LANGUAGE_WEIGHTS, mixing_rates
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    collect_and_check_passthrough,
    create_documents_df,
    make_edge_case_documents,
    generate_language_text,
    table,
    with_clashing_columns,
)
from tests.test_query_plans import get_physical_plan

DOMAINS = ["news"] * 140 + ["law"] * 40 + ["spam"] * 20
MIXTURE_SIZE = 500


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (doc_id, generate_language_text(domain, doc_id, 30 + doc_id % 40))
        for doc_id, domain in enumerate(DOMAINS)
    ]
    rows += [
        (
            MIXTURE_SIZE,
            f"{generate_language_text('news', 0, 200)} {generate_language_text('law', 0, 200)}",
        ),
        *make_edge_case_documents()[:5],
        *make_edge_case_documents()[6:],
    ]
    labels = [
        *list(enumerate(DOMAINS))[::2],
        (0, "news"),
        (1, None),
        (None, "law"),
        (777, "law"),
    ]
    return with_clashing_columns(create_documents_df(spark, rows), "rate"), table(
        spark, "doc_id long, domain string", labels
    )


def test_expected_token_counts_match_targets(corpus):
    mixture = fit_mixture(*corpus, {"news": 2, "law": 2, "absent": 1})
    output_columns = ("n_tokens", "domain", "posteriors", "rate", "n_copies")
    sampled_rows = collect_and_check_passthrough(
        sample_copy_counts(corpus[0], mixture), "doc_id", *output_columns
    )
    assert len(sampled_rows) == corpus[0].count()
    assert all(
        0 <= rate <= 4 and abs(n_copies - rate) < 1
        for *_, rate, n_copies in sampled_rows
    )
    predicted_domains = {doc_id: domain for doc_id, _, domain, *_ in sampled_rows}
    assert [predicted_domains[doc_id] for doc_id in range(len(DOMAINS))] == [
        name.replace("spam", "other") for name in DOMAINS
    ]

    expected = Counter()
    for doc_id, n_tokens, _, posteriors, rate, _ in sampled_rows:
        expected.update(
            {
                domain: rate * n_tokens * probability
                for domain, probability in posteriors
            }
        )
        assert sum(dict(posteriors).values()) == pytest.approx(1)
        assert doc_id != MIXTURE_SIZE or max(dict(posteriors).values()) < 0.999
    target_tokens = sum(n_tokens for _, n_tokens, *_ in sampled_rows) / 2
    assert mixture.wanted_tokens == pytest.approx(
        {"news": target_tokens, "law": target_tokens, "other": 0}
    )
    assert dict(expected) == pytest.approx(mixture.expected_tokens)
    assert dict(expected) == pytest.approx(
        mixture.wanted_tokens, abs=0.005 * target_tokens
    )

    resampled_df = resample(corpus[0], mixture)
    assert resampled_df.columns == corpus[0].columns
    assert_same_rows(
        collect_rows(resampled_df, "doc_id"),
        [(row[0],) for row in sampled_rows for _ in range(row[-1])],
    )


def test_unreachable_target_is_capped_at_max_rate(corpus):
    mixture = fit_mixture(
        *corpus, {"news": 1, "law": 9}, total_tokens=10_000, max_rate=2
    )
    assert mixture.expected_tokens["news"] == pytest.approx(1000, rel=0.02)
    assert set(
        collect_rows(mixture.rates.filter("doc_id BETWEEN 140 AND 179"), "rate")
    ) == {(2,)}


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()], ids=["empty", "odd"])
def test_keeps_one_copy_per_document_without_labels(spark, rows):
    docs_df = create_documents_df(spark, rows)
    mixture = fit_mixture(
        docs_df, table(spark, "doc_id long, domain string", []), {"news": 1}
    )
    expected = [
        (doc_id, len((text or "").encode().split()), "other", 1)
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_rows(
            sample_copy_counts(docs_df, mixture),
            "doc_id",
            "n_tokens",
            "domain",
            "n_copies",
        ),
        expected,
    )


def test_sampled_token_shares_by_true_language_match_weights(spark, large_sample):
    rates_df = mixing_rates(spark, large_sample)
    assert "Python" not in get_physical_plan(rates_df)
    sampled_df = rates_df.join(
        read_corpus_table(spark, large_sample, "documents"), "doc_id"
    )
    token_counts = dict(
        collect_rows(
            sampled_df.groupBy("lang").agg(F.sum(F.col("n_tokens") * F.col("n_copies")))
        )
    )
    shares = {
        language: count / sum(token_counts.values())
        for language, count in token_counts.items()
    }
    assert shares == pytest.approx(LANGUAGE_WEIGHTS, abs=0.015)
