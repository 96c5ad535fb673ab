"""Tests for quality metrics against a brute-force reference, and for learned rules on held-out examples."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartmill.llm.corpus import read_corpus_table
from chartmill.llm.decision_lists import Rule, Threshold, learn_rules
from chartmill.llm.quality_rules import (
    evaluate_quality,
    filter_by_quality,
    learn_quality_rules,
)
from chartmill.llm.queries import quality_verdicts
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    collect_and_check_passthrough,
    create_documents_df,
    make_edge_case_documents,
    generate_random_text,
    table,
    with_clashing_columns,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall("[^ \t-\r]+", text or "")
    lines = (text or "").split("\n")
    ngram_starts = {}
    for start in range(len(words) - 4):
        ngram_starts.setdefault(tuple(words[start : start + 5]), []).append(start)
    n_repeat_words = len(
        {
            start + offset
            for starts in ngram_starts.values()
            if starts[1:]
            for start in starts
            for offset in range(5)
        }
    )
    n_dup_lines = sum(
        line in lines[:index]
        for index, line in enumerate(lines)
        if re.search("[^ \t-\r]", line)
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_learns_compact_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    training, held_out = ({name: rng.random(3000) for name in "abcd"} for _ in range(2))

    def compute_true_labels(features):
        return (features["a"] > 0.8) | ((features["b"] <= 0.3) & (features["c"] > 0.6))

    rules = learn_rules(
        training, compute_true_labels(training) ^ (rng.random(3000) < 0.03)
    )
    assert (
        np.any([rule.holds(held_out) for rule in rules], axis=0)
        == compute_true_labels(held_out)
    ).mean() > 0.98
    assert len(rules) <= 4 and sum(len(rule.thresholds) for rule in rules) <= 10


@pytest.mark.parametrize("positive", [[], [True] * 6, [False] * 6, [True, False] * 3])
def test_constant_features_produce_no_rules(positive):
    assert learn_rules({"a": np.ones(len(positive))}, np.array(positive, bool)) == []


@pytest.mark.parametrize("is_empty", [False, True])
def test_computes_edge_case_metrics_and_applies_only_base_rules_without_labels(
    spark, is_empty
):
    repetitive_texts = [
        f"a b c d e {generate_random_text(0, n_filler_words)} a b c d e"
        for n_filler_words in (39, 40)
    ]
    texts = [
        *repetitive_texts,
        generate_random_text(1, 9),
        generate_random_text(1, 10),
        "a " * 6,
        "x\n\n \nx\nx \n \nx\r\nx",
        "#*$%&|<>!@",
    ]
    rows = [] if is_empty else [*enumerate(texts), *make_edge_case_documents()]
    docs_df = with_clashing_columns(create_documents_df(spark, rows), "n_words", "KEPT")
    rules = learn_quality_rules(
        docs_df,
        table(spark, "doc_id long, quality int", [(None, 0), (1, None), (777, 0)]),
    )
    expected = [
        (*metrics, not metrics[-1])
        for metrics in (brute_force_quality_metrics(*row) for row in rows)
    ]
    assert_same_rows(
        collect_and_check_passthrough(
            evaluate_quality(docs_df, rules), *METRIC_COLUMNS, "kept"
        ),
        expected,
    )


def test_first_matching_rule_is_rejection_reason(spark):
    uppercase_rule = Rule(
        (Threshold("capital_share", True, 0.5), Threshold("word_count", False, 20))
    )
    rules = [uppercase_rule, Rule((Threshold("symbols_per_word", True, 0.01),))]
    docs_df = create_documents_df(
        spark,
        enumerate(
            [
                generate_random_text(0, 20).upper() + "#",
                generate_random_text(0, 21).upper() + "#",
                generate_random_text(0, 20),
                "#",
            ]
        ),
    )
    reasons = [
        "capital_share > 0.5 and word_count <= 20",
        "symbols_per_word > 0.01",
        None,
        "base",
    ]
    assert collect_rows(evaluate_quality(docs_df, rules), "rejected_by") == [
        (reason,) for reason in reasons
    ]
    assert collect_rows(filter_by_quality(docs_df, rules)) == [
        (2, generate_random_text(0, 20))
    ]


def test_learned_rules_agree_with_held_out_labels(spark, large_sample):
    docs_df, labels_df = (
        read_corpus_table(spark, large_sample, name) for name in ("documents", "labels")
    )
    is_held_out = F.pmod(F.hash("doc_id"), F.lit(2)) == 0
    rules = learn_quality_rules(
        docs_df, labels_df.filter(~is_held_out), sample_size=1500
    )
    evaluated_df = evaluate_quality(
        docs_df.join(labels_df.filter(is_held_out), "doc_id"), rules
    ).filter("NOT base_failed")
    pass_rate_by_label = dict(
        collect_rows(
            evaluated_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rate_by_label[1] > 0.995 and pass_rate_by_label[0] < 0.05


def test_high_quality_documents_are_not_rejected_for_length(spark, large_sample):
    high_quality_df = read_corpus_table(spark, large_sample, "labels").filter(
        "quality = 1"
    )
    long_docs_df = (
        quality_verdicts(spark, large_sample)
        .join(high_quality_df, "doc_id")
        .filter("n_words > 2000 AND NOT base_failed")
    )
    assert set(collect_rows(long_docs_df, "kept")) == {(True,)}


def test_sample_metrics_match_brute_force(spark, sample):
    rows = collect_rows(read_corpus_table(spark, sample, "documents"), "doc_id", "text")
    assert_same_rows(
        collect_rows(quality_verdicts(spark, sample), *METRIC_COLUMNS),
        [brute_force_quality_metrics(*row) for row in rows],
    )
