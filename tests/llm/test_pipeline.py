"""Tests for the corpus pipeline on injected defects, edge-case rows and an empty corpus."""

import pytest

import corpus_pipeline
from chartmill.llm.queries import VOCABULARY_FILE
from chartmill.llm.tokenizing import decode_documents, load_tokenizer
from chartmill.sources.scratch import materialize
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    collect_and_check_passthrough,
    replace_random_words,
    make_edge_case_documents,
    generate_language_text,
    table,
    with_clashing_columns,
)

LANGUAGES = ["en"] * 150 + ["de"] * 20
JUNK = range(200, 212)
COPY = 300
NEAR_COPY = 301
QUOTING = 302
EXCERPT = 303
REPEATED_PASSAGE = " ".join(generate_language_text("de", 160, 200).split()[:60])


def create_corpus_df(spark, rows):
    rows_with_metadata = [
        (doc_id, text, language, None, text and len(text) or None)
        for doc_id, text, language in rows
    ]
    return table(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows_with_metadata,
    )


def write_corpus(spark, corpus_dir, rows, labels) -> str:
    create_corpus_df(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    table(spark, "doc_id long, quality int", labels).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    rows = [
        *(
            (doc_id, generate_language_text(language, doc_id, 200), language)
            for doc_id, language in enumerate(LANGUAGES)
        ),
        *(
            (
                doc_id,
                generate_language_text("en", doc_id, 200).replace(" ", "### "),
                "en",
            )
            for doc_id in JUNK
        ),
        (COPY, generate_language_text("en", 0, 200), "en"),
        (
            NEAR_COPY,
            replace_random_words(generate_language_text("en", 1, 200), 0, 3),
            "en",
        ),
        (
            QUOTING,
            f"{generate_language_text('de', QUOTING, 200)}\n{REPEATED_PASSAGE}",
            "de",
        ),
        (EXCERPT, REPEATED_PASSAGE, "de"),
    ]
    labels = [(doc_id, int(doc_id not in JUNK)) for doc_id in range(0, 212, 2)]
    return write_corpus(spark, tmp_path_factory.mktemp("planted"), rows, labels)


def test_each_stage_processes_previous_stage_output(spark, planted, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def run_stage(session, docs_df, corpus_dir):
            stage_inputs.append({row.doc_id: row for row in docs_df.collect()})
            return stage(session, docs_df, corpus_dir)

        return run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded_df = corpus_pipeline.run(spark, planted)
    raw, filtered, deduplicated, without_repeats, resampled = stage_inputs
    assert filtered == {
        doc_id: row for doc_id, row in raw.items() if doc_id not in JUNK
    }
    assert deduplicated == {
        doc_id: row
        for doc_id, row in filtered.items()
        if doc_id not in (COPY, NEAR_COPY)
    }
    assert {
        doc_id
        for doc_id, row in deduplicated.items()
        if without_repeats.get(doc_id) != row
    } == {QUOTING, EXCERPT} and EXCERPT not in without_repeats
    assert without_repeats[QUOTING].text == raw[QUOTING].text.removesuffix(
        REPEATED_PASSAGE
    )
    assert without_repeats[QUOTING].n_chars == len(without_repeats[QUOTING].text)
    assert resampled.items() <= without_repeats.items()
    languages = [row.lang for row in resampled.values()]
    assert languages.count("de") == 21 and languages.count("en") == pytest.approx(
        21 * 0.5 / 0.19, abs=15
    )
    decoded_df = decode_documents(encoded_df, load_tokenizer(VOCABULARY_FILE))
    assert_same_rows(
        collect_rows(decoded_df, "doc_id", "text"),
        [(doc_id, row.text) for doc_id, row in resampled.items()],
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [0, 5, 7, 8, 9, 10]),
        ("near_duplicates", [*range(8), 9, 10, 11]),
        ("repeated_passages", range(12)),
        ("mixing", range(12)),
        ("tokens", range(12)),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, planted, name, kept):
    docs_df = create_corpus_df(
        spark, [(*row, None) for row in make_edge_case_documents()]
    )
    docs_df = with_clashing_columns(docs_df, "kept", "spans", "rate")
    result_df = materialize(dict(corpus_pipeline.STAGES)[name](spark, docs_df, planted))
    assert name == "tokens" or result_df.dtypes == docs_df.dtypes
    assert_same_rows(
        collect_and_check_passthrough(result_df, "doc_id"),
        [make_edge_case_documents()[index][:1] for index in kept],
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
