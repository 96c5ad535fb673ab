"""Test license scanning on synthetic notices and against a brute-force search for license name phrases."""

import re

from chartmill.llm.corpus import read_corpus_table
from chartmill.llm.license_templates import LICENSE_NAME_PHRASES, TEMPLATES
from chartmill.llm.licenses import scan_licenses
from chartmill.llm.queries import license_findings
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    collect_and_check_passthrough,
    create_documents_df,
    make_edge_case_documents,
    generate_random_text,
    with_clashing_columns,
)
from tests.test_query_plans import get_physical_plan

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")

# Maps each input text to its expected comma-separated license labels.
LICENSE_NOTICE_CASES = {
    "MIT\n-- license; the_Apache LICENSE, mit license": "apache,mit",
    "general public general public license": "gpl",
    "summit license, mité license, MİT license, mit licenses, mit\xa0license, mit": "",
    "Permission is granted, free of charge, to any person obtaining a copy of this work and associated files": "mit",
    "Permission is hereby granted, for a charge, to any person obtaining a copy of this software and associated": "",
    "in source and binary forms, with or without modification, are permitted provided that the following": "bsd",
    "binary forms and source are permitted, with conditions that Redistribution use modification provided": "",
    f"{generate_random_text(0, 30_000)} Licensed under CC BY-NC 4.0. All rights reserved": "cc-by-nc,proprietary",
    "the GNU Lesser General Public License": "gpl,lgpl",
    "mit license " * 5000: "mit",
}


def brute_force_license_matches(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in LICENSE_NAME_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_labels_license_notices_and_edge_case_rows(spark):
    rows = [*enumerate(LICENSE_NOTICE_CASES), *make_edge_case_documents()]
    scanned_df = scan_licenses(
        with_clashing_columns(create_documents_df(spark, rows), "Score")
    )
    actual = collect_and_check_passthrough(
        scanned_df, *BASE_COLUMNS, "text", "labels", "score"
    )
    assert_same_rows(
        [row[: len(BASE_COLUMNS)] for row in actual],
        [brute_force_license_matches(*row) for row in rows],
    )
    for *_, text, labels, score in actual:
        assert labels == LICENSE_NOTICE_CASES.get(text, "")
        assert 0.6 <= score <= 1 if labels else score == 0


def test_detects_every_template_at_any_position(spark):
    texts = [
        f"{generate_random_text(n, n % 3)} {template.text.upper()} {generate_random_text(n, n % 2)}"
        for n, template in enumerate(TEMPLATES)
    ]
    scanned_df = scan_licenses(create_documents_df(spark, enumerate(texts)))
    for doc_id, labels, score in collect_rows(scanned_df, "doc_id", "labels", "score"):
        assert TEMPLATES[doc_id].label in labels.split(",") and score == 1


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).count() == 0


def test_scans_sample_in_one_pass_without_shuffles_or_python_udfs(spark, sample):
    findings_df = license_findings(spark, sample)
    rows = collect_rows(read_corpus_table(spark, sample, "documents"))
    plan = get_physical_plan(findings_df)
    assert (
        plan.count("regexp_extract_all") == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )
    assert_same_rows(
        collect_rows(findings_df, *BASE_COLUMNS),
        [brute_force_license_matches(*row[:2]) for row in rows],
    )
