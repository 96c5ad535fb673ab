"""Evaluate document quality with two fixed base rules and a decision list learned from labelled documents."""

from collections import Counter
from collections.abc import Sequence
from string import ascii_uppercase, digits, punctuation, whitespace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.llm.columns import (
    restore_input_columns,
    prefix_input_columns,
    encode_utf8,
    expand_struct,
)
from chartmill.llm.corpus import sample_labelled_documents
from chartmill.llm.decision_lists import Rule, first_matching_rule, learn_rules
from chartmill.llm.workers import row_udf

_MIN_WORDS = 10
_MAX_REPEATED_PERCENT = 20
_WINDOW_WORDS = 5

# Byte values included in each count. Every UTF-8 character has exactly one byte outside 0x80-0xBF.
_BYTE_CLASSES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if not 0x80 <= byte <= 0xBF and chr(byte) not in whitespace
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": ascii_uppercase.encode(),
    "n_digits": digits.encode(),
    "n_punctuation": punctuation.encode(),
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in byte_class for byte in range(256)]
        for byte_class in _BYTE_CLASSES.values()
    ],
    np.int64,
)
_COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_BYTE_CLASSES,
)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> list[Rule]:
    """Learn rejection rules from `labels` (`doc_id`, `quality`), where `quality` 0 marks a low-quality document.

    Trains on the features of at most `sample_size` labelled documents, excluding those that already fail the
    base rules. Null labels are ignored. Returns no rules unless both classes are present.
    """
    sample = _with_counts(
        sample_labelled_documents(docs, labels, "quality", sample_size)
    ).filter(~_fails_base_rules())
    features = _quality_features()
    examples = (
        sample.withColumns({"poor": F.col("label").cast("int") == 0, **features})
        .select("doc_id", "poor", *features)
        .orderBy(F.xxhash64("doc_id"), *features)
        .limit(sample_size)
        .toArrow()
    )
    return learn_rules(
        {name: examples[name].to_numpy() for name in features},
        examples["poor"].to_numpy(),
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `text` statistics and quality check results to each document. Words are split on ASCII whitespace.

    - `n_words`, `word_chars`: word count and total characters in those words;
    - `n_symbols`: characters in `#*$%&|<>`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once;
    - `base_failed`: true if there are fewer than 10 words or more than 20% are repeated;
    - `kept`: true if the base rules pass and none of `rules` matches;
    - `rejected_by`: `base`, the description of the first matching rule, or null.

    Null text is treated as empty and fails. Text is never truncated. Rows are evaluated independently,
    so null ids and duplicate rows need no special handling. Empty input returns no rows.
    """
    rejected_by = F.when(_fails_base_rules(), "base").otherwise(
        first_matching_rule(rules, _quality_features())
    )
    evaluated = _with_counts(prefix_input_columns(docs, text=F.col("text"))).withColumn(
        "rejected_by", rejected_by
    )
    evaluated = evaluated.withColumns(
        {"base_failed": _fails_base_rules(), "kept": F.col("rejected_by").isNull()}
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return restore_input_columns(
        evaluated, *count_columns, "base_failed", "kept", "rejected_by"
    )


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, with only the input columns."""
    docs_with_counts = _with_counts(prefix_input_columns(docs, text=F.col("text")))
    return restore_input_columns(
        docs_with_counts.filter(
            ~_fails_base_rules()
            & first_matching_rule(rules, _quality_features()).isNull()
        )
    )


def _fails_base_rules() -> Column:
    word_count = F.col("n_words")
    return (word_count < _MIN_WORDS) | (
        100 * F.col("n_repeat_words") > _MAX_REPEATED_PERCENT * word_count
    )


def _quality_features() -> dict[str, Column]:
    """Return the feature expressions available to rules, keyed by name."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return {
        "word_count": F.col("n_words").cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "punctuation_share": ratio("n_punctuation", "word_chars"),
        # Unlike the plain type-token ratio, the log ratio barely decreases with text length.
        "word_variety": F.log1p("n_distinct_words") / F.log(F.col("n_words") + 2),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
    }


def _with_counts(df: DataFrame) -> DataFrame:
    return expand_struct(
        df,
        row_udf(
            _compute_text_counts, ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
        )(encode_utf8("text")),
    )


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    class_counts = _BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return (
        len(words),
        len(set(words)),
        _count_repeated_words(words),
        len(lines),
        len(lines) - len(set(lines)),
        *class_counts.tolist(),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(
        zip(*(words[offset:] for offset in range(_WINDOW_WORDS)), strict=False)
    )
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return int(np.minimum(np.diff(starts), _WINDOW_WORDS).sum()) + _WINDOW_WORDS
