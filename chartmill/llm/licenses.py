"""Licence notice detection using a positional inverted index of each template's rarest words.

Each template word is weighted by its inverse document frequency (IDF) over the whole corpus. The rarest
words of each template are indexed with their offsets. When a document contains an indexed word, its
postings give candidate templates and start positions. For each candidate, the remaining template words
are matched against the document by relative position, and the key phrases are verified.

The index is as small as the templates and is embedded in the query plan, so documents are never shuffled.
"""

import json
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.llm.columns import (
    null_to_empty,
    restore_input_columns,
    prefix_input_columns,
    expand_struct,
)
from chartmill.llm.license_templates import (
    LICENSE_NAME_PHRASES,
    TEMPLATES,
    LicenseTemplate,
)

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maximum distance of a template word from its expected position, to tolerate a few insertions or deletions.
_SLACK_WORDS = 2

_POSTINGS_SCHEMA = "map<string, array<struct<template int, offset int>>>"
_ENTRIES_SCHEMA = "array<struct<label string, words array<struct<word string, share double>>, key_phrases array<string>>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_NAME_PHRASES,
    min_score: float = 0.6,
) -> DataFrame:
    """Annotate documents with the licences named or quoted in their `text`.

    Words are runs of a-z, digits and non-ASCII characters, with A-Z lowercased. The added columns are:

    - `n_words`;
    - `n_base`, `first_word`, `last_word`: the number of occurrences of `phrases`, and the zero-based word
      positions of the first and last occurrence (null if there are none);
    - `base_labels`: the labels of those phrases, deduplicated, sorted and comma-separated;
    - `labels`: the same, plus the labels of matching templates;
    - `score`: the highest IDF-weighted fraction of words found for any matching template. It is at least
      `min_score` if there is any label, and 0 otherwise.

    Null text is treated as empty, and texts are never truncated. Ids are ignored. Duplicate rows are
    preserved in the output and counted in the document frequencies. Empty input returns no rows.
    """
    if not templates or not phrases or not 0 < min_score <= 1:
        raise ValueError(
            "there must be a template and a phrase, and min_score must be above 0 and at most 1"
        )
    template_tokens = [_tokenize_string(template.text) for template in templates]
    idf = _compute_idf(
        docs, sorted({word for tokens in template_tokens for word in tokens})
    )
    postings = _build_rare_word_postings(template_tokens, idf, min_score)
    entries = [
        _build_template_entry(template, tokens, idf)
        for template, tokens in zip(templates, template_tokens, strict=True)
    ]
    search_terms = sorted(
        {*postings, *(_tokenize_string(phrase)[0] for phrase in phrases)}
    )

    rows = prefix_input_columns(docs, text=F.col("text"))
    for name, expr in {
        "words": _tokenize_column("text"),
        "hits": F.array_compact(
            F.transform("words", lambda word, pos: F.when(word.isin(search_terms), pos))
        ),
        "named": _find_phrase_matches(phrases),
        "matches": F.filter(
            _score_candidate_matches(postings, entries),
            lambda match: match.score >= min_score,
        ),
    }.items():
        rows = expand_struct(rows, F.struct(expr.alias(name)))
    return restore_input_columns(
        rows,
        n_words=F.size("words").cast("long"),
        n_base=F.size("named").cast("long"),
        first_word=F.array_min("named.place").cast("long"),
        last_word=F.array_max("named.place").cast("long"),
        base_labels=_join_distinct_labels(F.col("named.label")),
        labels=_join_distinct_labels(F.concat("named.label", "matches.label")),
        score=F.greatest(
            F.array_max("matches.score"),
            F.when(F.size("named") > 0, min_score).otherwise(0.0),
        ),
    )


def _tokenize_string(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.lower())


def _tokenize_column(text_col: str) -> Column:
    # The Kelvin sign is the only non-ASCII character that `lower` would map to a plain ASCII letter.
    lowercased = F.lower(
        F.replace(
            null_to_empty(text_col),
            F.lit("\N{KELVIN SIGN}"),
            F.lit("\N{REPLACEMENT CHARACTER}"),
        )
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _compute_idf(docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute each word's IDF over all documents. The empty string is a sentinel for the total document count."""
    doc_terms = F.array_distinct(
        F.filter(_tokenize_column("text"), lambda word: word.isin(vocabulary))
    )
    term_counts = (
        docs.select(F.explode_outer(F.array_append(doc_terms, "")).alias("word"))
        .groupBy("word")
        .count()
    )
    doc_freq = dict(term_counts.collect())
    return {
        word: log(1 + (1 + doc_freq.get("", 0)) / (1 + doc_freq.get(word, 0)))
        for word in vocabulary
    }


def _build_rare_word_postings(
    template_tokens: list[list[str]], idf: dict[str, float], min_score: float
) -> dict[str, list[dict]]:
    """Index each template's words, rarest first, until the remaining words alone cannot reach `min_score`."""
    postings = defaultdict(list)
    for template_id, tokens in enumerate(template_tokens):
        total_idf = unindexed_idf = sum(idf[word] for word in tokens)
        for offset, word in sorted(
            enumerate(tokens), key=lambda posting: -idf[posting[1]]
        ):
            if unindexed_idf < min_score * total_idf - 1e-4:
                break
            postings[word].append({"template": template_id, "offset": offset})
            unindexed_idf -= idf[word]
    return postings


def _build_template_entry(
    template: LicenseTemplate, tokens: list[str], idf: dict[str, float]
) -> dict:
    total_idf = sum(idf[word] for word in tokens)
    return {
        "label": template.label,
        "words": [{"word": word, "share": idf[word] / total_idf} for word in tokens],
        "key_phrases": [
            f" {' '.join(_tokenize_string(phrase))} " for phrase in template.key_phrases
        ],
    }


def _json_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _find_phrase_matches(phrases: Mapping[str, str]) -> Column:
    """Return (`place`, `label`) for each hit at which a phrase starts."""

    def match_phrase(tokens: list[str], label: str) -> Column:
        starts = F.filter(
            "hits", lambda pos: F.slice("words", pos + 1, len(tokens)) == F.lit(tokens)
        )
        return F.transform(
            starts,
            lambda pos: F.struct(pos.alias("place"), F.lit(label).alias("label")),
        )

    return F.concat(
        *(
            match_phrase(_tokenize_string(phrase), label)
            for phrase, label in phrases.items()
        )
    )


def _score_candidate_matches(
    postings: dict[str, list[dict]], entries: list[dict]
) -> Column:
    """Return (`label`, `score`) for each distinct (template, start position) candidate derived from the hits.

    Each candidate is packed into a single long, because `array_distinct` is quadratic on structs.
    """
    n_templates = len(entries)

    def lookup_candidates(pos: Column) -> Column:
        word_postings = F.try_element_at(
            _json_literal(postings, _POSTINGS_SCHEMA), F.get("words", pos)
        )
        return F.transform(
            word_postings,
            lambda posting: (pos - posting.offset).cast("long") * n_templates
            + posting.template,
        )

    def score_candidate(packed: Column) -> Column:
        entry = F.get(
            _json_literal(entries, _ENTRIES_SCHEMA),
            F.pmod(packed, F.lit(n_templates)).cast("int"),
        )
        return F.struct(
            entry.label.alias("label"),
            _score_template(entry, F.floor(packed / n_templates).cast("int")).alias(
                "score"
            ),
        )

    return F.transform(
        F.array_distinct(
            F.flatten(F.array_compact(F.transform("hits", lookup_candidates)))
        ),
        score_candidate,
    )


def _score_template(entry: Column, start: Column) -> Column:
    """Return the weighted fraction of template words near their expected positions, or 0 if a key phrase is missing."""
    passage = F.concat(
        F.lit(" "),
        F.array_join(_context_window(start, F.size(entry.words)), " "),
        F.lit(" "),
    )
    matched_terms = F.filter(
        entry.words,
        lambda term, offset: F.array_contains(
            _context_window(start + offset, F.lit(1)), term.word
        ),
    )
    score = F.round(
        F.aggregate(matched_terms, F.lit(0.0), lambda acc, term: acc + term.share), 9
    )
    return F.when(
        F.forall(entry.key_phrases, lambda phrase: passage.contains(phrase)), score
    ).otherwise(0.0)


def _context_window(start: Column, length: Column) -> Column:
    """Return `length` words from `start`, extended by `_SLACK_WORDS` on each side and clipped to the text."""
    window_start = F.greatest(start - _SLACK_WORDS, F.lit(0))
    return F.slice(
        "words",
        window_start + 1,
        F.greatest(start + length + _SLACK_WORDS - window_start, F.lit(0)),
    )


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
