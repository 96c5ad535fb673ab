"""Allow or block URLs using explicit rules, falling back to gradient-boosted trees when no rule matches.

Features come only from the URL string: lengths, depth, digit ratio, entropy, parameter counts, and the
frequency and block rate of its host suffix and file suffix in the labeled data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.llm.columns import (
    null_to_empty,
    restore_input_columns,
    prefix_input_columns,
)
from chartmill.llm.urls import extract_host, extract_path, extract_query
from chartmill.operators.skew import LookupTable
from chartmill.sources.scratch import materialize

# Weight of the prior, in URLs, used to smooth each suffix's block rate toward the global rate.
_PRIOR_URLS = 20

# Suffix statistics are computed out-of-fold to prevent target leakage. Otherwise a rare suffix would reveal
# the URL's own label, and the model would not generalize to unseen URLs.
_NUM_FOLDS = 5


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A fitted GBT model and its suffix statistics. If `trees` is None, every URL scores `block_rate`."""

    trees: GBTClassificationModel | None
    suffixes: dict[str, LookupTable]
    block_rate: float


def label_by_host_words(pages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Generate weak labels (`url`, `blocked`) for an unlabeled crawl: blocked if a host token is in `keywords`."""
    host_tokens = F.split(extract_host("url"), "[^a-z]+")
    return pages.select(
        "url",
        F.exists(host_tokens, lambda token: token.isin(list(keywords))).alias(
            "blocked"
        ),
    )


def fit_url_model(
    labeled_df: DataFrame, sample_size: int = 20_000, trees: int = 12, depth: int = 4
) -> UrlModel:
    """Fit a URL classifier on (`url`, `blocked`), dropping rows where either is null.

    Suffix statistics use all labeled URLs. The trees are fitted on a hash-based sample of at most `sample_size`
    distinct examples. If the input is empty or has only one class, the model has no trees.
    """
    examples_df = labeled_df.select(
        "url", F.col("blocked").cast("double").alias("label")
    ).dropna()
    block_rate = examples_df.agg(F.avg("label")).first()[0] or 0.0
    if block_rate in (0.0, 1.0):
        return UrlModel(None, {}, block_rate)
    suffix_lookups = {
        name: _suffix_statistics(examples_df, name, suffix)
        for name, suffix in _suffix_columns().items()
    }
    sample_df = (
        examples_df.distinct()
        .orderBy(F.xxhash64("url"), "url", "label")
        .limit(sample_size)
    )
    train_df = materialize(
        _with_features(sample_df, suffix_lookups, block_rate).select(
            "features", "label"
        )
    )
    classifier = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0)
    return UrlModel(classifier.fit(train_df), suffix_lookups, block_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and the model's `block_score` (0 to 1) to the pages.

    The longest matching rule takes precedence, with ties going to `block`. If no rule matches, `rule` is null
    and URLs scoring above `threshold` are blocked. Each row is classified only by its `url`, of any length;
    a null URL is treated as empty. Duplicate rows are preserved, and empty input returns no rows.
    """
    df = prefix_input_columns(
        pages,
        url=null_to_empty("url"),
        host=extract_host("url"),
        path=extract_path("url"),
    )
    if model.trees:
        df = model.trees.transform(_with_features(df, model.suffixes, model.block_rate))
        score = vector_to_array(F.col("probability"))[1]
    else:
        score = F.lit(model.block_rate)
    df = df.withColumns({"block_score": score, "deciding": _best_matching_rule(rules)})
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    df = df.withColumns(
        {
            "rule": F.col("deciding.rule"),
            "verdict": F.coalesce("deciding.verdict", model_verdict),
        }
    )
    return restore_input_columns(df, "host", "path", "rule", "verdict", "block_score")


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            is_match,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    rules_by_priority = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    return F.coalesce(
        *map(match_rule, rules_by_priority),
        F.lit(None).cast("struct<rule string, verdict string>"),
    )


def _suffix_columns() -> dict[str, Column]:
    return {
        "host_suffix": F.substring_index(extract_host("url"), ".", -1),
        "file_suffix": F.lower(
            F.regexp_extract(extract_path("url"), r"\.([A-Za-z0-9]+)\z", 1)
        ),
    }


def _assign_fold() -> Column:
    return F.pmod(F.hash("url"), F.lit(_NUM_FOLDS))


def _suffix_statistics(
    examples_df: DataFrame, name: str, suffix: Column
) -> LookupTable:
    """Build a lookup table of out-of-fold total and blocked URL counts per suffix."""
    out_of_fold_conditions = [F.col("fold") != fold for fold in range(_NUM_FOLDS)]
    url_counts = F.array(*map(F.count_if, out_of_fold_conditions))
    blocked_counts = F.array(
        *(
            F.count_if(condition & (F.col("label") == 1))
            for condition in out_of_fold_conditions
        )
    )
    folds_df = examples_df.select(
        suffix.alias(name), _assign_fold().alias("fold"), "label"
    )
    return LookupTable(
        folds_df.groupBy(name).agg(
            url_counts.alias(f"{name}_urls"), blocked_counts.alias(f"{name}_blocked")
        ),
        [name],
    )


def _with_features(
    df: DataFrame, suffix_lookups: dict[str, LookupTable], block_rate: float
) -> DataFrame:
    df = df.withColumns(
        {
            "host": extract_host("url"),
            "path": extract_path("url"),
            "query": extract_query("url"),
            **_suffix_columns(),
        }
    )
    features = [
        *(F.length(part) for part in ("url", "host", "path", "query")),
        *(
            feature_fn(part)
            for feature_fn in (_digit_ratio, _entropy)
            for part in ("url", "host")
        ),
        F.regexp_count("path", F.lit("[^/]+")),
        F.regexp_count("host", F.lit(r"\.")),
        F.regexp_count("host", F.lit("-")),
        F.regexp_count("query", F.lit("[^&;]+")),
        F.regexp_count("url", F.lit("[%@]")),
    ]
    for name, lookup in suffix_lookups.items():
        df = lookup.join(df, "left")
        url_count, blocked_count = (
            F.coalesce(F.get(f"{name}_{stat}", _assign_fold()), F.lit(0))
            for stat in ("urls", "blocked")
        )
        features += [
            F.log1p(url_count),
            (blocked_count + _PRIOR_URLS * block_rate) / (url_count + _PRIOR_URLS),
        ]
    return df.withColumn(
        "features",
        array_to_vector(F.array(*(feature.cast("double") for feature in features))),
    )


def _digit_ratio(text: str) -> Column:
    return F.regexp_count(text, F.lit("[0-9]")) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: str) -> Column:
    """Compute Shannon entropy in bits per character over ASCII characters, since well-formed URLs are ASCII-only."""
    distinct_chars = F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"\p{ASCII}"), 0)
    )
    probabilities = F.transform(
        distinct_chars,
        lambda char: 1 - F.length(F.replace(text, char)) / F.length(text),
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))
