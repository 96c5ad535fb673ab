"""Soft domain classification of documents, using naive Bayes over hashed word features in pure Spark SQL."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.llm.columns import null_to_empty
from chartmill.llm.corpus import sample_labelled_documents
from chartmill.sources.scratch import materialize

OTHER_DOMAIN = "other"

# Number of feature hashing buckets. This bounds the size of the broadcast model.
_NUM_FEATURES = 2**16
_SMOOTHING = 0.5

# Words in a text are not independent. Capping the effective word count keeps the posteriors of a
# mixed-domain document from becoming overconfident.
_EVIDENCE_WORDS = 16


@dataclass(frozen=True)
class DomainModel:
    """Log priors by domain, and a log-likelihood table keyed by `feature` with one `fit_<n>` column per domain."""

    log_priors: dict[str, float]
    likelihoods: DataFrame


def fit_domain_model(
    docs: DataFrame, labels: DataFrame, domains: Sequence[str], sample_size: int
) -> DomainModel:
    """Train on at most `sample_size` documents that have a `domain` in `labels` (`doc_id`, `domain`).

    Labels not in `domains` are mapped to `other`. Domains with no training words are omitted from the model;
    if there are no training words at all, every document is classified as `other`.
    """
    domain_names = list(dict.fromkeys([*domains, OTHER_DOMAIN]))
    label = F.col("label").cast("string")
    sample = sample_labelled_documents(docs, labels, "domain", sample_size)
    words = _explode_hashed_words(
        sample.select(
            F.when(label.isin(domain_names), label)
            .otherwise(OTHER_DOMAIN)
            .alias("domain"),
            "text",
        )
    )
    count_exprs = [
        F.count_if(F.col("domain") == name).alias(f"words_{n}")
        for n, name in enumerate(domain_names)
    ]
    counts = materialize(
        words.filter(F.col("feature").isNotNull()).groupBy("feature").agg(*count_exprs)
    )
    n_features, *totals = counts.agg(
        F.count("*"), *(F.sum(f"words_{n}") for n in range(len(domain_names)))
    ).first()
    observed_indices = [n for n, total in enumerate(totals) if total]
    if not observed_indices:
        return DomainModel(
            {OTHER_DOMAIN: 0.0}, counts.select("feature", F.lit(0.0).alias("fit_0"))
        )
    log_likelihoods = [
        F.log(
            (F.col(f"words_{n}") + _SMOOTHING) / (totals[n] + _SMOOTHING * n_features)
        )
        for n in observed_indices
    ]
    return DomainModel(
        {domain_names[n]: log(totals[n] / sum(totals)) for n in observed_indices},
        counts.select(
            "feature",
            *(column.alias(f"fit_{n}") for n, column in enumerate(log_likelihoods)),
        ),
    )


def predict_domain_posteriors(texts: DataFrame, model: DomainModel) -> DataFrame:
    """Return one row per key of `texts` (key columns and `text`) with `n_rows`, `n_tokens` and `posteriors`.

    Rows with the same key must have the same text. Tokens are split on whitespace. Posteriors follow the
    order of the model's domains; a text with no words gets the priors. Words are aggregated map-side, so
    only one small row per document is shuffled.
    """
    key_cols = [name for name in texts.columns if name != "text"]
    likelihood_cols = [f"fit_{n}" for n in range(len(model.log_priors))]
    aggregated = (
        _explode_hashed_words(texts)
        .join(F.broadcast(model.likelihoods), "feature", "left")
        .groupBy(*key_cols)
        .agg(
            F.count_if(F.col("place") == 0).alias("n_rows"),
            F.count("feature").alias("n_words"),
            *(
                F.coalesce(F.avg(name), F.lit(0.0)).alias(name)
                for name in likelihood_cols
            ),
        )
        .withColumn("n_tokens", F.expr("n_words div n_rows"))
    )
    effective_tokens = F.least("n_tokens", F.lit(_EVIDENCE_WORDS))
    scores = [
        effective_tokens * F.col(name) + prior
        for name, prior in zip(likelihood_cols, model.log_priors.values(), strict=True)
    ]
    weights = [F.exp(score - F.col("best")) for score in scores]
    scored = aggregated.withColumn("best", F.array_max(F.array(*scores))).withColumn(
        "total", sum(weights)
    )
    posteriors = F.array(*(weight / F.col("total") for weight in weights))
    return scored.select(
        *key_cols, "n_rows", "n_tokens", posteriors.alias("posteriors")
    )


def _explode_hashed_words(texts: DataFrame) -> DataFrame:
    """Return one row per token with its position (`place`). Every text has a position 0; empty tokens have a null `feature`."""
    tokens = F.posexplode_outer(F.split(null_to_empty("text"), r"\s")).alias(
        "place", "word"
    )
    feature = F.when(F.col("word") != "", F.pmod(F.hash("word"), F.lit(_NUM_FEATURES)))
    return texts.select("*", tokens).withColumn("feature", feature).drop("text", "word")
