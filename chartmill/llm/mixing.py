"""Resample a corpus to target domain weights, using soft domain assignments.

A document with `t` tokens, posteriors `p` and sampling rate `r` contributes an expected `r * t * p[d]` tokens to
domain `d`. Projected gradient descent fits rates between 0 and a maximum to minimise the squared error between
expected and target token counts. Each step runs one aggregation and collects only one value per domain.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.llm.columns import restore_input_columns, prefix_input_columns
from chartmill.llm.domains import predict_domain_posteriors, fit_domain_model
from chartmill.operators.skew import salted_join
from chartmill.sources.scratch import materialize


@dataclass(frozen=True)
class Mixture:
    """Fitted per-document sampling `rates`, with the target and expected token counts per domain."""

    rates: DataFrame
    wanted_tokens: dict[str, float]
    expected_tokens: dict[str, float]


def fit_mixture(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    sample_size: int = 10_000,
    tolerance: float = 1e-4,
    max_steps: int = 40,
) -> Mixture:
    """Fit per-document sampling rates that split `total_tokens` across domains according to `weights`.

    The classifier is trained on at most `sample_size` documents from `labels` (`doc_id`, `domain`); rates are
    fitted on the full corpus. Labelled domains without a weight have a target of zero. The weight of a domain
    with no labelled words is redistributed to the others. If no weighted domain remains, every rate is 1.

    `total_tokens` defaults to the corpus total, reduced if a domain cannot reach its share at `max_rate`.
    Infeasible targets get the closest fit. Optimisation stops when a step changes no domain's token count by
    more than `tolerance * total_tokens`, or after `max_steps`.
    """
    if max_rate <= 0 or min(weights.values(), default=-1) < 0:
        raise ValueError(
            "there must be weights, none of them negative, and max_rate must be positive"
        )
    model = fit_domain_model(docs, labels, list(weights), sample_size)
    domains = list(model.log_priors)
    scored_docs = materialize(
        predict_domain_posteriors(
            docs.select("doc_id", _text_hash().alias("text_hash"), "text"), model
        )
    )
    rate = F.lit(1.0)
    targets = expected = available = _expected_tokens(scored_docs, rate, len(domains))
    shares = [
        weights.get(domain, 0.0) if tokens else 0.0
        for domain, tokens in zip(domains, available, strict=True)
    ]
    if any(shares):
        shares = [share / sum(shares) for share in shares]
        if total_tokens is None:
            feasible_totals = (
                max_rate * tokens / share
                for tokens, share in zip(available, shares, strict=True)
                if share
            )
            total_tokens = min(sum(available), *feasible_totals)
        targets = [share * total_tokens for share in shares]
        for _ in range(max_steps):
            rate = _projected_gradient_step(
                rate, expected, targets, available, max_rate
            )
            previous, expected = expected, _expected_tokens(
                scored_docs, rate, len(domains)
            )
            if (
                max(abs(new - old) for new, old in zip(expected, previous, strict=True))
                <= tolerance * total_tokens
            ):
                break
    posteriors = F.map_from_arrays(F.lit(domains), "posteriors")
    predicted_domain = F.element_at(
        F.lit(domains),
        F.array_position("posteriors", F.array_max("posteriors")).cast("int"),
    )
    rates = scored_docs.withColumns(
        {"domain": predicted_domain, "rate": rate}
    ).withColumn("posteriors", posteriors)
    return Mixture(
        rates,
        dict(zip(domains, targets, strict=True)),
        dict(zip(domains, expected, strict=True)),
    )


def sample_copy_counts(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add `n_tokens`, `domain`, `posteriors`, `rate` and a sampled `n_copies` to a mixture's documents.

    `domain` is the most probable domain, with ties broken by the order of the weights. `n_copies` is the rate
    stochastically rounded using a hash of the id and text, so task retries are deterministic. Null text is
    treated as empty: it has no tokens and uses the priors. Text is never truncated, and null ids are valid.
    Duplicate rows each count towards the totals and get the same `n_copies`. Empty input returns no rows.
    """
    return restore_input_columns(
        _join_copy_counts(docs, mixture, seed),
        "n_tokens",
        "domain",
        "posteriors",
        "rate",
        "n_copies",
    )


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Repeat each document `n_copies` times (see `sample_copy_counts`), returning only the input columns."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("n_copies").cast("int")))
    return restore_input_columns(
        _join_copy_counts(docs, mixture, seed).select("*", copies)
    )


def _text_hash() -> Column:
    return F.xxhash64("text")


def _join_copy_counts(docs: DataFrame, mixture: Mixture, seed: int) -> DataFrame:
    uniform_sample = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash", F.lit(seed)), 32) / 2**32
    )
    copy_counts = mixture.rates.withColumn(
        "n_copies", F.floor(F.col("rate") + uniform_sample)
    )
    keyed_docs = prefix_input_columns(
        docs, doc_id=F.col("doc_id"), text_hash=_text_hash()
    )
    return salted_join(keyed_docs, copy_counts, ["doc_id", "text_hash"])


def _expected_tokens(
    scored_docs: DataFrame, rate: Column, num_domains: int
) -> list[float]:
    weighted = scored_docs.select(
        "posteriors", (rate * F.col("n_rows") * F.col("n_tokens")).alias("tokens")
    )
    totals = weighted.agg(
        *(F.sum(F.col("tokens") * F.col("posteriors")[i]) for i in range(num_domains))
    ).first()
    return [total or 0.0 for total in totals]


def _projected_gradient_step(
    rate: Column,
    expected: Sequence[float],
    targets: Sequence[float],
    available: Sequence[float],
    max_rate: float,
) -> Column:
    """Take one gradient step and clip the rate to [0, `max_rate`].

    Residuals are weighted by inverse domain token count and rates by document token count. This bounds
    the curvature at 1, so a unit step never overshoots.
    """
    residuals = [
        (current - target) / (tokens or 1)
        for current, target, tokens in zip(expected, targets, available, strict=True)
    ]
    # Round off floating-point noise, which depends on the order in which task results are summed.
    gradient = sum(
        F.col("posteriors")[i] * round(residual, 9)
        for i, residual in enumerate(residuals)
    )
    return F.greatest(F.least(rate - gradient, F.lit(float(max_rate))), F.lit(0.0))
