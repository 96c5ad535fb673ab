"""Learn decision lists by sequential covering (Cohen, "Fast Effective Rule Induction", ICML 1995).

A rule is grown on two thirds of the examples, one threshold at a time, and pruned on the other third. The
examples that it covers are then removed and the next rule is learned from the rest.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]


class Threshold(NamedTuple):
    """A predicate on one feature: `feature > value` if `above`, otherwise `feature <= value`."""

    feature: str
    above: bool
    value: float

    def holds(self, features: Features | Mapping[str, Column]) -> np.ndarray | Column:
        """Evaluate the predicate on NumPy arrays, or build the equivalent Spark condition."""
        return (
            features[self.feature] > self.value
            if self.above
            else features[self.feature] <= self.value
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


class Rule(NamedTuple):
    """A conjunction of thresholds."""

    thresholds: tuple[Threshold, ...]

    def holds(self, features: Features | Mapping[str, Column]) -> np.ndarray | Column:
        """Evaluate the conjunction on NumPy arrays, or build the equivalent Spark condition."""
        return reduce(
            and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


def learn_rules(
    features: Features,
    is_positive: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> list[Rule]:
    """Learn ordered rules for the positive class, stopping when one falls below `min_precision` or `min_support`."""
    held_out = np.zeros(len(is_positive), bool)
    for class_mask in (is_positive, ~is_positive):
        held_out[np.flatnonzero(class_mask)[2::3]] = True
    uncovered = np.ones(len(is_positive), bool)
    rules = []
    while thresholds := _grow_rule(features, is_positive, uncovered & ~held_out):
        rule = _prune_rule(thresholds, features, is_positive, uncovered & held_out)
        covered = uncovered & rule.holds(features)
        if (
            is_positive[covered].sum() < min_support
            or is_positive[covered].mean() < min_precision
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the description of the first matching rule, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def _grow_rule(
    features: Features, is_positive: np.ndarray, covered: np.ndarray
) -> tuple[Threshold, ...]:
    """Greedily add the highest-gain threshold until no negative example is covered or no gain is positive."""
    thresholds = []
    while is_positive[covered].any() and not is_positive[covered].all():
        candidates = [
            _find_best_threshold(name, values[covered], is_positive[covered])
            for name, values in features.items()
        ]
        gain, _, threshold = max(filter(None, candidates), default=(0, 0, None))
        if gain <= 0:
            break
        thresholds.append(threshold)
        covered = covered & threshold.holds(features)
    return tuple(thresholds)


def _find_best_threshold(
    name: str, values: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float, Threshold] | None:
    """Return (gain, margin, threshold) for the feature's split with the highest FOIL gain. The margin breaks ties."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(is_positive[order])
    splits = np.flatnonzero(np.diff(values) > 0)
    if not len(splits):
        return None
    positives = np.stack(
        [cum_positives[splits], cum_positives[-1] - cum_positives[splits]]
    )
    sizes = np.stack([splits + 1, len(values) - splits - 1])
    gains = positives * (
        np.log2(np.maximum(positives, 1) / sizes)
        - np.log2(cum_positives[-1] / len(values))
    )
    side, best_idx = np.unravel_index(np.argmax(gains), gains.shape)
    low = values[splits[best_idx]]
    high = values[splits[best_idx] + 1]
    return (
        gains[side, best_idx],
        (high - low) / values.std(),
        Threshold(name, bool(side), _midpoint(low, high)),
    )


def _midpoint(low: float, high: float) -> float:
    middle = (low + high) / 2
    return float(middle if middle < high else low)


def _prune_rule(
    thresholds: tuple[Threshold, ...],
    features: Features,
    is_positive: np.ndarray,
    held_out: np.ndarray,
) -> Rule:
    """Return the shortest rule prefix that maximizes covered positives minus negatives on the held-out examples."""

    def score_rule(rule: Rule) -> int:
        covered_labels = is_positive[held_out & rule.holds(features)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max(
        (Rule(thresholds[:length]) for length in range(1, len(thresholds) + 1)),
        key=score_rule,
    )
