"""Predict whether lab results without a reference range are abnormal, training on results that have one."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.text import null_if_empty, strip
from chartmill.models.logistic import fit_logistic_regression
from chartmill.operators.quantiles import compute_weighted_mode
from chartmill.operators.skew import LookupTable
from chartmill.reports.labs import TEST_KEYS, get_numeric_results
from chartmill.sources.datasets import read_table

TRAIN_BEFORE = date(2025, 1, 1)


def score_results(
    observations: DataFrame, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability of abnormality for each non-training result with a non-null `observation_id`.

    Training rows have at least one reference bound and were loaded before `train_before`. They determine each
    test's typical range and fit a logistic regression on how far a value lies outside it. A scored result's
    own bounds are used only for its `is_abnormal` label, which is null if it has no bounds.
    """
    has_bound = F.col("reference_low").isNotNull() | F.col("reference_high").isNotNull()
    is_training = has_bound & (
        F.col("loaded_at") < F.lit(train_before).cast("timestamp_ntz")
    )
    results_df = get_numeric_results(observations).filter(
        F.col("observation_id").isNotNull()
    )
    results_df = results_df.withColumn("unit", null_if_empty(F.lower("unit")))
    range_lookup = LookupTable(
        _typical_ranges(results_df.filter(is_training)), ["test", "unit"]
    )
    enriched_df = range_lookup.join(
        results_df.withColumn("test", F.coalesce(*_lab_test_keys())), "left"
    )
    probability = fit_logistic_regression(
        enriched_df.filter(is_training), _feature_columns(), F.col("is_abnormal")
    )
    return enriched_df.filter(~is_training).select(
        "observation_id",
        F.when(has_bound, F.col("is_abnormal")).alias("is_abnormal"),
        probability.alias("probability"),
    )


def _lab_test_keys() -> list[Column]:
    """Return a lab test's join keys in priority order: its code, then its name as a fallback."""
    return [
        F.concat(F.lit("code "), null_if_empty(F.col("code"))),
        F.concat(F.lit("name "), F.lower(strip(F.col("test_name")))),
    ]


def _typical_ranges(train_df: DataFrame) -> DataFrame:
    """Compute the mode of each reference bound, low and high, per test key and unit."""
    keys = ["test", "unit"]
    bounds_df = (
        train_df.groupBy("code", *TEST_KEYS, "reference_low", "reference_high")
        .agg(F.count("*").alias("results"))
        .withColumn("test", F.explode(F.array_compact(F.array(*_lab_test_keys()))))
        .unpivot(
            [*keys, "results"], ["reference_low", "reference_high"], "side", "bound"
        )
    )
    typical_bounds = [
        F.max(F.when(F.col("side") == f"reference_{side}", F.col("bound"))).alias(
            f"typical_{side}"
        )
        for side in ("low", "high")
    ]
    return (
        compute_weighted_mode(bounds_df, [*keys, "side"], "bound", "results")
        .groupBy(*keys)
        .agg(*typical_bounds)
    )


def _feature_columns() -> dict[str, Column]:
    """Build coarse and fine features from the distance outside the typical range, normalized by its width.

    Tests unseen in training default to the features of a value slightly inside the range.
    """
    value = F.col("value")
    low = F.col("typical_low")
    high = F.col("typical_high")
    width = F.coalesce(F.when(high > low, high - low), F.abs(F.coalesce(high, low)) / 2)
    distance = F.greatest(low - value, value - high)
    normalized_distance = F.coalesce(
        F.nanvl(F.try_divide(distance, width), F.lit(0.0)),
        F.signum(distance),
        F.lit(-0.1),
    )
    return {
        "far_outside": F.tanh(normalized_distance * 2),
        "just_outside": F.tanh(normalized_distance * 20),
    }


def predict_abnormal_results(
    spark: SparkSession, folder: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability of abnormality for results that lack a reference range or are held out by date."""
    return score_results(read_table(spark, folder, "observations"), train_before)
