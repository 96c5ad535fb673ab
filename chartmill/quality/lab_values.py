"""Data quality checks for lab values: reference range coverage, unit conflicts and outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.functions.numbers import percentage
from chartmill.operators.quantiles import compute_summary_stats
from chartmill.operators.skew import LookupTable
from chartmill.reports.labs import TEST_KEYS, get_numeric_results
from chartmill.sources.datasets import read_table


def measure_range_coverage(observations: DataFrame) -> DataFrame:
    """Count each test's results by number of reference bounds, with the abnormal rate among those with any bound."""
    low = F.col("reference_low")
    high = F.col("reference_high")
    bound_count = low.isNotNull().cast("int") + high.isNotNull().cast("int")
    return (
        get_numeric_results(observations)
        .groupBy(*TEST_KEYS)
        .agg(
            F.count("*").alias("total_results"),
            F.count_if(bound_count == 2).alias("both_bounds"),
            F.count_if(bound_count == 1).alias("one_bound"),
            F.count_if(bound_count == 0).alias("no_bounds"),
            F.count_if(low > high).alias("swapped_bounds"),
            percentage(F.count_if("is_abnormal"), F.count_if(bound_count > 0)).alias(
                "ranged_abnormal_rate"
            ),
        )
    )


def find_unit_conflicts(observations: DataFrame) -> DataFrame:
    """Return per-unit statistics for codes with multiple units, counting null as a unit.

    Results are aggregated first, so the window processes only one row per code and unit.
    """
    unit_stats = (
        observations.filter(F.col("code").isNotNull() & F.col("value").isNotNull())
        .groupBy("code", "unit")
        .agg(
            F.count("*").alias("total_results"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    code_window = Window.partitionBy("code")
    ranked_units = unit_stats.withColumns(
        {
            "percentage": percentage(
                F.col("total_results"), F.sum("total_results").over(code_window)
            ),
            "is_main_unit": F.row_number().over(
                code_window.orderBy(F.desc("total_results"), "unit")
            )
            == 1,
            "units": F.count("*").over(code_window),
        }
    )
    return ranked_units.filter(F.col("units") > 1).drop("units")


def find_outliers(
    observations: DataFrame, min_results: int = 20, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return results more than `iqr_multiplier` interquartile ranges outside their test's exact Q1 and Q3."""
    results = get_numeric_results(observations).select(
        "observation_id", "patient_id", *TEST_KEYS, "value"
    )
    test_stats = compute_summary_stats(results, TEST_KEYS, "value").filter(
        F.col("value_count") >= min_results
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = (q3 - q1) * iqr_multiplier
    return (
        LookupTable(test_stats.select(*TEST_KEYS, q1, q3), TEST_KEYS)
        .join(results)
        .filter((value < q1 - margin) | (value > q3 + margin))
    )


def reference_range_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of results with a reference range and their abnormal rate for each test."""
    return measure_range_coverage(read_table(spark, folder, "observations"))


def lab_unit_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return test codes reported in multiple units, whose values are not directly comparable."""
    return find_unit_conflicts(read_table(spark, folder, "observations"))


def lab_value_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return extreme outliers for each test, such as values with a misplaced decimal point."""
    return find_outliers(read_table(spark, folder, "observations"))
