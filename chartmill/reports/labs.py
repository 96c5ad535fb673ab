"""Per-test reports on lab results and vital signs.

A test is identified by an exact match on display name and unit; `quality.labels` normalizes variants.
Results are included regardless of status or category.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.functions.clinical import REPORTING_YEAR, age_group
from chartmill.functions.dates import is_valid_month, month_index, extract_year_month
from chartmill.functions.numbers import rounded_percentage
from chartmill.operators.frames import sort_and_limit
from chartmill.operators.means import aggregate_digit_subtotals, with_rounded_mean
from chartmill.sources.datasets import read_table

TEST_KEYS = ("test_name", "unit")


def get_numeric_results(observations: DataFrame) -> DataFrame:
    """Return observations with a non-null value and name, renaming `display` to `test_name`."""
    renamed = observations.withColumnRenamed("display", "test_name")
    return renamed.filter(F.col("value").isNotNull() & F.col("test_name").isNotNull())


def _abnormal_rate() -> Column:
    return rounded_percentage(F.col("abnormal_count"), F.col("total_results"))


def _result_counts() -> list[Column]:
    return [
        F.count("*").alias("total_results"),
        F.count_if("is_abnormal").alias("abnormal_count"),
    ]


def compute_lab_statistics(observations: DataFrame) -> DataFrame:
    """Compute the result count, mean, range and abnormal rate for each test.

    Results without a reference range are included in the rate's denominator.
    """
    return finish_lab_statistics(compute_lab_subtotals(observations))


def compute_lab_subtotals(observations: DataFrame) -> DataFrame:
    """Pre-aggregate batch or streaming input. This is the only full-input aggregation in `compute_lab_statistics`."""
    min_max_aggs = F.min("value").alias("min_value"), F.max("value").alias("max_value")
    return aggregate_digit_subtotals(
        get_numeric_results(observations),
        TEST_KEYS,
        "value",
        *_result_counts(),
        *min_max_aggs,
    )


def finish_lab_statistics(subtotals: DataFrame) -> DataFrame:
    """Merge the partial aggregates from `compute_lab_subtotals` into final per-test statistics."""
    stats = with_rounded_mean(
        subtotals,
        TEST_KEYS,
        "avg_value",
        *(
            F.sum(count_col).alias(count_col)
            for count_col in ("total_results", "abnormal_count")
        ),
        F.round(F.min("min_value"), 2).alias("min_value"),
        F.round(F.max("max_value"), 2).alias("max_value"),
    )
    columns = [
        "test_name",
        "total_results",
        "avg_value",
        "min_value",
        "max_value",
        "unit",
        "abnormal_count",
    ]
    return stats.select(*columns, _abnormal_rate().alias("abnormal_rate"))


def summary_sort_order() -> list[Column]:
    """Return the sort order used by `summarize_labs`."""
    return [F.desc("total_results"), F.asc("test_name"), F.asc_nulls_first("unit")]


def summarize_labs(observations: DataFrame, limit: int | None = 20) -> DataFrame:
    """Return the `compute_lab_statistics` rows for the most frequent tests."""
    return sort_and_limit(
        compute_lab_statistics(observations), summary_sort_order(), limit
    )


def list_abnormal_results(observations: DataFrame) -> DataFrame:
    """Return results outside their reference range, newest first with null dates last."""
    # The filter on `value` can be pushed down to the scan even when `is_abnormal` is derived.
    abnormal = observations.filter(
        "is_abnormal AND value IS NOT NULL"
    ).withColumnRenamed("display", "test_name")
    result_cols = ["test_name", "value", "unit", "reference_low", "reference_high"]
    results = abnormal.select(
        "observation_id", "patient_id", *result_cols, "effective_date"
    )
    return results.orderBy(F.desc_nulls_last("effective_date"), "observation_id")


def compute_monthly_trends(observations: DataFrame) -> DataFrame:
    """Compute each test's monthly result count and abnormal rate, plus the previous calendar month's rate."""
    monthly = (
        get_numeric_results(observations)
        .groupBy(*TEST_KEYS, extract_year_month(F.col("effective_date")).alias("month"))
        .agg(*_result_counts())
        .filter(is_valid_month(F.col("month")))
        .withColumn("abnormal_rate", _abnormal_rate())
    )
    prev_month_window = (
        Window.partitionBy(*TEST_KEYS)
        .orderBy(month_index(F.col("month")))
        .rangeBetween(-1, -1)
    )
    return monthly.withColumn(
        "previous_rate", F.first("abnormal_rate").over(prev_month_window)
    )


def compare_demographics(
    observations: DataFrame, patients: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Compute the abnormal rate by test name, gender and age group. Unmatched patients get null demographics.

    Results are pre-aggregated by patient and test name so high-volume patients do not skew the join.
    """
    per_patient = (
        get_numeric_results(observations)
        .groupBy("test_name", "patient_id")
        .agg(*_result_counts())
    )
    demographics = patients.select(
        "patient_id",
        "gender",
        age_group(F.col("birth_date"), as_of_year).alias("age_group"),
    )
    return (
        per_patient.join(demographics, "patient_id", "left")
        .groupBy("test_name", "gender", "age_group")
        .agg(
            F.sum("total_results").alias("total_results"),
            F.count("patient_id").alias("total_patients"),
            F.sum("abnormal_count").alias("abnormal_count"),
        )
        .withColumn("abnormal_rate", _abnormal_rate())
    )


def lab_result_summary(
    spark: SparkSession, folder: str, limit: int | None = 20
) -> DataFrame:
    """Report the result count, value range and abnormal rate of the most frequent tests (20 by default)."""
    return summarize_labs(read_table(spark, folder, "observations"), limit)


def top_lab_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Report the ten most frequent tests with their abnormal rates."""
    return lab_result_summary(spark, folder, limit=10)


def abnormal_results(spark: SparkSession, folder: str) -> DataFrame:
    """Report all results outside their reference range, newest first."""
    return list_abnormal_results(read_table(spark, folder, "observations"))


def abnormal_count(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of results outside their reference range."""
    return read_table(spark, folder, "observations").agg(
        F.count_if("is_abnormal").alias("abnormal_count")
    )


def monthly_lab_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Report each test's result count and abnormal rate by month."""
    return compute_monthly_trends(read_table(spark, folder, "observations"))


def abnormal_rate_by_demographics(
    spark: SparkSession, folder: str, as_of_year: int = REPORTING_YEAR
) -> DataFrame:
    """Report each test's abnormal rate by gender and age group."""
    observations = read_table(spark, folder, "observations")
    patients = read_table(spark, folder, "patients")
    return compare_demographics(observations, patients, as_of_year)
