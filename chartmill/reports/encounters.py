"""Encounter volume reports. Encounters are included regardless of status."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.functions.clinical import ENCOUNTER_CLASSES
from chartmill.functions.dates import is_valid_month, extract_year_month
from chartmill.functions.numbers import percentage
from chartmill.operators.frames import sort_and_limit
from chartmill.sources.datasets import read_table


def count_by_month(encounters: DataFrame) -> DataFrame:
    """Count encounters per start month, in total and by class. Unlisted classes count only toward the total."""
    class_counts = [
        F.count_if(F.col("class") == code).alias(label)
        for label, code in ENCOUNTER_CLASSES.items()
    ]
    return (
        encounters.filter(F.col("start_date").isNotNull())
        .groupBy(extract_year_month(F.col("start_date")).alias("month"))
        .agg(F.count("*").alias("total_encounters"), *class_counts)
    )


def trend_sort_order() -> list[Column]:
    """Return the sort order used by `get_latest_months`."""
    return [F.desc("month")]


def get_latest_months(encounters: DataFrame, limit: int | None = 12) -> DataFrame:
    """Return `count_by_month` for the latest months with data, sorted as strings. Gaps are not filled."""
    return sort_and_limit(count_by_month(encounters), trend_sort_order(), limit)


def unpivot_class_counts(trends: DataFrame) -> DataFrame:
    """Unpivot the class columns of `count_by_month` into rows for a stacked chart."""
    return trends.unpivot(
        "month", list(ENCOUNTER_CLASSES), "encounter_class", "encounter_count"
    )


def rank_providers(encounters: DataFrame) -> DataFrame:
    """Return each provider's monthly encounter count, patient count, encounter share and rank. Ties share a rank.

    Encounters are aggregated first, so the window processes only one row per provider and month.
    """
    monthly_counts = (
        encounters.select(
            "provider",
            "patient_id",
            extract_year_month(F.col("start_date")).alias("month"),
        )
        .filter(F.col("provider").isNotNull() & is_valid_month(F.col("month")))
        .groupBy("month", "provider")
        .agg(
            F.count("*").alias("total_encounters"),
            F.count_distinct("patient_id").alias("total_patients"),
        )
    )
    month_window = Window.partitionBy("month")
    return monthly_counts.withColumns(
        {
            "percentage": percentage(
                F.col("total_encounters"), F.sum("total_encounters").over(month_window)
            ),
            "workload_rank": F.rank().over(
                month_window.orderBy(F.desc("total_encounters"))
            ),
        }
    )


def encounter_trends(
    spark: SparkSession, folder: str, limit: int | None = 12
) -> DataFrame:
    """Return encounter volume by class for the latest `limit` months with data."""
    return get_latest_months(read_table(spark, folder, "encounters"), limit)


def encounter_class_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return encounter counts for the latest 12 months with data, one row per month and class."""
    return unpivot_class_counts(encounter_trends(spark, folder))


def provider_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Rank providers by encounter count within each month."""
    return rank_providers(read_table(spark, folder, "encounters"))
