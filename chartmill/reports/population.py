"""Reports on patient demographics: gender, age and region."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.clinical import REPORTING_YEAR, age_group
from chartmill.functions.numbers import rounded_percentage
from chartmill.sources.datasets import read_table


def gender_sort_order() -> list[Column]:
    """Return the sort order used by `count_by_gender`."""
    return [F.desc("total_patients"), F.asc("gender")]


def count_by_gender(patients: DataFrame) -> DataFrame:
    """Compute the patient count and percentage by gender, largest group first."""
    with_gender = patients.filter(F.col("gender").isNotNull())
    counts = with_gender.groupBy("gender").agg(F.count("*").alias("total_patients"))
    grand_total = counts.agg(F.sum("total_patients")).scalar()
    pct = rounded_percentage(F.col("total_patients"), F.col("everyone"))
    summary = counts.withColumn("everyone", grand_total).select(
        "gender", "total_patients", pct.alias("percentage")
    )
    return summary.orderBy(*gender_sort_order())


def count_by_age(patients: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Count patients by age group as of `as_of_year` (default: the current UTC year), largest group first."""
    grouped = patients.groupBy(
        age_group(F.col("birth_date"), as_of_year).alias("age_group")
    )
    return grouped.agg(F.count("*").alias("total_patients")).orderBy(
        F.desc("total_patients"), "age_group"
    )


def count_by_region(patients: DataFrame) -> DataFrame:
    """Count patients by city, with state and country subtotals and a grand total.

    `level` distinguishes subtotal rows from null region values. The rollup runs on pre-aggregated
    city counts to avoid duplicating every patient row for each grouping level.
    """
    region_cols = ["country", "state", "city"]
    aggs = {
        "total_patients": F.count("*"),
        "female_patients": F.count_if(F.col("gender") == "female"),
        "male_patients": F.count_if(F.col("gender") == "male"),
    }
    level = (
        F.when(F.grouping("city") == 0, "city")
        .when(F.grouping("state") == 0, "state")
        .when(F.grouping("country") == 0, "country")
        .otherwise("all")
    )
    city_counts = patients.groupBy(*region_cols).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    totals = city_counts.rollup(*region_cols).agg(
        level.alias("level"), *(F.sum(name).alias(name) for name in aggs)
    )
    return totals.select("level", *region_cols, *aggs)


def patient_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Report the patient count and percentage by gender."""
    return count_by_gender(read_table(spark, folder, "patients"))


def age_distribution(
    spark: SparkSession, folder: str, as_of_year: int | None = None
) -> DataFrame:
    """Report the patient count by age group, as of the current UTC year by default."""
    return count_by_age(read_table(spark, folder, "patients"), as_of_year)


def age_distribution_in_reporting_year(spark: SparkSession, folder: str) -> DataFrame:
    """Report `age_distribution` as of the fixed reporting year, so results do not depend on the run date."""
    return age_distribution(spark, folder, REPORTING_YEAR)


def population_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Report patient counts by gender for each city, state and country."""
    return count_by_region(read_table(spark, folder, "patients"))
