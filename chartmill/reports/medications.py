"""Reports on prescriptions. Medications are identified by an exact match on name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.operators.cooccurrence import count_cooccurrences
from chartmill.operators.frames import sort_and_limit
from chartmill.operators.quantiles import compute_weighted_mode, compute_summary_stats
from chartmill.operators.skew import null_safe_join
from chartmill.sources.datasets import read_table

REPORTED_STATUSES = ("active", "cancelled", "completed")


def summary_order() -> list[Column]:
    """Return the sort order used by `summarize_medications`."""
    return [F.desc("total_prescriptions"), F.asc("medication_name")]


def summarize_medications(medications: DataFrame, limit: int | None = 20) -> DataFrame:
    """Count prescriptions by status for the top medications. Unreported statuses count only toward the total."""
    status_aggs = [
        F.count_if(F.col("status") == status).alias(status)
        for status in REPORTED_STATUSES
    ]
    with_name = medications.filter(F.col("medication_name").isNotNull())
    counts = with_name.groupBy("medication_name").agg(
        F.count("*").alias("total_prescriptions"), *status_aggs
    )
    return sort_and_limit(counts, summary_order(), limit)


def total_by_status(summary: DataFrame) -> DataFrame:
    """Sum a medication summary's status columns and unpivot to one row per status. Empty input returns no rows."""
    totals = summary.agg(
        *(F.sum(status).alias(status.capitalize()) for status in REPORTED_STATUSES)
    )
    return totals.unpivot([], None, "status", "count").filter(
        F.col("count").isNotNull()
    )


def find_polypharmacy(medications: DataFrame, min_medications: int = 5) -> DataFrame:
    """Return patients with at least `min_medications` distinct active medications, and the medication names.

    Repeat prescriptions are aggregated first, so each collected list is bounded by the number of distinct names.
    """
    active = medications.filter(F.col("status") == "active").dropna(
        subset=["patient_id", "medication_name"]
    )
    return (
        active.groupBy("patient_id", "medication_name")
        .agg(F.count("*").alias("prescriptions"))
        .groupBy("patient_id")
        .agg(
            F.sum("prescriptions").alias("active_prescriptions"),
            F.count("*").alias("distinct_medications"),
            F.array_join(F.sort_array(F.collect_list("medication_name")), " | ").alias(
                "medication_names"
            ),
        )
        .filter(F.col("distinct_medications") >= min_medications)
    )


def find_medication_pairs(medications: DataFrame) -> DataFrame:
    """Return medication pairs that co-occur in at least two patients. A `lift` of 1 indicates independence."""
    owner_items = medications.select(
        F.col("patient_id").alias("owner"), F.col("medication_name").alias("item")
    ).dropna()
    lift_denominator = F.col("owners_a").cast("double") * F.col("owners_b")
    return count_cooccurrences(owner_items).select(
        F.col("item_a").alias("medication_a"),
        F.col("item_b").alias("medication_b"),
        F.col("owners_both").alias("patients_both"),
        F.col("owners_a").alias("patients_a"),
        F.col("owners_b").alias("patients_b"),
        (
            F.col("owners_both").cast("double") * F.col("owners") / lift_denominator
        ).alias("lift"),
    )


def profile_doses(medications: DataFrame) -> DataFrame:
    """Compute the min, median and max dose and the most frequent route per medication and dose unit."""
    keys = ["medication_name", "dose_unit"]
    with_dose = medications.filter(
        F.col("medication_name").isNotNull() & F.col("dose_value").isNotNull()
    )
    dose_stats = compute_summary_stats(with_dose, keys, "dose_value").select(
        *keys,
        F.col("value_count").alias("total_prescriptions"),
        F.col("min").alias("min_dose"),
        F.col("median").alias("median_dose"),
        F.col("max").alias("max_dose"),
    )
    top_routes = compute_weighted_mode(with_dose, keys, "route").withColumnRenamed(
        "route", "usual_route"
    )
    return null_safe_join(dose_stats, top_routes, keys, "left")


def medication_summary(
    spark: SparkSession, folder: str, limit: int | None = 20
) -> DataFrame:
    """Report total and per-status counts for the most prescribed medications (20 by default)."""
    return summarize_medications(read_table(spark, folder, "medications"), limit)


def top_medications(spark: SparkSession, folder: str) -> DataFrame:
    """Report the 15 most prescribed medications with their status counts."""
    return medication_summary(spark, folder, limit=15)


def medication_status_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Report active, cancelled and completed prescription totals across the 20 most prescribed medications."""
    return total_by_status(medication_summary(spark, folder))


def polypharmacy_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Report patients with five or more distinct active medications."""
    return find_polypharmacy(read_table(spark, folder, "medications"))


def medication_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Report patient counts and lift for co-occurring medication pairs."""
    return find_medication_pairs(read_table(spark, folder, "medications"))


def medication_dose_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report dose statistics and the most frequent route for each medication and dose unit."""
    return profile_doses(read_table(spark, folder, "medications"))
