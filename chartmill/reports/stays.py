"""Reports on encounter periods: length of stay, readmissions, care episodes and clinical activity.

A period is valid if its start and end are both valid full dates and the end is on or after the start.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.clinical import ENCOUNTER_CLASSES
from chartmill.functions.dates import real_day
from chartmill.operators.frames import union_by_name
from chartmill.operators.history import with_next_event
from chartmill.operators.periods import merge_periods, sum_within_periods
from chartmill.operators.quantiles import compute_summary_stats
from chartmill.sources.datasets import read_table

READMISSION_DAYS = 30


def is_inpatient() -> Column:
    """Return a predicate that matches inpatient encounters."""
    return F.col("class") == ENCOUNTER_CLASSES["inpatient"]


def _get_patient_periods(encounters: DataFrame) -> DataFrame:
    """Return encounters with a patient id and a valid period, adding `first_day` and `last_day`."""
    dates = {
        "first_day": real_day(F.col("start_date")),
        "last_day": real_day(F.col("end_date")),
    }
    return encounters.withColumns(dates).filter(
        F.col("patient_id").isNotNull() & (dates["first_day"] <= dates["last_day"])
    )


def compute_length_of_stay(encounters: DataFrame) -> DataFrame:
    """Compute the mean, median and max length of stay in days per class and location, over valid periods."""
    stay_days = F.datediff(real_day(F.col("end_date")), real_day(F.col("start_date")))
    durations = encounters.withColumn("days", stay_days).withColumn(
        "days", F.when(F.col("days") >= 0, F.col("days"))
    )
    return compute_summary_stats(durations, ["class", "location"], "days").select(
        "class",
        "location",
        F.col("row_count").alias("total_encounters"),
        F.col("value_count").alias("measured_encounters"),
        F.col("mean").alias("avg_days"),
        F.col("median").alias("median_days"),
        F.col("max").alias("max_days"),
    )


def flag_readmissions(
    encounters: DataFrame, within_days: int = READMISSION_DAYS
) -> DataFrame:
    """Match each inpatient stay that has an id and a valid period to the patient's next admission, if any.

    Admissions on or before the discharge date are treated as transfers and ignored. Adds
    `next_admission_date`, `days_to_readmission` and `readmitted` to the encounter's columns.
    """
    inpatient = encounters.filter(is_inpatient())
    admissions = inpatient.select(
        "patient_id", real_day(F.col("start_date")).alias("last_day")
    ).dropna()
    stays = _get_patient_periods(inpatient).filter(F.col("encounter_id").isNotNull())
    gap_days = F.datediff("next_event.last_day", "last_day")
    return with_next_event(stays, admissions, "patient_id", "last_day").select(
        *encounters.columns,
        F.col("next_event.last_day").cast("string").alias("next_admission_date"),
        gap_days.alias("days_to_readmission"),
        F.coalesce(gap_days <= within_days, F.lit(False)).alias("readmitted"),
    )


def merge_episodes(encounters: DataFrame) -> DataFrame:
    """Merge each patient's encounters that share a date into episodes. Adjacent periods are not merged."""
    count_exprs = {
        "total_encounters": F.lit(1),
        "inpatient_encounters": F.when(is_inpatient(), 1).otherwise(0),
    }
    return merge_periods(
        _get_patient_periods(encounters), "patient_id", count_exprs
    ).select(
        "patient_id",
        F.col("first_day").cast("string").alias("episode_start"),
        F.col("last_day").cast("string").alias("episode_end"),
        *count_exprs,
    )


def count_activity(
    encounters: DataFrame, observations: DataFrame, medications: DataFrame
) -> DataFrame:
    """Count the patient's results, abnormal results and prescriptions dated within each encounter's period."""
    periods = _get_patient_periods(
        encounters.filter(F.col("encounter_id").isNotNull())
    ).select("encounter_id", "patient_id", "class", "first_day", "last_day")
    results = observations.select(
        "patient_id",
        real_day(F.col("effective_date")).alias("day"),
        F.lit(1).alias("observation_count"),
        F.col("is_abnormal").cast("int").alias("abnormal_count"),
    )
    prescriptions = medications.select(
        "patient_id",
        real_day(F.col("authored_on")).alias("day"),
        F.lit(1).alias("medication_count"),
    )
    events = union_by_name([results, prescriptions]).dropna(
        subset=["patient_id", "day"]
    )
    return sum_within_periods(periods, events, "patient_id").drop(
        "first_day", "last_day"
    )


def encounter_length_of_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Report length of stay by encounter class and location."""
    return compute_length_of_stay(read_table(spark, folder, "encounters"))


def inpatient_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Report inpatient stays with a 30-day readmission flag."""
    stay_cols = ["encounter_id", "patient_id", "start_date", "end_date"]
    flagged = flag_readmissions(read_table(spark, folder, "encounters"))
    return flagged.select(
        *stay_cols, "next_admission_date", "days_to_readmission", "readmitted"
    )


def care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each patient's overlapping encounters as continuous episodes of care."""
    return merge_episodes(read_table(spark, folder, "encounters"))


def encounter_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of results, abnormal results and prescriptions dated within each encounter."""
    return count_activity(
        *(
            read_table(spark, folder, name)
            for name in ("encounters", "observations", "medications")
        )
    )
