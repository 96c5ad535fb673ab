"""Reports on lab result time series per patient and test, and on follow-up encounters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.functions.dates import real_day
from chartmill.operators.history import find_streaks, with_next_event
from chartmill.reports.labs import TEST_KEYS, get_numeric_results
from chartmill.sources.datasets import read_table

SERIES_KEYS = ("patient_id", *TEST_KEYS)
SERIES_ORDER = ("effective_date", "observation_id")


def _filter_valid_observations(observations: DataFrame) -> DataFrame:
    """Keep observations with an ID, a patient ID and a valid date, adding the parsed date as `day`."""
    parsed = observations.withColumn("day", real_day(F.col("effective_date")))
    return parsed.filter(
        F.col("observation_id").isNotNull()
        & F.col("patient_id").isNotNull()
        & F.col("day").isNotNull()
    )


def get_latest_two_results(observations: DataFrame) -> DataFrame:
    """Return the latest result in each series, with the previous result and the total result count.

    Filtering on the row number lets Spark keep only two rows per series in each task before the
    shuffle, so a long series is never shuffled in full to one partition. The result count is
    computed separately for the same reason.
    """
    # A non-null unit key lets the join reuse the partitioning of the window and the count aggregation.
    partition_keys = ["patient_id", "test_name", "unit_key"]
    unit_key = F.coalesce(F.concat(F.lit("in "), "unit"), F.lit(""))
    results = _filter_valid_observations(get_numeric_results(observations)).withColumn(
        "unit_key", unit_key
    )
    recency_window = Window.partitionBy(*partition_keys).orderBy(
        *(F.desc(name) for name in SERIES_ORDER)
    )
    previous_columns = {
        "previous_value": F.lead("value").over(recency_window),
        "previous_date": F.lead("effective_date").over(recency_window),
    }
    latest_results = (
        results.withColumn("recency", F.row_number().over(recency_window))
        .filter(F.col("recency") <= 2)
        .withColumns(previous_columns)
        .filter(F.col("recency") == 1)
    )
    result_counts = results.groupBy(*partition_keys).agg(
        F.count("*").alias("total_results")
    )
    return latest_results.join(result_counts, partition_keys).select(
        *SERIES_KEYS,
        "observation_id",
        "effective_date",
        "value",
        "is_abnormal",
        *previous_columns,
        "total_results",
    )


def find_abnormal_streaks(observations: DataFrame, min_length: int = 3) -> DataFrame:
    """Find streaks of consecutive abnormal results per series. Any other result ends a streak; time gaps do not."""
    streaks = find_streaks(
        _filter_valid_observations(get_numeric_results(observations)),
        SERIES_KEYS,
        SERIES_ORDER,
        "is_abnormal",
    )
    return streaks.filter(F.col("length") >= min_length).select(
        *SERIES_KEYS,
        F.col("first.observation_id").alias("first_observation_id"),
        F.col("first.effective_date").alias("first_date"),
        F.col("last.effective_date").alias("last_date"),
        F.col("length").alias("streak_length"),
        F.col("ended_by").isNull().alias("ongoing"),
    )


def find_followups(observations: DataFrame, encounters: DataFrame) -> DataFrame:
    """Join each abnormal result with a valid date to the patient's next encounter on a later day, if any."""
    abnormal_results = _filter_valid_observations(
        observations.filter("is_abnormal")
    ).select("observation_id", "patient_id", F.col("display").alias("test_name"), "day")
    valid_encounters = encounters.select(
        "patient_id", real_day(F.col("start_date")).alias("day"), "encounter_id"
    ).dropna()
    return with_next_event(
        abnormal_results, valid_encounters, "patient_id", "day"
    ).select(
        "observation_id",
        "patient_id",
        "test_name",
        F.col("day").cast("string").alias("effective_date"),
        F.col("next_event.encounter_id").alias("next_encounter_id"),
        F.col("next_event.day").cast("string").alias("next_encounter_date"),
        F.datediff("next_event.day", "day").alias("days_to_followup"),
    )


def latest_lab_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest and previous results for each patient and test."""
    return get_latest_two_results(read_table(spark, folder, "observations"))


def persistent_abnormal_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return streaks of at least three consecutive abnormal results for the same patient and test."""
    return find_abnormal_streaks(read_table(spark, folder, "observations"))


def abnormal_result_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each abnormal result with the patient's next encounter, or nulls if there was no follow-up."""
    return find_followups(
        read_table(spark, folder, "observations"),
        read_table(spark, folder, "encounters"),
    )
