"""Predict 30-day readmission risk for inpatient stays."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.clinical import ENCOUNTER_CLASSES
from chartmill.functions.dates import extract_year, real_day
from chartmill.models.logistic import fit_logistic_regression
from chartmill.operators.periods import sum_within_periods
from chartmill.operators.skew import salted_join
from chartmill.reports.stays import READMISSION_DAYS, flag_readmissions
from chartmill.sources.datasets import read_table
from chartmill.sources.scratch import materialize

TRAIN_BEFORE = date(2024, 7, 1)

_HISTORY_DAYS = 365
_MAX_PLAUSIBLE_AGE = 110


def score_stays(
    encounters: DataFrame, patients: DataFrame, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Train on stays discharged before `train_before` and score later stays.

    To avoid leakage, scoring starts only once every training label is known. Features use only data available
    at discharge: patient age, length of stay, and counts of encounters that started in the preceding year.
    """
    stays_df = materialize(_enrich_stays(encounters, patients))
    risk = fit_logistic_regression(
        stays_df.filter(F.col("last_day") < train_before),
        _feature_columns(),
        F.col("readmitted"),
    )
    holdout_df = stays_df.filter(
        F.col("last_day") > train_before + timedelta(READMISSION_DAYS)
    )
    end_date = F.col("last_day").cast("string")
    return holdout_df.select(
        "encounter_id", end_date.alias("end_date"), "readmitted", risk.alias("risk")
    )


def _enrich_stays(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    discharge_date = F.to_date("end_date")
    projected_df = encounters.select(
        "encounter_id", "patient_id", "class", "start_date", "end_date"
    )
    lookback_df = materialize(
        flag_readmissions(projected_df).select(
            "encounter_id",
            "patient_id",
            "readmitted",
            F.datediff(discharge_date, F.to_date("start_date")).alias("stay_days"),
            F.date_sub(discharge_date, _HISTORY_DAYS).alias("first_day"),
            discharge_date.alias("last_day"),
        )
    )
    encounter_starts_df = projected_df.select(
        "patient_id",
        real_day(F.col("start_date")).alias("day"),
        *(
            F.when(F.col("class") == code, 1).otherwise(0).alias(class_name)
            for class_name, code in ENCOUNTER_CLASSES.items()
        ),
    ).dropna()
    birth_years_df = patients.select(
        "patient_id", extract_year(F.col("birth_date")).alias("birth_year")
    ).dropna()
    history_counts_df = sum_within_periods(
        lookback_df, encounter_starts_df, "patient_id"
    )
    return salted_join(
        history_counts_df, birth_years_df, ["patient_id"], "left", sized_by=lookback_df
    )


def _feature_columns() -> dict[str, Column]:
    age = F.year("last_day") - F.col("birth_year")
    valid_age = F.when(age.between(0, _MAX_PLAUSIBLE_AGE), age)
    return {
        "age": F.coalesce(valid_age / 50, F.lit(1.0)),
        "age_unknown": valid_age.isNull().cast("double"),
        "stay_days": F.log1p("stay_days") / 2,
        **{class_name: F.log1p(class_name) / 2 for class_name in ENCOUNTER_CLASSES},
    }


def predict_readmission(
    spark: SparkSession, folder: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict readmission risk as of discharge for each recent inpatient stay, alongside the actual outcome."""
    return score_stays(
        read_table(spark, folder, "encounters"),
        read_table(spark, folder, "patients"),
        train_before,
    )
