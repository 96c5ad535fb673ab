"""Clean flattened records. Rows are never dropped or merged, and columns without a rule are unchanged."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.clinical import local_patient_id
from chartmill.functions.dates import normalize_date
from chartmill.functions.text import (
    fill_code,
    fold_code,
    null_if_empty,
    repair_encoding,
)
from chartmill.ingest.flatten import flatten_resources
from chartmill.schemas import ENCOUNTER, MEDICATION, OBSERVATION, PATIENT, ResourceKind
from chartmill.sources.datasets import read_raw_resources

CLEANING_RULES: Mapping[ResourceKind, Mapping[str, Callable[[Column], Column]]] = {
    PATIENT: {
        "patient_id": null_if_empty,
        "full_name": repair_encoding,
        "gender": fold_code,
        "birth_date": normalize_date,
    },
    OBSERVATION: {
        "patient_id": local_patient_id,
        "display": repair_encoding,
        "effective_date": normalize_date,
    },
    MEDICATION: {
        "patient_id": local_patient_id,
        "status": fold_code,
        "medication_name": repair_encoding,
        "authored_on": normalize_date,
    },
    ENCOUNTER: {
        "patient_id": local_patient_id,
        "status": fill_code,
        "class": fill_code,
        "start_date": normalize_date,
        "end_date": normalize_date,
    },
}


def clean_records(flattened_df: DataFrame, kind: ResourceKind) -> DataFrame:
    """Apply the cleaning rules for `kind`. Not idempotent: each call removes one layer of mojibake."""
    return flattened_df.withColumns(
        {name: rule(F.col(name)) for name, rule in CLEANING_RULES[kind].items()}
    )


def read_clean_records(
    spark: SparkSession, folder: str, kind: ResourceKind
) -> DataFrame:
    """Read, flatten and clean a snapshot's accepted raw resources of one kind."""
    return clean_records(
        flatten_resources(read_raw_resources(spark, folder, kind), kind), kind
    )


def clean_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw patients: repair name encoding and normalize birth dates and gender codes."""
    return read_clean_records(spark, folder, PATIENT)


def clean_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw observations: resolve patient references, normalize dates and repair test name encoding."""
    return read_clean_records(spark, folder, OBSERVATION)


def clean_medications(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw prescriptions: resolve references, normalize dates and statuses, and repair name encoding."""
    return read_clean_records(spark, folder, MEDICATION)


def clean_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw encounters: resolve references, normalize dates and fill missing status and class codes."""
    return read_clean_records(spark, folder, ENCOUNTER)
