"""Clinical rules for patient references, the abnormal flag and age groups."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartmill.functions.dates import extract_year
from chartmill.functions.text import strip

PATIENT_PREFIX = "Patient/"
UNKNOWN_NAME = "Unknown"

# Fixed reference year for age calculations in reports that must be reproducible.
REPORTING_YEAR = 2025

# Maps report labels to encounter class codes.
ENCOUNTER_CLASSES = {"ambulatory": "AMB", "inpatient": "IMP", "emergency": "EMER"}


def strip_patient_prefix(reference: Column) -> Column:
    """Remove every 'Patient/' from a subject reference. Empty references return null."""
    return F.when(reference != "", F.replace(reference, F.lit(PATIENT_PREFIX)))


def local_patient_id(reference: Column) -> Column:
    """Extract the trimmed patient ID from a relative reference.

    Absolute URLs return null because they may point to another server.
    """
    return F.when(~reference.startswith("http"), strip(strip_patient_prefix(reference)))


def is_abnormal(value: Column, low: Column, high: Column) -> Column:
    """Check whether a value is outside its inclusive reference range. Never returns null."""
    return F.coalesce((value < low) | (value > high), F.lit(False))


def abnormal_flag() -> Column:
    """Apply `is_abnormal` to the value and reference range columns of the observations table."""
    return is_abnormal(F.col("value"), F.col("reference_low"), F.col("reference_high"))


def age_group(birth_date: Column, as_of_year: int | None = None) -> Column:
    """Return the age group in `as_of_year` (default: the current UTC year), using only the birth year."""
    year = datetime.now(UTC).year if as_of_year is None else as_of_year
    age = year - extract_year(birth_date)
    return (
        F.when(birth_date.isNull(), "Unknown")
        .when(age < 18, "Under 18")
        .when(age <= 35, "18-35")
        .when(age <= 55, "36-55")
        .otherwise("Over 55")
    )
