"""Patient-level reports that combine results, prescriptions and encounters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.dates import real_day
from chartmill.operators.frames import union_by_name
from chartmill.operators.history import with_history
from chartmill.schemas import ENCOUNTER, EVENT_KINDS, MEDICATION, OBSERVATION
from chartmill.sources.datasets import Tables, read_clinical_tables

# Maps each resource kind to its timeline event type and label column.
_TIMELINE_EVENTS = {
    ENCOUNTER: ("encounter", "type"),
    MEDICATION: ("medication", "medication_name"),
    OBSERVATION: ("observation", "display"),
}


def count_by_patient(tables: Tables) -> DataFrame:
    """Summarize activity per patient id in a single aggregation, including ids missing from `patients`."""
    records = union_by_name(
        [
            tables["observations"].select(
                "patient_id", "loaded_at", "is_abnormal", F.lit(True).alias("is_result")
            ),
            tables["medications"].select(
                "patient_id",
                "loaded_at",
                "status",
                F.lit(True).alias("is_prescription"),
            ),
            tables["encounters"].select(
                "patient_id",
                "loaded_at",
                real_day(F.col("start_date")).alias("day"),
                F.lit(True).alias("is_visit"),
            ),
        ]
    )
    return (
        records.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count("is_result").alias("observation_count"),
            F.count_if("is_abnormal").alias("abnormal_count"),
            F.count("is_prescription").alias("medication_count"),
            F.count_if(F.col("status") == "active").alias("active_prescriptions"),
            F.count("is_visit").alias("encounter_count"),
            F.max("day").cast("string").alias("last_encounter_date"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def summarize_patients(tables: Tables) -> DataFrame:
    """Return the gender, record counts and last encounter date for each patient with a non-null id."""
    patients = (
        tables["patients"]
        .filter(F.col("patient_id").isNotNull())
        .select("patient_id", "gender")
    )
    return patients.join(
        count_by_patient(tables).drop("last_loaded_at"), "patient_id", "left"
    ).fillna(0)


def build_timeline(tables: Tables) -> DataFrame:
    """Build a timeline from records that have an id, a patient id and a valid full date.

    Events are numbered per patient, ordered by date, event type and record id.
    """
    records = union_by_name(
        tables[kind.table].select(
            "patient_id",
            F.col(kind.date_column).alias("event_date"),
            F.lit(event_type).alias("event_type"),
            F.col(kind.key).alias("record_id"),
            F.col(label_col).alias("label"),
        )
        for kind, (event_type, label_col) in _TIMELINE_EVENTS.items()
    ).filter(F.col("patient_id").isNotNull())
    event_date = F.col("event_date").try_cast("date")
    numbered_events = with_history(
        records.filter(
            F.col("record_id").isNotNull() & real_day(F.col("event_date")).isNotNull()
        ),
        ["patient_id"],
        ["event_date", "event_type", "record_id"],
        totals={"earlier_events": F.lit(1)},
        latest={"previous_day": event_date},
        sized_by=records,
    )
    return numbered_events.select(
        "patient_id",
        (F.col("earlier_events") + 1).alias("event_no"),
        "event_date",
        "event_type",
        "record_id",
        "label",
        F.datediff(event_date, "previous_day").alias("days_since_previous"),
    )


def patient_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report lab, prescription and encounter activity, one row per patient."""
    return summarize_patients(read_clinical_tables(spark, folder))


def patient_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Report each patient's encounters, prescriptions and results as a numbered timeline."""
    return build_timeline(read_clinical_tables(spark, folder, EVENT_KINDS))
