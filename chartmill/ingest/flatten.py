"""Flatten nested FHIR resources into tabular rows.

Only the first element of an array is read, except for a name's given parts. A missing key, a null
or an empty array anywhere on a path yields null. Strings are not normalized here; see `clean`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.clinical import (
    UNKNOWN_NAME,
    abnormal_flag,
    strip_patient_prefix,
)
from chartmill.functions.numbers import parse_number
from chartmill.functions.text import UNKNOWN_CODE, null_if_empty, strip
from chartmill.ingest.validate import parse_resources
from chartmill.schemas import ENCOUNTER, MEDICATION, OBSERVATION, PATIENT, ResourceKind
from chartmill.sources.datasets import read_raw_resources


def _get_field(path: str) -> Column:
    """Return the value at a dotted path in `document`, where `name[0]` selects an array's first element."""
    sql_expr = "document"
    for segment in path.split("."):
        sql_expr = f"{sql_expr}.`{segment.removesuffix('[0]')}`"
        if segment.endswith("[0]"):
            sql_expr = f"get({sql_expr}, 0)"
    return F.expr(sql_expr)


def _concept_label(concept: str) -> Column:
    """Return the display of a concept's first coding, falling back to the concept's text if null or empty."""
    return F.coalesce(
        null_if_empty(_get_field(f"{concept}.coding[0].display")),
        _get_field(f"{concept}.text"),
    )


def _patient_columns() -> dict[str, Column]:
    full_name = strip(
        F.concat_ws(" ", _get_field("name[0].given"), _get_field("name[0].family"))
    )
    return {
        "patient_id": _get_field("id"),
        "full_name": F.coalesce(null_if_empty(full_name), F.lit(UNKNOWN_NAME)),
        "gender": F.coalesce(_get_field("gender"), F.lit(UNKNOWN_CODE)),
        "birth_date": _get_field("birthDate"),
        "city": _get_field("address[0].city"),
        "state": _get_field("address[0].state"),
        "country": _get_field("address[0].country"),
        "marital_status": _get_field("maritalStatus.text"),
        "language": _get_field("communication[0].language.text"),
    }


def _observation_columns() -> dict[str, Column]:
    return {
        "observation_id": _get_field("id"),
        "patient_id": strip_patient_prefix(_get_field("subject.reference")),
        "status": _get_field("status"),
        "category": _get_field("category[0].coding[0].code"),
        "code": _get_field("code.coding[0].code"),
        "display": _concept_label("code"),
        "value": parse_number(_get_field("valueQuantity.value")),
        "unit": _get_field("valueQuantity.unit"),
        "reference_low": parse_number(_get_field("referenceRange[0].low.value")),
        "reference_high": parse_number(_get_field("referenceRange[0].high.value")),
        "effective_date": _get_field("effectiveDateTime"),
    }


def _medication_columns() -> dict[str, Column]:
    return {
        "medication_id": _get_field("id"),
        "patient_id": strip_patient_prefix(_get_field("subject.reference")),
        "status": _get_field("status"),
        "intent": _get_field("intent"),
        "medication_code": _get_field("medicationCodeableConcept.coding[0].code"),
        "medication_name": _concept_label("medicationCodeableConcept"),
        "authored_on": _get_field("authoredOn"),
        "dose_value": parse_number(
            _get_field("dosageInstruction[0].doseAndRate[0].doseQuantity.value")
        ),
        "dose_unit": _get_field(
            "dosageInstruction[0].doseAndRate[0].doseQuantity.unit"
        ),
        "route": _get_field("dosageInstruction[0].route.text"),
        "frequency": _get_field("dosageInstruction[0].text"),
    }


def _encounter_columns() -> dict[str, Column]:
    return {
        "encounter_id": _get_field("id"),
        "patient_id": strip_patient_prefix(_get_field("subject.reference")),
        "status": _get_field("status"),
        "class": _get_field("class.code"),
        "type": _get_field("type[0].coding[0].display"),
        "start_date": _get_field("period.start"),
        "end_date": _get_field("period.end"),
        "provider": _get_field("participant[0].individual.display"),
        "reason": _get_field("reasonCode[0].coding[0].display"),
        "location": _get_field("location[0].location.display"),
    }


_COLUMN_BUILDERS = {
    PATIENT: _patient_columns,
    OBSERVATION: _observation_columns,
    MEDICATION: _medication_columns,
    ENCOUNTER: _encounter_columns,
}


def flatten(parsed_df: DataFrame, kind: ResourceKind) -> DataFrame:
    """Replace the `document` struct from `parse_resources` with flat columns, preserving other columns."""
    flat_df = parsed_df.withColumns(_COLUMN_BUILDERS[kind]()).drop("document")
    return (
        flat_df.withColumn("is_abnormal", abnormal_flag())
        if kind is OBSERVATION
        else flat_df
    )


def flatten_resources(raw_df: DataFrame, kind: ResourceKind) -> DataFrame:
    """Flatten the raw resources that pass validation, keeping each row's `arrival_id`."""
    return flatten(parse_resources(raw_df, kind).filter("accepted"), kind).select(
        "arrival_id", *kind.record_columns
    )


def flatten_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Read and flatten a snapshot's raw Patient resources."""
    return flatten_resources(read_raw_resources(spark, folder, PATIENT), PATIENT)


def flatten_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Read and flatten a snapshot's raw Observation resources, flagging values outside the reference range."""
    return flatten_resources(
        read_raw_resources(spark, folder, OBSERVATION), OBSERVATION
    )


def flatten_medications(spark: SparkSession, folder: str) -> DataFrame:
    """Read and flatten a snapshot's raw MedicationRequest resources."""
    return flatten_resources(read_raw_resources(spark, folder, MEDICATION), MEDICATION)


def flatten_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Read and flatten a snapshot's raw Encounter resources."""
    return flatten_resources(read_raw_resources(spark, folder, ENCOUNTER), ENCOUNTER)
