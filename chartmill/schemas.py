"""Explicit schemas for the JSON input and all tables. Schema inference is never used."""

from collections.abc import Mapping
from dataclasses import dataclass

ColumnTypes = Mapping[str, str]


def to_ddl(columns: ColumnTypes) -> str:
    """Convert a mapping of column names to types into a Spark DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


# The first column of each of the four clinical tables is the record id. Clinical dates are strings
# because FHIR allows partial dates (YYYY or YYYY-MM) and casting would fill in the missing day.
WAREHOUSE_TABLES: Mapping[str, ColumnTypes] = {
    "patients": {
        **_string_columns("patient_id", "full_name", "gender", "birth_date"),
        **_string_columns("city", "state", "country", "marital_status", "language"),
        "loaded_at": "timestamp_ntz",
    },
    "observations": {
        **_string_columns(
            "observation_id", "patient_id", "status", "category", "code", "display"
        ),
        "value": "double",
        "unit": "string",
        "reference_low": "double",
        "reference_high": "double",
        "is_abnormal": "boolean",
        "effective_date": "string",
        "loaded_at": "timestamp_ntz",
    },
    "medications": {
        **_string_columns("medication_id", "patient_id", "status", "intent"),
        **_string_columns("medication_code", "medication_name", "authored_on"),
        "dose_value": "double",
        **_string_columns("dose_unit", "route", "frequency"),
        "loaded_at": "timestamp_ntz",
    },
    "encounters": {
        **_string_columns("encounter_id", "patient_id", "status", "class", "type"),
        **_string_columns("start_date", "end_date", "provider", "reason", "location"),
        "loaded_at": "timestamp_ntz",
    },
    "run_log": {
        "run_id": "bigint",
        "run_at": "timestamp_ntz",
        "resource": "string",
        "records_extracted": "bigint",
        "records_loaded": "bigint",
        "status": "string",
    },
}

# Rejected records are identified by page_id and entry_pos if they came from a page, otherwise by arrival_id.
REJECTS_SCHEMA: ColumnTypes = {
    "resource_type": "string",
    "page_id": "bigint",
    "entry_pos": "int",
    "arrival_id": "bigint",
    **_string_columns("reason", "raw_text"),
}

STORED_TABLES: Mapping[str, ColumnTypes] = {
    **WAREHOUSE_TABLES,
    "rejects": REJECTS_SCHEMA,
}

LANDED_PAGES_SCHEMA: ColumnTypes = {
    "page_id": "bigint",
    "fetch_id": "bigint",
    **_string_columns("resource_type", "url"),
    "fetched_at": "timestamp_ntz",
    "body": "string",
}

RAW_RESOURCES_SCHEMA: ColumnTypes = {
    "arrival_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "resource": "string",
}

# Keep `resource` as a raw JSON string so a malformed entry does not break parsing for the rest of its page.
BUNDLE_FIELDS = """
    link array<struct<relation string, url string>>,
    entry array<struct<resource string>>
"""


@dataclass(frozen=True)
class ResourceKind:
    """A FHIR resource type and the tables that store it.

    `json_fields` lists only the fields that are read. Quantities are declared as strings because
    servers send both 7.2 and "7.2".
    """

    resource_type: str
    table: str
    raw_table: str
    date_column: str
    json_fields: str

    @property
    def record_columns(self) -> list[str]:
        """The table columns derived from the resource."""
        return [name for name in WAREHOUSE_TABLES[self.table] if name != "loaded_at"]

    @property
    def key(self) -> str:
        """The table's id column."""
        return self.record_columns[0]


PATIENT = ResourceKind(
    resource_type="Patient",
    table="patients",
    raw_table="patient_resources",
    date_column="birth_date",
    json_fields="""
        resourceType string, id string, gender string, birthDate string,
        name array<struct<given array<string>, family string>>,
        address array<struct<city string, state string, country string>>,
        maritalStatus struct<text string>,
        communication array<struct<language struct<text string>>>
    """,
)

OBSERVATION = ResourceKind(
    resource_type="Observation",
    table="observations",
    raw_table="observation_resources",
    date_column="effective_date",
    json_fields="""
        resourceType string, id string, status string, effectiveDateTime string,
        subject struct<reference string>,
        category array<struct<coding array<struct<code string>>>>,
        code struct<text string, coding array<struct<code string, display string>>>,
        valueQuantity struct<value string, unit string>,
        referenceRange array<struct<low struct<value string>, high struct<value string>>>
    """,
)

MEDICATION = ResourceKind(
    resource_type="MedicationRequest",
    table="medications",
    raw_table="medication_resources",
    date_column="authored_on",
    json_fields="""
        resourceType string, id string, status string, intent string, authoredOn string,
        subject struct<reference string>,
        medicationCodeableConcept struct<text string, coding array<struct<code string, display string>>>,
        dosageInstruction array<struct<
            text string,
            route struct<text string>,
            doseAndRate array<struct<doseQuantity struct<value string, unit string>>>
        >>
    """,
)

ENCOUNTER = ResourceKind(
    resource_type="Encounter",
    table="encounters",
    raw_table="encounter_resources",
    date_column="start_date",
    json_fields="""
        resourceType string, id string, status string,
        subject struct<reference string>,
        class struct<code string>,
        type array<struct<coding array<struct<display string>>>>,
        period struct<start string, `end` string>,
        participant array<struct<individual struct<display string>>>,
        reasonCode array<struct<coding array<struct<display string>>>>,
        location array<struct<location struct<display string>>>
    """,
)

# In load order.
RESOURCE_KINDS = (PATIENT, OBSERVATION, MEDICATION, ENCOUNTER)

# Resource kinds that represent dated patient events.
EVENT_KINDS = (OBSERVATION, MEDICATION, ENCOUNTER)
