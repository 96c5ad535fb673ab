"""DuckDB reference queries used by the tests to verify the ingest steps."""

from chartmill.functions.duckdb_sql import (
    IS_ABNORMAL,
    to_double,
    fix_mojibake,
    normalize_date,
    strip,
    union_all,
)
from chartmill.schemas import (
    ENCOUNTER,
    MEDICATION,
    OBSERVATION,
    PATIENT,
    RESOURCE_KINDS,
    ResourceKind,
)

# The deepest JSON paths expected to hold objects for each resource kind; `[*]` marks an array.
_OBJECT_PATHS = {
    PATIENT: ["name[*]", "address[*]", "maritalStatus", "communication[*].language"],
    OBSERVATION: [
        "subject",
        "category[*].coding[*]",
        "code.coding[*]",
        "valueQuantity",
        "referenceRange[*].low",
        "referenceRange[*].high",
    ],
    MEDICATION: [
        "subject",
        "medicationCodeableConcept.coding[*]",
        "dosageInstruction[*].route",
        "dosageInstruction[*].doseAndRate[*].doseQuantity",
    ],
    ENCOUNTER: [
        "subject",
        "class",
        "type[*].coding[*]",
        "period",
        "participant[*].individual",
        "reasonCode[*].coding[*]",
        "location[*].location",
    ],
}


def _json_object_or_null(text: str) -> str:
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


def _has_invalid_shape(
    object_paths: list[str], array_paths: tuple[str, ...] = ()
) -> str:
    expected_types = dict.fromkeys(array_paths, "ARRAY")
    for path in object_paths:
        segments = path.split(".")
        for depth in range(1, len(segments) + 1):
            prefix = ".".join(segments[:depth])
            expected_types[prefix.removesuffix("[*]")] = "ARRAY"
            expected_types[prefix] = "OBJECT"
    actual_types = {path: f"json_type(doc, '$.{path}')" for path in expected_types}
    return " OR ".join(
        f"NOT list_has_all(['NULL', '{expected_type}'], {actual_types[path] if '*' in path else f'[{actual_types[path]}]'})"
        for path, expected_type in expected_types.items()
    )


def select_validated(raw_table: str, kind: ResourceKind) -> str:
    """Build a query that adds the parsed `doc` and a `reject_reason` (null if accepted) to `raw_table`."""
    has_invalid_shape = _has_invalid_shape(
        _OBJECT_PATHS[kind], ("name[*].given",) if kind is PATIENT else ()
    )
    return f"""
        SELECT *, CASE WHEN doc IS NULL THEN 'unreadable'
                       WHEN {_json_field("resourceType")} <> '{kind.resource_type}' THEN 'wrong_type'
                       WHEN {has_invalid_shape} THEN 'wrong_shape' END AS reject_reason
        FROM (SELECT *, {_json_object_or_null("resource")} AS doc FROM {raw_table})"""


def _json_field(path: str) -> str:
    return f"json_extract_string(doc, '$.{path}')"


def _concept_label(concept: str) -> str:
    return f"coalesce(nullif({_json_field(f'{concept}.coding[0].display')}, ''), {_json_field(f'{concept}.text')})"


_SUBJECT_ID = f"replace(nullif({_json_field('subject.reference')}, ''), 'Patient/', '')"
_NAME_PARTS = (
    f"list_append({_json_field('name[0].given[*]')}, {_json_field('name[0].family')})"
)
_FULL_NAME = strip(f"list_aggregate({_NAME_PARTS}, 'string_agg', ' ')")

_FLAT_COLUMNS = {
    PATIENT: f"""
        {_json_field("id")} AS patient_id, coalesce(nullif({_FULL_NAME}, ''), 'Unknown') AS full_name,
        coalesce({_json_field("gender")}, 'unknown') AS gender, {_json_field("birthDate")} AS birth_date,
        {_json_field("address[0].city")} AS city, {_json_field("address[0].state")} AS state, {_json_field("address[0].country")} AS country,
        {_json_field("maritalStatus.text")} AS marital_status, {_json_field("communication[0].language.text")} AS language""",
    OBSERVATION: f"""
        {_json_field("id")} AS observation_id, {_SUBJECT_ID} AS patient_id, {_json_field("status")} AS status,
        {_json_field("category[0].coding[0].code")} AS category, {_json_field("code.coding[0].code")} AS code,
        {_concept_label("code")} AS display, {to_double(_json_field("valueQuantity.value"))} AS value, {_json_field("valueQuantity.unit")} AS unit,
        {to_double(_json_field("referenceRange[0].low.value"))} AS reference_low,
        {to_double(_json_field("referenceRange[0].high.value"))} AS reference_high,
        {IS_ABNORMAL} AS is_abnormal, {_json_field("effectiveDateTime")} AS effective_date""",
    MEDICATION: f"""
        {_json_field("id")} AS medication_id, {_SUBJECT_ID} AS patient_id, {_json_field("status")} AS status, {_json_field("intent")} AS intent,
        {_json_field("medicationCodeableConcept.coding[0].code")} AS medication_code,
        {_concept_label("medicationCodeableConcept")} AS medication_name, {_json_field("authoredOn")} AS authored_on,
        {to_double(_json_field("dosageInstruction[0].doseAndRate[0].doseQuantity.value"))} AS dose_value,
        {_json_field("dosageInstruction[0].doseAndRate[0].doseQuantity.unit")} AS dose_unit,
        {_json_field("dosageInstruction[0].route.text")} AS route, {_json_field("dosageInstruction[0].text")} AS frequency""",
    ENCOUNTER: f"""
        {_json_field("id")} AS encounter_id, {_SUBJECT_ID} AS patient_id, {_json_field("status")} AS status, {_json_field("class.code")} AS class,
        {_json_field("type[0].coding[0].display")} AS type, {_json_field("period.start")} AS start_date,
        {_json_field("period.end")} AS end_date, {_json_field("participant[0].individual.display")} AS provider,
        {_json_field("reasonCode[0].coding[0].display")} AS reason, {_json_field("location[0].location.display")} AS location""",
}

_LOCAL_PATIENT_ID = f"""
    CASE WHEN patient_id <> '' AND patient_id NOT LIKE 'http%' THEN {strip("replace(patient_id, 'Patient/', '')")} END
    AS patient_id"""

_CLEANED_COLUMNS = {
    PATIENT: f"""
        nullif(patient_id, '') AS patient_id, {fix_mojibake("full_name")} AS full_name,
        {strip("lower(gender)")} AS gender, {normalize_date("birth_date")} AS birth_date""",
    OBSERVATION: f"""
        {_LOCAL_PATIENT_ID}, {fix_mojibake("display")} AS display, {normalize_date("effective_date")} AS effective_date""",
    MEDICATION: f"""
        {_LOCAL_PATIENT_ID}, {strip("lower(coalesce(status, 'unknown'))")} AS status,
        {fix_mojibake("medication_name")} AS medication_name, {normalize_date("authored_on")} AS authored_on""",
    ENCOUNTER: f"""
        {_LOCAL_PATIENT_ID}, coalesce(nullif(status, ''), 'unknown') AS status,
        coalesce(nullif(class, ''), 'unknown') AS class,
        {normalize_date("start_date")} AS start_date, {normalize_date("end_date")} AS end_date""",
}


def select_flattened(
    raw_table: str, kind: ResourceKind, lineage_columns: str = "arrival_id"
) -> str:
    """Build a query that flattens the accepted rows of `raw_table`, with `lineage_columns` first."""
    return f"SELECT {lineage_columns}, {_FLAT_COLUMNS[kind]} FROM ({select_validated(raw_table, kind)}) WHERE reject_reason IS NULL"


def select_cleaned(
    raw_table: str, kind: ResourceKind, lineage_columns: str = "arrival_id"
) -> str:
    """Build a query that applies the cleaning rules to the output of `select_flattened`."""
    return f"WITH f AS MATERIALIZED ({select_flattened(raw_table, kind, lineage_columns)}) SELECT * REPLACE ({_CLEANED_COLUMNS[kind]}) FROM f"


FLAT_PATIENTS = select_flattened(PATIENT.raw_table, PATIENT)
FLAT_OBSERVATIONS = select_flattened(OBSERVATION.raw_table, OBSERVATION)
FLAT_MEDICATIONS = select_flattened(MEDICATION.raw_table, MEDICATION)
FLAT_ENCOUNTERS = select_flattened(ENCOUNTER.raw_table, ENCOUNTER)

CLEAN_PATIENTS = select_cleaned(PATIENT.raw_table, PATIENT)
CLEAN_OBSERVATIONS = select_cleaned(OBSERVATION.raw_table, OBSERVATION)
CLEAN_MEDICATIONS = select_cleaned(MEDICATION.raw_table, MEDICATION)
CLEAN_ENCOUNTERS = select_cleaned(ENCOUNTER.raw_table, ENCOUNTER)

PARSED_PAGES = f"""
    SELECT * REPLACE (CASE WHEN NOT ({_has_invalid_shape(["entry[*]", "link[*]"])}) THEN doc END AS doc)
    FROM (SELECT *, {_json_object_or_null("body")} AS doc FROM bundle_pages)"""

PAGE_ENTRIES = f"""
    SELECT page_id, CAST(place - 1 AS INT) AS entry_pos, resource_type,
           resource ->> '$.resourceType' AS declared_type, resource ->> '$.id' AS resource_id,
           CAST(resource AS VARCHAR) AS resource
    FROM (
        SELECT page_id, resource_type, generate_subscripts(entries, 1) AS place,
               json_extract(unnest(entries), '$.resource') AS resource
        FROM (SELECT *, json_extract(doc, '$.entry[*]') AS entries FROM ({PARSED_PAGES}))
    )
    WHERE json_type(resource) <> 'NULL'"""

PAGE_LINKS = f"""
    SELECT page_id, fetch_id, resource_type, doc IS NOT NULL AS readable,
           len([t FOR t IN json_type(doc, '$.entry[*].resource') IF t <> 'NULL']) AS n_resources,
           [link ->> '$.url' FOR link IN json_extract(doc, '$.link[*]') IF (link ->> '$.relation') = 'next'][1]
               AS next_url
    FROM ({PARSED_PAGES})"""

DOWNLOAD_TRACES = f"""
    WITH RECURSIVE used AS MATERIALIZED (
        SELECT links.*, url FROM ({PAGE_LINKS}) links JOIN bundle_pages USING (page_id)
        QUALIFY row_number() OVER (PARTITION BY links.fetch_id, url ORDER BY readable DESC, page_id) = 1
    ),
    visited AS (
        SELECT fetch_id, arg_min(url, page_id) AS url FROM bundle_pages GROUP BY fetch_id
        UNION
        SELECT fetch_id, next_url FROM visited JOIN used USING (fetch_id, url) WHERE next_url IS NOT NULL
    )
    SELECT fetch_id, (SELECT count(*) FROM bundle_pages p WHERE p.fetch_id = visited.fetch_id) AS pages_landed,
           count(*) FILTER (readable) AS pages_reached, coalesce(sum(n_resources), 0)::BIGINT AS resources_reached,
           CASE WHEN bool_or(readable AND next_url IS NULL) THEN 'complete' WHEN bool_or(NOT readable) THEN 'unreadable'
                WHEN count(page_id) < count(*) THEN 'missing_page' ELSE 'loop' END AS outcome
    FROM visited LEFT JOIN used USING (fetch_id, url) GROUP BY fetch_id"""

FIRST_ARRIVALS = union_all(
    f"""WITH records AS ({select_cleaned(kind.raw_table, kind)})
        SELECT '{kind.table}' AS table_name, {kind.key} AS record_id, min(arrival_id) AS arrival_id, count(*) AS copies
        FROM records WHERE {kind.key} IS NOT NULL GROUP BY {kind.key}
        UNION ALL SELECT '{kind.table}', NULL, arrival_id, 1 FROM records WHERE {kind.key} IS NULL"""
    for kind in RESOURCE_KINDS
)

_COMPARED_COLUMNS = [
    "status",
    "value",
    "unit",
    "reference_low",
    "reference_high",
    "effective_date",
]
_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN kept.{name} IS DISTINCT FROM sent.{name} THEN '{name}' END"
    for name in _COMPARED_COLUMNS
)

IGNORED_CORRECTIONS = f"""
    WITH sent AS (SELECT DISTINCT * FROM ({CLEAN_OBSERVATIONS})),
    kept AS (
        SELECT * FROM (
            SELECT *, {IS_ABNORMAL} AS is_abnormal, 'warehouse' AS kept_from FROM observations
            UNION ALL BY NAME SELECT *, 'batch' AS kept_from FROM sent
        )
        QUALIFY row_number() OVER (PARTITION BY observation_id ORDER BY arrival_id NULLS FIRST) = 1
    )
    SELECT sent.arrival_id, observation_id, kept_from, concat_ws(',', {_CHANGED_COLUMNS}) AS changed_columns,
           kept.value AS kept_value, sent.value AS new_value, kept.is_abnormal <> sent.is_abnormal AS flag_changed
    FROM sent JOIN kept USING (observation_id) WHERE changed_columns <> ''"""
