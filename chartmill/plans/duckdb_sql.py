"""DuckDB reference queries that compute the expected batch job output for tests."""

from chartmill.functions.duckdb_sql import IS_ABNORMAL, union_all
from chartmill.ingest.duckdb_sql import (
    PAGE_ENTRIES,
    PARSED_PAGES,
    select_validated,
    select_cleaned,
)
from chartmill.reports import duckdb_sql as reports
from chartmill.schemas import (
    ENCOUNTER,
    MEDICATION,
    OBSERVATION,
    PATIENT,
    RESOURCE_KINDS,
    ResourceKind,
)

_FIXED_TIMESTAMP = "TIMESTAMP '2025-10-01 00:00:00'"


def build_entries_sql(kind: ResourceKind, extra_clause: str = "") -> str:
    """Build a subquery for one resource kind's page entries, appending `extra_clause` after the WHERE clause."""
    return f"(SELECT * FROM ({PAGE_ENTRIES}) WHERE resource_type = '{kind.resource_type}' {extra_clause})"


def build_page_records_sql(kind: ResourceKind, extra_clause: str = "") -> str:
    """Build a query for the valid, cleaned records among the entries selected by `build_entries_sql`."""
    records_sql = select_cleaned("taken", kind, "page_id, entry_pos")
    return f"WITH taken AS MATERIALIZED {build_entries_sql(kind, extra_clause)} SELECT * FROM ({records_sql})"


def build_new_records_sql(
    kind: ResourceKind, order_by: str = "page_id, entry_pos"
) -> str:
    """Build a query for the rows of the `records` relation that a load inserts into the target table."""
    return f"""
        SELECT * FROM records r WHERE NOT EXISTS (SELECT 1 FROM {kind.table} s WHERE s.{kind.key} = r.{kind.key})
        QUALIFY {kind.key} IS NULL OR row_number() OVER (PARTITION BY {kind.key} ORDER BY {order_by}) = 1"""


def _build_table_after_load_sql(kind: ResourceKind) -> str:
    abnormal_flag_sql = f", {IS_ABNORMAL} AS is_abnormal" if kind is OBSERVATION else ""
    return f"""
        WITH records AS ({build_page_records_sql(kind)})
        SELECT {", ".join(kind.record_columns)}, coalesce(loaded_at, {_FIXED_TIMESTAMP}) AS loaded_at
        FROM (SELECT * {abnormal_flag_sql} FROM {kind.table} UNION ALL BY NAME ({build_new_records_sql(kind)}))"""


PATIENTS_AFTER_LOAD = _build_table_after_load_sql(PATIENT)
OBSERVATIONS_AFTER_LOAD = _build_table_after_load_sql(OBSERVATION)
MEDICATIONS_AFTER_LOAD = _build_table_after_load_sql(MEDICATION)
ENCOUNTERS_AFTER_LOAD = _build_table_after_load_sql(ENCOUNTER)

LAB_SUMMARY_AFTER_LOAD = (
    f"{reports.build_lab_statistics_sql(f'({OBSERVATIONS_AFTER_LOAD})')} LIMIT 20"
)


def _build_load_counts_sql(kind: ResourceKind, extra_clause: str = "") -> str:
    return f"""
        WITH records AS MATERIALIZED ({build_page_records_sql(kind, extra_clause)})
        SELECT (SELECT count(*) FROM records) AS records_extracted, count(*) AS records_loaded, 'success' AS status,
               count(*) + (SELECT count(*) FROM {kind.table}) AS record_count
        FROM ({build_new_records_sql(kind)})"""


FULL_RUN_LOG = union_all(
    f"""SELECT (SELECT coalesce(max(run_id), 0) FROM run_log) + {offset} AS run_id, {_FIXED_TIMESTAMP} AS run_at,
               '{kind.table}' AS resource, *
        FROM ({_build_load_counts_sql(kind)})"""
    for offset, kind in enumerate(RESOURCE_KINDS, 1)
)

_FIRST_100_CLAUSE = "ORDER BY page_id, entry_pos LIMIT 100"

CAPPED_RUN_LOG = union_all(
    f"""SELECT '{kind.table}' AS resource, *
        FROM (SELECT max(page_id) AS last_page_id, last(entry_pos ORDER BY page_id, entry_pos) AS last_entry_pos
              FROM {build_entries_sql(kind, _FIRST_100_CLAUSE)})
        POSITIONAL JOIN ({_build_load_counts_sql(kind, _FIRST_100_CLAUSE)})"""
    for kind in RESOURCE_KINDS
)


def build_load_from_empty_sql(
    kind: ResourceKind, run_id: int, prior_load_count: int
) -> str:
    """Build a query for a full load's log row and table row count, after `prior_load_count` identical loads."""
    distinct_key_count = f"count(DISTINCT {kind.key})"
    null_key_count = f"(count(*) - count({kind.key}))"
    return f"""
        SELECT {run_id}::BIGINT AS run_id, '{kind.table}' AS resource, count(*) AS records_extracted,
               {null_key_count} + {0 if prior_load_count else distinct_key_count} AS records_loaded, 'success' AS status,
               {distinct_key_count} + {prior_load_count + 1} * {null_key_count} AS record_count
        FROM ({build_page_records_sql(kind)})"""


REPEATED_RUN_LOG = union_all(
    build_load_from_empty_sql(kind, 4 * run_index + offset, run_index)
    for run_index in (0, 1)
    for offset, kind in enumerate(RESOURCE_KINDS, 1)
)

DAILY_LOAD_COUNTS = union_all(f"""WITH records AS MATERIALIZED (
            SELECT *, fetched_at::DATE AS load_day FROM ({select_cleaned(kind.raw_table, kind, "arrival_id, fetched_at")})
        ),
        added AS MATERIALIZED ({build_new_records_sql(kind, "load_day, arrival_id")})
        SELECT '{kind.table}' AS table_name, load_day, count(*) AS records_extracted,
               (SELECT count(*) FROM added WHERE added.load_day = r.load_day) AS records_loaded,
               (SELECT count(*) FROM added WHERE added.load_day <= r.load_day) + (SELECT count(*) FROM {kind.table})
                   AS record_count
        FROM records r GROUP BY load_day""" for kind in RESOURCE_KINDS)

RESOURCE_REJECTS = union_all(
    f"""SELECT '{kind.resource_type}' AS resource_type, arrival_id, reject_reason AS reason, resource
        FROM ({select_validated(kind.raw_table, kind)}) WHERE reject_reason IS NOT NULL"""
    for kind in RESOURCE_KINDS
)

PAGE_REJECTS = union_all(
    f"""SELECT page_id, entry_pos, resource_type, reject_reason AS reason
        FROM ({select_validated(build_entries_sql(kind), kind)}) WHERE reject_reason IS NOT NULL
        UNION ALL SELECT page_id, NULL, resource_type, 'unreadable_page'
        FROM ({PARSED_PAGES}) WHERE doc IS NULL AND resource_type = '{kind.resource_type}'"""
    for kind in RESOURCE_KINDS
)

CATEGORY_REACH = f"""
    SELECT category, count(*) AS total_results, count(*) FILTER ({IS_ABNORMAL}) AS abnormal_count,
           count(DISTINCT patient_id) FILTER (patient_id IN (SELECT patient_id FROM patients)) AS known_patients,
           count(DISTINCT patient_id) FILTER (patient_id IN (SELECT patient_id FROM medications))
               AS prescribed_patients,
           count(DISTINCT patient_id) FILTER (patient_id IN (SELECT patient_id FROM encounters)) AS seen_patients,
           (SELECT max(run_at) FROM run_log WHERE resource = 'observations' AND status = 'success') AS last_success_at
    FROM observations GROUP BY category"""

EXPORTED_CELLS = union_all(
    f"""SELECT '{file_name}' AS file_name, row_no::INT AS row_no, column_name,
               CASE WHEN is_text THEN nullif(cell, '') END AS text_value,
               CASE WHEN NOT is_text THEN cell::DOUBLE END AS number_value
        FROM (
            SELECT *, column_name IN ('gender', 'test_name', 'unit', 'medication_name', 'month') AS is_text
            FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM ({report_sql}))
            UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
        )"""
    for file_name, report_sql in {
        "patient_demographics.csv": reports.GENDER_SHARES,
        "lab_results.csv": reports.LAB_SUMMARY,
        "medication_summary.csv": reports.MEDICATION_SUMMARY,
        "encounter_trends.csv": reports.ENCOUNTER_TRENDS,
    }.items()
)
