"""DuckDB reference queries that give the expected final output of the streaming jobs in tests."""

from chartmill.functions.duckdb_sql import union_all
from chartmill.ingest.duckdb_sql import CLEAN_ENCOUNTERS, CLEAN_OBSERVATIONS
from chartmill.plans.duckdb_sql import build_new_records_sql, build_page_records_sql
from chartmill.reports.duckdb_sql import (
    build_lab_statistics_sql,
    build_monthly_encounters_sql,
)
from chartmill.schemas import ENCOUNTER, MEDICATION, OBSERVATION, PATIENT

INSERTED_RECORDS = union_all(
    f"""WITH records AS ({build_page_records_sql(kind)})
        SELECT '{kind.table}' AS table_name, {kind.key} AS record_id, patient_id, {kind.date_column} AS record_date,
               {label} AS label, {detail} AS detail, {amount}::DOUBLE AS amount
        FROM ({build_new_records_sql(kind)})"""
    for kind, label, detail, amount in [
        (PATIENT, "full_name", "city", "NULL"),
        (OBSERVATION, "display", "status", "value"),
        (MEDICATION, "medication_name", "status", "dose_value"),
        (ENCOUNTER, "provider", "status", "NULL"),
    ]
)

ABNORMAL_ALERTS = f"""
    WITH records AS (SELECT DISTINCT * FROM ({CLEAN_OBSERVATIONS}))
    SELECT arrival_id, observation_id, patient_id, display AS test_name, value, unit, reference_low, reference_high,
           effective_date, CASE WHEN value < reference_low THEN 'low' ELSE 'high' END AS direction
    FROM ({build_new_records_sql(OBSERVATION, "arrival_id")}) WHERE is_abnormal"""

ARRIVED_ENCOUNTER_TRENDS = build_monthly_encounters_sql(
    f"""(SELECT * FROM ({CLEAN_ENCOUNTERS})
         QUALIFY encounter_id IS NULL OR row_number() OVER (PARTITION BY encounter_id ORDER BY arrival_id) = 1)"""
)

LAB_SUMMARY_OF_ALL_TESTS = build_lab_statistics_sql("observations")

WEEKLY_RUN_HEALTH = """
    SELECT resource, run_at::DATE - (isodow(run_at) - 1)::INT AS week_start, count(*) AS total_runs,
           count(*) FILTER (status = 'success') AS successful_runs, sum(records_extracted)::BIGINT AS records_extracted,
           sum(records_loaded)::BIGINT AS records_loaded, 100 * successful_runs / total_runs AS success_rate
    FROM run_log GROUP BY resource, week_start"""
