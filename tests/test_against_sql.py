"""Compare every query expressible in SQL with its DuckDB reference on sample, edge-case and empty tables."""

import json

import pyarrow as pa
import pytest

from chartmill.ingest import clean, downloads, flatten, pages, versions
from chartmill.ingest import duckdb_sql as ingest_sql
from chartmill.plans import adhoc, dry_runs, export
from chartmill.plans import duckdb_sql as plans_sql
from chartmill.quality import audit, dosage, duplicates, lab_values, profiles
from chartmill.quality import duckdb_sql as quality_sql
from chartmill.reports import duckdb_sql as reports_sql
from chartmill.reports import (
    encounters,
    lab_series,
    labs,
    medications,
    overview,
    patients,
    population,
    runs,
    stays,
)
from chartmill.sources.datasets import read_page_archive
from chartmill.streaming import duckdb_sql as streaming_sql
from chartmill.streaming import replays
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    arrow_to_tuples,
)

REFERENCE_SQL = {
    clean.clean_patients: ingest_sql.CLEAN_PATIENTS,
    clean.clean_observations: ingest_sql.CLEAN_OBSERVATIONS,
    clean.clean_medications: ingest_sql.CLEAN_MEDICATIONS,
    clean.clean_encounters: ingest_sql.CLEAN_ENCOUNTERS,
    downloads.follow_page_links: ingest_sql.DOWNLOAD_TRACES,
    flatten.flatten_patients: ingest_sql.FLAT_PATIENTS,
    flatten.flatten_observations: ingest_sql.FLAT_OBSERVATIONS,
    flatten.flatten_medications: ingest_sql.FLAT_MEDICATIONS,
    flatten.flatten_encounters: ingest_sql.FLAT_ENCOUNTERS,
    pages.bundle_page_links: ingest_sql.PAGE_LINKS,
    versions.dedup_first_wins: ingest_sql.FIRST_ARRIVALS,
    versions.ignored_corrections: ingest_sql.IGNORED_CORRECTIONS,
    adhoc.warehouse_sql: plans_sql.CATEGORY_REACH,
    dry_runs.etl_full_run: plans_sql.FULL_RUN_LOG,
    dry_runs.ingest_patients: plans_sql.PATIENTS_AFTER_LOAD,
    dry_runs.ingest_observations: plans_sql.OBSERVATIONS_AFTER_LOAD,
    dry_runs.ingest_medications: plans_sql.MEDICATIONS_AFTER_LOAD,
    dry_runs.ingest_encounters: plans_sql.ENCOUNTERS_AFTER_LOAD,
    dry_runs.etl_repeat_run: plans_sql.REPEATED_RUN_LOG,
    dry_runs.etl_capped_run: plans_sql.CAPPED_RUN_LOG,
    dry_runs.etl_then_lab_report: plans_sql.LAB_SUMMARY_AFTER_LOAD,
    dry_runs.validate_resources: plans_sql.RESOURCE_REJECTS,
    dry_runs.bundle_rejects: plans_sql.PAGE_REJECTS,
    dry_runs.backfill_daily_loads: plans_sql.DAILY_LOAD_COUNTS,
    export.export_report_csvs: plans_sql.EXPORTED_CELLS,
    audit.cleaning_change_audit: quality_sql.CLEANING_CHANGES,
    audit.load_reconciliation: quality_sql.LOAD_RECONCILIATION,
    dosage.implausible_doses: quality_sql.IMPLAUSIBLE_DOSES,
    duplicates.duplicate_patient_clusters: quality_sql.DUPLICATE_CLUSTERS,
    lab_values.reference_range_coverage: quality_sql.RANGE_COVERAGE,
    lab_values.lab_unit_conflicts: quality_sql.UNIT_CONFLICTS,
    lab_values.lab_value_outliers: quality_sql.VALUE_OUTLIERS,
    profiles.column_completeness: quality_sql.COLUMN_COMPLETENESS,
    profiles.orphan_patient_references: quality_sql.ORPHAN_REFERENCES,
    profiles.date_quality_profile: quality_sql.DATE_QUALITY,
    profiles.load_lag_by_month: quality_sql.LOAD_LAG,
    encounters.encounter_trends: reports_sql.ENCOUNTER_TRENDS,
    encounters.encounter_class_breakdown: reports_sql.ENCOUNTER_CLASS_BREAKDOWN,
    encounters.provider_workload: reports_sql.PROVIDER_WORKLOAD,
    lab_series.latest_lab_results: reports_sql.LATEST_LAB_RESULTS,
    lab_series.persistent_abnormal_results: reports_sql.ABNORMAL_STREAKS,
    lab_series.abnormal_result_followup: reports_sql.ABNORMAL_FOLLOWUPS,
    labs.lab_result_summary: reports_sql.LAB_SUMMARY,
    labs.abnormal_results: reports_sql.ABNORMAL_RESULTS,
    labs.top_lab_tests: reports_sql.TOP_LAB_TESTS,
    labs.abnormal_count: reports_sql.ABNORMAL_COUNT,
    labs.abnormal_rate_by_demographics: reports_sql.ABNORMAL_RATE_BY_DEMOGRAPHICS,
    labs.monthly_lab_trends: reports_sql.MONTHLY_LAB_TRENDS,
    medications.medication_summary: reports_sql.MEDICATION_SUMMARY,
    medications.top_medications: reports_sql.TOP_MEDICATIONS,
    medications.medication_status_totals: reports_sql.MEDICATION_STATUS_TOTALS,
    medications.polypharmacy_patients: reports_sql.POLYPHARMACY_PATIENTS,
    medications.medication_pairs: reports_sql.MEDICATION_PAIRS,
    medications.medication_dose_profile: reports_sql.DOSE_PROFILES,
    overview.warehouse_counts: reports_sql.TABLE_SIZES,
    patients.patient_summary: reports_sql.PATIENT_SUMMARY,
    patients.patient_timeline: reports_sql.PATIENT_TIMELINE,
    population.patient_demographics: reports_sql.GENDER_SHARES,
    population.age_distribution_in_reporting_year: reports_sql.AGE_BANDS,
    population.population_by_region: reports_sql.REGION_TOTALS,
    runs.run_history: reports_sql.RUN_HISTORY,
    runs.run_success_rate: reports_sql.RUN_SUCCESS_RATE,
    runs.run_failure_streaks: reports_sql.RUN_FAILURE_STREAKS,
    stays.encounter_length_of_stay: reports_sql.LENGTH_OF_STAY,
    stays.inpatient_readmissions: reports_sql.READMISSIONS,
    stays.care_episodes: reports_sql.CARE_EPISODES,
    stays.encounter_activity: reports_sql.ENCOUNTER_ACTIVITY,
    replays.stream_ingest: streaming_sql.INSERTED_RECORDS,
    replays.stream_abnormal_alerts: streaming_sql.ABNORMAL_ALERTS,
    replays.stream_lab_summary: streaming_sql.LAB_SUMMARY_OF_ALL_TESTS,
    replays.stream_encounter_trends: streaming_sql.ARRIVED_ENCOUNTER_TRENDS,
    replays.stream_run_health: streaming_sql.WEEKLY_RUN_HEALTH,
}

# Queries with a separate code path for skewed keys or a join side too large to broadcast.
SIZE_DEPENDENT_QUERIES = [
    dry_runs.etl_full_run,
    dry_runs.ingest_observations,
    versions.ignored_corrections,
    audit.load_reconciliation,
    dosage.implausible_doses,
    duplicates.duplicate_patient_clusters,
    lab_values.lab_value_outliers,
    lab_series.persistent_abnormal_results,
    lab_series.abnormal_result_followup,
    medications.medication_pairs,
    medications.medication_dose_profile,
    patients.patient_timeline,
    runs.run_failure_streaks,
    stays.encounter_length_of_stay,
    stays.inpatient_readmissions,
    stays.encounter_activity,
]

ORDERED_QUERIES = [
    population.patient_demographics,
    population.age_distribution_in_reporting_year,
    labs.lab_result_summary,
    labs.top_lab_tests,
    labs.abnormal_results,
    medications.medication_summary,
    medications.top_medications,
    encounters.encounter_trends,
    runs.run_history,
]


@pytest.mark.parametrize("snapshot", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_result_matches_sql(spark, request, query, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    assert_matches_sql(query(spark, snapshot_dir), REFERENCE_SQL[query], snapshot_dir)


def test_every_query_returns_rows_on_edge_case_tables(awkward):
    connection = connect_duckdb(awkward)
    assert [
        query.__name__
        for query, sql in REFERENCE_SQL.items()
        if not connection.sql(sql).fetchall()
    ] == []


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_large_data_code_paths_match_sql(spark, awkward, as_if_huge, query):
    assert_matches_sql(query(spark, awkward), REFERENCE_SQL[query], awkward)


@pytest.mark.parametrize("snapshot", ["sample", "awkward"])
def test_long_download_traces_match_sql(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    traces_df = downloads.trace_downloads(
        read_page_archive(spark, snapshot_dir), max_pages_in_one_row=3
    )
    assert_matches_sql(traces_df, ingest_sql.DOWNLOAD_TRACES, snapshot_dir)


@pytest.mark.parametrize("query", ORDERED_QUERIES)
def test_row_order_matches_sql(spark, sample, query):
    assert_matches_sql(query(spark, sample), REFERENCE_SQL[query], sample, ordered=True)


@pytest.mark.parametrize("snapshot", ["sample", "awkward", "empty"])
def test_entries_match_sql_as_json_values(spark, request, snapshot):
    def normalize_rows(table: pa.Table) -> list[tuple]:
        return [
            (
                *columns,
                (
                    json.dumps(json.loads(text), sort_keys=True)
                    if text.startswith("{")
                    else "no object"
                ),
            )
            for *columns, text in arrow_to_tuples(table)
        ]

    snapshot_dir = request.getfixturevalue(snapshot)
    expected = pa.table(connect_duckdb(snapshot_dir).sql(ingest_sql.PAGE_ENTRIES))
    assert_same_rows(
        normalize_rows(dry_runs.bundle_entries(spark, snapshot_dir).toArrow()),
        normalize_rows(expected),
    )
