"""Registry of the reports available from the CLI. Each takes a SparkSession and a data folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chartmill.ingest import clean, downloads, flatten, pages, versions
from chartmill.models import abnormal, forecast, readmission, segments
from chartmill.plans import dry_runs
from chartmill.quality import audit, dosage, duplicates, lab_values, labels, profiles
from chartmill.reports import (
    encounters,
    estimates,
    lab_series,
    labs,
    medications,
    overview,
    patients,
    population,
    runs,
    stays,
)
from chartmill.streaming import replays

Report = Callable[[SparkSession, str], DataFrame]

SECTIONS: dict[str, list[Report]] = {
    "Overview and population": [
        overview.warehouse_counts,
        population.patient_demographics,
        population.age_distribution,
        population.population_by_region,
        patients.patient_summary,
        patients.patient_timeline,
        estimates.approx_active_patients,
    ],
    "Lab results": [
        labs.lab_result_summary,
        labs.top_lab_tests,
        labs.abnormal_results,
        labs.abnormal_count,
        labs.monthly_lab_trends,
        labs.abnormal_rate_by_demographics,
        lab_series.latest_lab_results,
        lab_series.persistent_abnormal_results,
        lab_series.abnormal_result_followup,
        estimates.approx_patients_per_test,
        estimates.approx_lab_percentiles,
    ],
    "Medications": [
        medications.medication_summary,
        medications.top_medications,
        medications.medication_status_totals,
        medications.polypharmacy_patients,
        medications.medication_pairs,
        medications.medication_dose_profile,
        dosage.parse_dosage_instructions,
    ],
    "Encounters": [
        encounters.encounter_trends,
        encounters.encounter_class_breakdown,
        encounters.provider_workload,
        stays.encounter_length_of_stay,
        stays.inpatient_readmissions,
        stays.care_episodes,
        stays.encounter_activity,
    ],
    "Run log": [runs.run_history, runs.run_success_rate, runs.run_failure_streaks],
    "Data quality": [
        profiles.column_completeness,
        profiles.date_quality_profile,
        profiles.orphan_patient_references,
        profiles.load_lag_by_month,
        lab_values.reference_range_coverage,
        lab_values.lab_unit_conflicts,
        lab_values.lab_value_outliers,
        dosage.implausible_doses,
        labels.harmonize_test_names,
        labels.harmonized_lab_summary,
        duplicates.duplicate_patient_clusters,
    ],
    "Models": [
        abnormal.predict_abnormal_results,
        readmission.predict_readmission,
        segments.patient_segments,
        forecast.forecast_encounter_volume,
    ],
    "Raw input (needs a snapshot)": [
        pages.bundle_page_links,
        downloads.follow_page_links,
        dry_runs.bundle_entries,
        dry_runs.bundle_rejects,
        dry_runs.validate_resources,
        flatten.flatten_patients,
        flatten.flatten_observations,
        flatten.flatten_medications,
        flatten.flatten_encounters,
        clean.clean_patients,
        clean.clean_observations,
        clean.clean_medications,
        clean.clean_encounters,
        audit.cleaning_change_audit,
        audit.load_reconciliation,
        versions.dedup_first_wins,
        versions.ignored_corrections,
    ],
    "Dry runs and replays in scratch space (need a snapshot)": [
        dry_runs.etl_full_run,
        dry_runs.etl_capped_run,
        dry_runs.etl_repeat_run,
        dry_runs.etl_then_lab_report,
        dry_runs.ingest_patients,
        dry_runs.ingest_observations,
        dry_runs.ingest_medications,
        dry_runs.ingest_encounters,
        dry_runs.backfill_daily_loads,
        replays.stream_ingest,
        replays.stream_abnormal_alerts,
        replays.stream_encounter_trends,
        replays.stream_lab_summary,
        replays.stream_run_health,
    ],
}

REPORTS: dict[str, Report] = {
    report.__name__: report for section in SECTIONS.values() for report in section
}
