"""End-to-end tests on a small clinic dataset, from landed pages to the main reports, against hand-computed rows."""

from pathlib import Path

import pytest

from chartmill.plans.etl import run_etl
from chartmill.plans.export import export_reports
from chartmill.reports import encounters, labs, medications, overview, population, runs
from chartmill.sources.datasets import read_table
from tests.building import NOON
from tests.clinic import write_clinic_pages
from tests.comparing import collect_rows

TABLES = ["patients", "observations", "medications", "encounters"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    warehouse = str(tmp_path_factory.mktemp("warehouse"))
    run_etl(
        spark,
        write_clinic_pages(tmp_path_factory.mktemp("landing")),
        warehouse,
        clock=lambda: NOON,
    )
    return warehouse


@pytest.mark.parametrize(
    ("table", "first_row"),
    {
        "patients": (
            "p1",
            "José Luis Ruiz",
            "male",
            "1990-12-31",
            "Austin",
            "TX",
            "US",
            "Married",
            "Spanish",
        ),
        "observations": (
            "o1",
            "p1",
            "final",
            "laboratory",
            "glu",
            "Glucose",
            110,
            "mg/dL",
            70,
            100,
            True,
            "2024-03-05",
        ),
        "medications": (
            "m1",
            "p1",
            "active",
            "order",
            "met",
            "Metformin",
            "2024-01-02",
            500,
            "mg",
            "oral",
            "twice daily",
        ),
        "encounters": (
            "e1",
            "p1",
            "finished",
            "AMB",
            "Check-up",
            "2024-01-31",
            "2024-02-01",
            "Dr Example",
            "Cough",
            "Clinic A",
        ),
    }.items(),
)
def test_fields_map_to_expected_columns(spark, folder, table, first_row):
    assert min(collect_rows(read_table(spark, folder, table))) == (*first_row, NOON)


@pytest.mark.parametrize(
    ("table", "column", "values"),
    [
        (
            "patients",
            "full_name",
            ["José Luis Ruiz", "Unknown", "李", "Ana", "Unknown"],
        ),
        ("observations", "patient_id", ["p1", None, "orphan", "urn:uuid:abc", None]),
        ("observations", "value", [110, 100, 65.5, 5.5, None]),
        (
            "medications",
            "status",
            ["active", "completed", "stopped", "cancelled", "unknown"],
        ),
        ("encounters", "class", ["AMB", "IMP", "emer", "EMER", "unknown"]),
    ],
)
def test_handles_missing_and_malformed_values(spark, folder, table, column, values):
    assert [
        row[column] for row in sorted(read_table(spark, folder, table).collect())
    ] == values


@pytest.mark.parametrize(
    ("report", "expected"),
    {
        overview.warehouse_counts: [(table, 5) for table in TABLES],
        population.patient_demographics: [
            ("female", 3, 60.0),
            ("male", 1, 20.0),
            ("unknown", 1, 20.0),
        ],
        population.age_distribution_in_reporting_year: [
            (band, 1) for band in ("18-35", "36-55", "Over 55", "Under 18", "Unknown")
        ],
        labs.lab_result_summary: [
            ("Glucose", 3, 91.83, 65.5, 110.0, "mg/dL", 2, 66.7),
            ("Glucose", 1, 5.5, 5.5, 5.5, "mmol/L", 0, 0.0),
        ],
        labs.abnormal_results: [
            ("o1", "p1", "Glucose", 110, "mg/dL", 70, 100, "2024-03-05"),
            ("o3", "orphan", "Glucose", 65.5, "mg/dL", 70, None, None),
        ],
        labs.abnormal_count: [(2,)],
        medications.medication_summary: [
            ("Metformin", 3, 1, 0, 1),
            ("Aspirin", 1, 0, 1, 0),
        ],
        medications.medication_status_totals: [
            ("Active", 1),
            ("Cancelled", 1),
            ("Completed", 1),
        ],
        encounters.encounter_trends: [
            ("2024-02", 2, 0, 1, 0),
            ("2024-01", 1, 1, 0, 0),
            ("2023", 1, 0, 0, 1),
        ],
        runs.run_history: [
            (NOON, table, 6 if table == "patients" else 5, 5, "success")
            for table in reversed(TABLES)
        ],
        runs.run_success_rate: [(4, 4, 100.0)],
    }.items(),
)
def test_report(spark, folder, report, expected):
    assert collect_rows(report(spark, folder)) == expected


def test_exported_files(spark, folder, tmp_path):
    export_reports(spark, folder, str(tmp_path))
    assert {path.name: path.read_text() for path in Path(tmp_path).glob("[!.]*")} == {
        "patient_demographics.csv": "gender,total_patients,percentage\nfemale,3,60.0\nmale,1,20.0\nunknown,1,20.0\n",
        "lab_results.csv": "test_name,total_results,avg_value,min_value,max_value,unit,abnormal_count,abnormal_rate\n"
        "Glucose,3,91.83,65.5,110.0,mg/dL,2,66.7\nGlucose,1,5.5,5.5,5.5,mmol/L,0,0.0\n",
        "medication_summary.csv": "medication_name,total_prescriptions,active,cancelled,completed\n"
        "Metformin,3,1,0,1\nAspirin,1,0,1,0\n",
        "encounter_trends.csv": "month,total_encounters,ambulatory,inpatient,emergency\n"
        "2024-02,2,0,1,0\n2024-01,1,1,0,0\n2023,1,0,0,1\n",
    }
