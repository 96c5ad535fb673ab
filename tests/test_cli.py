"""Tests for the command-line interface."""

import pytest

from chartmill import catalog
from chartmill.cli import main
from tests.clinic import write_clinic_pages


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, exit_code: int = 0) -> str:
        assert main([str(arg) for arg in args]) == exit_code
        return capsys.readouterr().out

    return run_cli


def test_daily_workflow_commands(spark, tmp_path, run):
    landing = write_clinic_pages(tmp_path / "landing")
    warehouse = tmp_path / "warehouse"
    assert run("load", landing, warehouse, "--max-records", 1).count("success") == 4
    run("stream", landing, warehouse, tmp_path / "checkpoint")
    assert "1 after" in run("compact", warehouse, "observations")
    assert "91.83" in run("report", warehouse, "lab_result_summary")
    assert "lab_results.csv" in run("export", warehouse, tmp_path / "csv")
    run("sql", warehouse, "SELECT * FROM patients", "--output", tmp_path / "answer")
    assert spark.read.parquet(str(tmp_path / "answer")).count() == 5


def test_restore_and_backfill_from_snapshot(tmp_path, awkward, run):
    run("restore", awkward, tmp_path / "warehouse")
    assert run("backfill", awkward, tmp_path / "warehouse").count("2024-01-05") == 4
    assert "wrong_shape" in run(
        "sql", tmp_path / "warehouse", "SELECT DISTINCT reason FROM rejects"
    )


def test_streaming_reports(tmp_path, awkward, run):
    def run_stream(command: str, *sources) -> str:
        return run(
            command,
            *sources,
            tmp_path / command / "output",
            tmp_path / command / "checkpoint",
        )

    run("restore", awkward, tmp_path / "warehouse")
    assert "/min" in run_stream("watch-labs", tmp_path / "warehouse")
    assert "2024-01-08" in run_stream("watch-runs", tmp_path / "warehouse")
    assert "2024-03" in run_stream(
        "watch-encounters", f"{awkward}/encounter_resources.parquet"
    )
    assert "heavy" in run_stream(
        "alert", f"{awkward}/observation_resources.parquet", awkward
    )


def test_failed_load_sets_exit_code(tmp_path, run):
    assert "does not exist" in run(
        "load", tmp_path / "nowhere", tmp_path / "warehouse", exit_code=1
    )
    run(
        "stream",
        tmp_path / "nowhere",
        tmp_path / "warehouse",
        tmp_path / "checkpoint",
        exit_code=1,
    )


def test_reports_accept_parameters(awkward, run):
    assert run("report", awkward, "run_history", "limit=3").count("|2024-") == 3
    assert (
        run("report", awkward, "run_history", "limit=none", "--rows", 999).count(
            "|2024-"
        )
        == 150
    )
    assert (
        run(
            "report", awkward, "forecast_encounter_volume", "first_month=2030-02-01"
        ).count("2030-07")
        == 3
    )


def test_every_report_is_listed(run):
    assert set(catalog.REPORTS) <= set(run("reports").split())
