"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql import DataFrame

from chartmill.ingest.clean import clean_observations
from chartmill.operators import prefilter
from chartmill.reports import (
    encounters,
    lab_series,
    labs,
    medications,
    overview,
    patients,
    runs,
)
from chartmill.session import BROADCAST_THRESHOLD_BYTES_CONF
from chartmill.sources.datasets import read_table
from chartmill.sources.scratch import materialize
from tests.building import session_settings


def get_physical_plan(df: DataFrame) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(df: DataFrame) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    ]


@pytest.mark.parametrize(
    ("report", "scans"),
    [
        (medications.medication_summary, [{"status", "medication_name"}]),
        (encounters.encounter_trends, [{"class", "start_date"}]),
        (
            labs.lab_result_summary,
            [{"display", "unit", "value", "reference_low", "reference_high"}],
        ),
        (overview.warehouse_counts, [set()] * 4),
    ],
)
def test_reports_prune_unused_columns(spark, sample, report, scans):
    assert get_scanned_columns(report(spark, sample)) == scans


@pytest.mark.parametrize(
    ("report", "shuffles"),
    [
        (labs.lab_result_summary, 2),
        (medications.medication_summary, 1),
        (encounters.encounter_trends, 1),
        (runs.run_history, 0),
    ],
)
def test_top_n_reports_avoid_global_sort(spark, sample, report, shuffles):
    plan = get_physical_plan(report(spark, sample))
    assert "TakeOrderedAndProject" in plan and plan.count("Exchange") == shuffles


def test_is_abnormal_filter_is_pushed_down_to_warehouse_scan(spark, sample, warehouse):
    warehouse.table("observations").append(read_table(spark, sample, "observations"))
    assert "EqualTo(is_abnormal,true)" in get_physical_plan(
        labs.abnormal_results(spark, warehouse.folder)
    )


def test_value_filter_is_pushed_down_to_snapshot_scan(spark, sample):
    assert "PushedFilters: [IsNotNull(value)" in get_physical_plan(
        labs.abnormal_results(spark, sample)
    )


def test_json_is_parsed_once_despite_downstream_filters(spark, sample):
    plan = get_physical_plan(
        clean_observations(spark, sample)
        .filter("is_abnormal")
        .filter("patient_id IS NOT NULL")
    )
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


def test_latest_results_apply_window_group_limit_before_shuffle(spark, sample):
    plan = get_physical_plan(lab_series.latest_lab_results(spark, sample))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* 2, Partial", plan
    )


def test_patient_summary_shuffles_each_side_once(spark, sample, as_if_huge):
    assert (
        get_physical_plan(patients.patient_summary(spark, sample)).count("Exchange")
        == 2
    )


@pytest.mark.parametrize(
    ("batch_rows", "turns", "pushed"),
    [(3, 0, "EqualTo"), (500, 0, ""), (1500, 3, "Than")],
)
def test_existing_ids_are_not_shuffled_at_any_batch_size(
    spark, sample, monkeypatch, batch_rows, turns, pushed
):
    existing_df = read_table(spark, sample, "observations").select("observation_id")
    batch_df = spark.range(batch_rows).selectExpr("concat('o-', id) AS observation_id")
    plans = []
    monkeypatch.setattr(
        prefilter,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    with session_settings(
        spark,
        {
            BROADCAST_THRESHOLD_BYTES_CONF: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        prefilter_plan = get_physical_plan(
            prefilter.prefilter_by_keys(
                existing_df, batch_df, batch_rows, "observation_id"
            )
        )
    assert len(plans) == turns
    for plan in plans or [prefilter_plan]:
        above_scan, scan = plan.split("FileScan")
        assert "Exchange" not in above_scan and re.search(
            rf"PushedFilters: \[[^]]*{pushed}", scan
        )
