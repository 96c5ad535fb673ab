"""Tests for streaming queries across restarts, crashes and different micro-batch boundaries."""

import json
from functools import partial
from itertools import permutations

import pytest
from pyspark.errors import StreamingQueryException

from chartmill.plans.compaction import compact
from chartmill.plans.etl import load_landing
from chartmill.reports.labs import compute_lab_statistics
from chartmill.schemas import PATIENT
from chartmill.sources.tables import StagedRows, Table
from chartmill.sources.warehouse import LogEntry, Warehouse
from chartmill.streaming import duckdb_sql, replays
from chartmill.streaming.alerts import start_alerts
from chartmill.streaming.ingest import ingest_stream
from chartmill.streaming.inputs import stream_table
from chartmill.streaming.summaries import (
    start_encounter_trends,
    start_lab_summary,
    start_run_health,
)
from tests.building import (
    NOON,
    make_bundle,
    write_landing_page,
    session_settings,
    make_table_df,
)
from tests.clinic import make_glucose_observation
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


def crash_once_after(
    monkeypatch, target_class: type, method_name: str, should_crash=lambda _: True
) -> None:
    """Patch a method to raise once after completing, simulating a crash before the checkpoint is committed."""
    original = getattr(target_class, method_name)

    def call_then_crash(self, *args):
        original(self, *args)
        if should_crash(self):
            monkeypatch.setattr(target_class, method_name, original)
            raise OSError("power cut")

    monkeypatch.setattr(target_class, method_name, call_then_crash)


@pytest.fixture
def ingest(spark, tmp_path, warehouse):
    def run_ingest(checkpoint: str = "checkpoint", **options) -> list[str]:
        reopened_warehouse = Warehouse(spark, warehouse.folder)
        return ingest_stream(
            str(tmp_path / "landing"),
            reopened_warehouse,
            str(tmp_path / checkpoint),
            **options,
        )

    return run_ingest


def get_patient_load_log(warehouse: Warehouse) -> list[tuple]:
    log_df = warehouse.read("run_log").filter("resource = 'patients'").orderBy("run_id")
    return collect_rows(log_df, "records_extracted", "records_loaded", "status")


def test_restart_ingests_only_new_pages(tmp_path, warehouse, ingest):
    write_landing_page(
        tmp_path / "landing",
        "Patient",
        1,
        make_bundle({"id": "a", "gender": "first"}, {}, "withheld"),
    )
    assert ingest() == []
    write_landing_page(
        tmp_path / "landing", "Patient", 2, make_bundle({"id": "a", "gender": "second"})
    )
    write_landing_page(
        tmp_path / "landing", "Patient", 3, make_bundle({"id": "b", "gender": "third"})
    )
    assert ingest(max_files_per_batch=1) == ingest() == []
    stored_rows = collect_rows(warehouse.read("patients"), "patient_id", "gender")
    assert_same_rows(stored_rows, [("a", "first"), (None, "unknown"), ("b", "third")])
    assert_same_rows(
        get_patient_load_log(warehouse),
        [(2, 2, "success"), (1, 0, "success"), (1, 1, "success")],
    )
    assert warehouse.rejects.read().count() == 1


def test_streaming_mixed_files_one_at_a_time_matches_batch_load(
    spark, tmp_path, warehouse, ingest, monkeypatch
):
    def make_page(page_id: int) -> str:
        return make_bundle(
            *(
                {"id": patient_id, "gender": str(page_id)}
                for patient_id in (f"pair {page_id // 2}", "all")
            ),
            {},
        )

    landing_dir = tmp_path / "landing"
    for page_id in (7, 2):
        write_landing_page(landing_dir, "Patient", page_id, make_page(page_id))
    for part, page_ids in enumerate([(1, 4, 9), (8, 3), (5, 0, 6)]):
        lines = [
            json.dumps({"page_id": page_id, "body": make_page(page_id)})
            for page_id in page_ids
        ]
        (landing_dir / "Patient" / f"part-{part}.json").write_text("\n".join(lines))
    crash_once_after(
        monkeypatch, StagedRows, "commit", lambda staged: staged.tag.endswith("-0-1")
    )
    assert ingest(max_files_per_batch=1) == ["patients"]
    assert ingest() == []
    batch_warehouse = Warehouse(spark, str(tmp_path / "at once"))
    load_landing(str(landing_dir), batch_warehouse, kinds=[PATIENT])
    assert_same_rows(
        *(
            collect_rows(target.read("patients").drop("loaded_at"))
            for target in (warehouse, batch_warehouse)
        )
    )
    assert [
        extracted
        for extracted, _, status in get_patient_load_log(warehouse)
        if status == "success"
    ] == [6] * 5


def test_empty_file_is_rejected_once(tmp_path, warehouse, ingest):
    for page_id, body in enumerate(["", make_bundle({"id": "a"})]):
        write_landing_page(tmp_path / "landing", "Patient", page_id, body)
        assert ingest() == []
    assert collect_rows(warehouse.rejects.read(), "page_id", "reason", "raw_text") == [
        (0, "unreadable_page", "")
    ]


def test_batch_replay_after_crash_is_idempotent(
    tmp_path, warehouse, ingest, monkeypatch
):
    for resource_type in ("Patient", "Encounter"):
        write_landing_page(
            tmp_path / "landing",
            resource_type,
            1,
            make_bundle({"id": "a"}, {}, "withheld"),
        )
    crash_once_after(
        monkeypatch,
        StagedRows,
        "commit",
        lambda staged: staged.table.folder.endswith("patients"),
    )
    assert ingest() == ["patients"]
    assert warehouse.read("encounters").count() == 2
    assert ingest() == []
    assert [warehouse.read("patients").count(), warehouse.rejects.read().count()] == [
        2,
        2,
    ]
    assert get_patient_load_log(warehouse) == [
        (0, 0, "failed: power cut"),
        (2, 2, "success"),
    ]


def test_new_checkpoint_is_not_treated_as_replay(tmp_path, warehouse, ingest):
    write_landing_page(tmp_path / "landing", "Patient", 1, make_bundle({"id": "a"}))
    ingest("first checkpoint")
    write_landing_page(tmp_path / "landing", "Patient", 2, make_bundle({"id": "b"}))
    ingest("second checkpoint")
    assert_same_rows(
        collect_rows(warehouse.read("patients"), "patient_id"), [("a",), ("b",)]
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends raw resources keyed by arrival ID, runs a stream until idle and reads its output."""

    def run_stream(start_query, resources: dict[int, dict]):
        rows = [
            {"arrival_id": arrival_id, "resource": json.dumps(resource)}
            for arrival_id, resource in resources.items()
        ]
        input_df = make_table_df(spark, "observation_resources", rows)
        input_df.write.mode("append").parquet(str(tmp_path / "inbox"))
        stream_df = spark.readStream.schema(input_df.schema).parquet(
            str(tmp_path / "inbox")
        )
        report = start_query(
            stream_df,
            output=str(tmp_path / "output"),
            checkpoint=str(tmp_path / "checkpoint"),
        )
        report.query.awaitTermination()
        return report.published.read()

    return run_stream


@pytest.mark.parametrize("crash_after", ["seen", "alerts"])
def test_new_abnormal_results_alert_exactly_once(spark, feed, monkeypatch, crash_after):
    start_query = partial(
        start_alerts,
        known=make_table_df(spark, "observations", [{"observation_id": "stored"}]),
    )
    crash_once_after(
        monkeypatch,
        StagedRows,
        "commit",
        lambda staged: staged.table.folder.endswith(crash_after),
    )
    with pytest.raises(StreamingQueryException, match="power cut"):
        feed(
            start_query,
            {
                1: make_glucose_observation(5, high=9, id="normal"),
                2: make_glucose_observation(1, low=5),
                3: make_glucose_observation(1, low=5, id="stored"),
            },
        )
    alerts_df = feed(
        start_query,
        {
            2: make_glucose_observation(1, low=5),
            4: make_glucose_observation(99, high=9, id="normal"),
            5: make_glucose_observation(99, high=9, id="new"),
        },
    )
    assert_same_rows(
        collect_rows(alerts_df, "arrival_id", "direction"), [(2, "low"), (5, "high")]
    )


@pytest.mark.parametrize("crash_after", [(StagedRows, "commit"), (Table, "rewrite")])
def test_encounters_are_counted_exactly_once_after_crash(
    feed, monkeypatch, crash_after
):
    january, february = (
        {"class": {"code": "IMP"}, "period": {"start": day}}
        for day in ("2024-01-09", "2024-02-09")
    )
    assert collect_rows(feed(start_encounter_trends, {1: {"id": "a", **january}})) == [
        ("2024-01", 1, 0, 1, 0)
    ]
    crash_once_after(monkeypatch, *crash_after)
    with pytest.raises(StreamingQueryException, match="power cut"):
        feed(start_encounter_trends, {2: january})
    assert collect_rows(feed(start_encounter_trends, {3: {"id": "a", **february}})) == [
        ("2024-01", 2, 0, 2, 0)
    ]


def test_lab_summary_stays_consistent_with_warehouse_after_crash(
    spark, tmp_path, warehouse, monkeypatch
):
    table = warehouse.table("observations")
    checkpoint = str(tmp_path / "checkpoint")

    def append_and_refresh(value: float):
        table.append(
            make_table_df(
                spark,
                "observations",
                [{"display": "Pulse", "value": value, "reference_high": 90}],
            )
        )
        report = start_lab_summary(
            stream_table(table, checkpoint), str(tmp_path / "output"), checkpoint
        )
        report.query.awaitTermination()
        return collect_rows(report.published.read())

    assert append_and_refresh(60) == [("Pulse", 1, 60, 60, 60, None, 0, 0)]
    crash_once_after(monkeypatch, Table, "rewrite")
    with pytest.raises(StreamingQueryException, match="power cut"):
        append_and_refresh(100)
    assert (
        append_and_refresh(71)
        == collect_rows(compute_lab_statistics(table.read()))
        == [("Pulse", 3, 77, 60, 100, None, 1, 33.3)]
    )


def test_streaming_mean_is_exact_for_any_arrival_order(spark):
    orderings = list(permutations([1e17, 3.0, -1e17]))
    rows = [
        {"display": str(ordering), "value": value, "reference_low": arrival_index}
        for ordering in orderings
        for arrival_index, value in enumerate(ordering)
    ]
    summary_df = replays.replay(
        make_table_df(spark, "observations", rows),
        "reference_low",
        start_lab_summary,
        parts=3,
    )
    assert collect_rows(summary_df, "avg_value") == [(1.0,)] * len(orderings)


def test_streams_do_not_double_count_rows_after_compaction(tmp_path, warehouse):
    def count_streamed_runs(stream_name: str) -> int:
        checkpoint = str(tmp_path / stream_name / "checkpoint")
        stream_df = stream_table(warehouse.table("run_log"), checkpoint)
        report = start_run_health(
            stream_df, str(tmp_path / stream_name / "output"), checkpoint
        )
        report.query.awaitTermination()
        return report.published.read().first().total_runs

    entry = LogEntry(NOON, "patients", 1, 1)
    warehouse.log([entry] * 2000)
    warehouse.log([entry])
    assert count_streamed_runs("started early") == 2001
    warehouse.log([entry])
    assert (
        compact(warehouse.table("run_log"), target_file_bytes=10_000).files_after == 2
    )
    warehouse.log([entry])
    assert (
        count_streamed_runs("started early")
        == count_streamed_runs("started late")
        == 2003
    )


def test_streaming_report_caps_state_partitions_without_changing_session_conf(
    spark, tmp_path, warehouse, monkeypatch
):
    run_log = warehouse.table("run_log")
    checkpoint = str(tmp_path / "checkpoint")
    warehouse.log([LogEntry(NOON, "patients", 1, 1)])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        with monkeypatch.context() as startup_patch:
            startup_patch.setattr(spark.conf, "set", None)
            report = start_run_health(
                stream_table(run_log, checkpoint), str(tmp_path / "output"), checkpoint
            )
        report.query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    assert report.query.lastProgress.stateOperators[0].numShufflePartitions <= 64
    assert collect_rows(report.published.read(), "resource", "success_rate") == [
        ("patients", 100)
    ]


@pytest.mark.parametrize(
    ("replay", "sql"),
    [
        pytest.param(replays.stream_ingest, duckdb_sql.INSERTED_RECORDS, id="ingest"),
        pytest.param(
            replays.stream_abnormal_alerts, duckdb_sql.ABNORMAL_ALERTS, id="alerts"
        ),
        pytest.param(
            replays.stream_encounter_trends,
            duckdb_sql.ARRIVED_ENCOUNTER_TRENDS,
            id="encounters",
        ),
        pytest.param(
            replays.stream_lab_summary, duckdb_sql.LAB_SUMMARY_OF_ALL_TESTS, id="labs"
        ),
    ],
)
def test_results_are_independent_of_micro_batch_boundaries(spark, awkward, replay, sql):
    assert_matches_sql(replay(spark, awkward, parts=4), sql, awkward)
