"""Tests for the ETL job under reruns, record limits, failures and interrupts. The malformed pages are synthetic."""

import gzip
import json
import signal
import threading
from datetime import datetime
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from chartmill.ingest.pages import explode_first_entries, explode_pages
from chartmill.ingest.validate import find_entry_rejects, find_rejects
from chartmill.plans.backfill import run_backfill
from chartmill.plans.dry_runs import bundle_entries, etl_full_run, ingest_observations
from chartmill.plans.duckdb_sql import OBSERVATIONS_AFTER_LOAD
from chartmill.plans.etl import load_landing, run_etl, stage_pages
from chartmill.plans.restore import restore_tables
from chartmill.schemas import ENCOUNTER, PATIENT
from chartmill.sources.landing import land_pages
from chartmill.sources.tables import ConcurrentWriteError, StagedRows, Table
from chartmill.sources.warehouse import LogEntry, Warehouse
from chartmill.streaming.replays import stream_ingest
from tests.building import (
    NOON,
    make_bundle,
    write_landing_page,
    make_table_df,
    write_snapshot,
)
from tests.clinic import write_clinic_pages
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

COUNT_COLUMNS = ("run_id", "records_extracted", "records_loaded", "record_count")


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landing"


def inject_write_fault(monkeypatch, table_name: str, fault) -> None:
    """Replace every write to the given table with a call to `fault(write, rows)`."""
    original_write = Table.write_files

    def write_with_fault(table: Table, rows, folder: str) -> None:
        if table.folder.endswith(table_name):
            fault(lambda df: original_write(table, df, folder), rows)
        else:
            original_write(table, rows, folder)

    monkeypatch.setattr(Table, "write_files", write_with_fault)


def fail_in_a_task(write, rows) -> None:
    write(rows.withColumn("patient_id", F.raise_error("disk is full").cast("string")))


def stop_after_writing(write, rows) -> None:
    write(rows)
    raise SystemExit


def interrupt_while_writing(write, rows) -> None:
    signal.pthread_kill(threading.main_thread().ident, signal.SIGUSR1)
    write(rows)


@pytest.fixture
def interruptible():
    """Make SIGUSR1 raise KeyboardInterrupt. Using SIGINT would cancel every job in the shared Spark session."""
    previous_handler = signal.signal(signal.SIGUSR1, signal.default_int_handler)
    yield
    signal.signal(signal.SIGUSR1, previous_handler)


def test_rerun_inserts_only_records_without_id(spark, landing, warehouse):
    write_landing_page(
        landing,
        "Patient",
        1,
        make_bundle({"id": "a", "gender": "first"}, {"id": ""}, {}),
    )
    write_landing_page(landing, "Encounter", 1, make_bundle({"id": ""}))
    first_run_df = run_etl(spark, str(landing), warehouse.folder, lambda: NOON)
    write_landing_page(
        landing, "Patient", 0, make_bundle({"id": "a", "gender": "corrected"})
    )
    rerun_df = run_etl(spark, str(landing), warehouse.folder)
    assert collect_rows(first_run_df, *COUNT_COLUMNS) == [
        (1, 3, 3, 3),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (4, 1, 1, 1),
    ]
    assert collect_rows(rerun_df, *COUNT_COLUMNS) == [
        (5, 4, 2, 5),
        (6, 0, 0, 0),
        (7, 0, 0, 0),
        (8, 1, 0, 1),
    ]
    assert collect_rows(
        warehouse.read("patients").filter("patient_id = 'a'"), "gender", "loaded_at"
    ) == [("first", NOON)]


def test_rejects_keep_raw_text_and_do_not_block_valid_records(landing, warehouse):
    write_landing_page(
        landing, "Patient", 1, '{"entry": [{"resource": {"id": "lost"}}, {"reso'
    )
    write_landing_page(
        landing,
        "Patient",
        2,
        make_bundle(
            {"name": {}},
            None,
            {"resourceType": "Group"},
            7,
            '{"id":"x"}',
            {"id": "kept"},
        ),
    )
    load_landing(str(landing), warehouse, kinds=[PATIENT])
    assert collect_rows(warehouse.read("patients"), "patient_id") == [("kept",)]
    assert_same_rows(
        collect_rows(
            warehouse.rejects.read(), "page_id", "entry_pos", "reason", "raw_text"
        ),
        [
            (
                1,
                None,
                "unreadable_page",
                '{"entry": [{"resource": {"id": "lost"}}, {"reso',
            ),
            (2, 0, "wrong_shape", '{"name":{}}'),
            (2, 2, "wrong_type", '{"resourceType":"Group"}'),
            (2, 3, "unreadable", "7"),
            (2, 4, "unreadable", r'"{\"id\":\"x\"}"'),
        ],
    )


@pytest.mark.parametrize("opening", ["{", " {", r"\n{", r"\u007b"])
def test_double_encoded_resource_is_rejected(landing, warehouse, opening):
    write_landing_page(
        landing,
        "Patient",
        1,
        make_bundle({"id": "kept"}, '<"id": "encoded"}').replace("<", opening),
    )
    load_landing(str(landing), warehouse, kinds=[PATIENT])
    assert collect_rows(warehouse.read("patients"), "patient_id") == [("kept",)]
    assert collect_rows(warehouse.rejects.read(), "entry_pos", "reason") == [
        (1, "unreadable")
    ]


def test_page_order_applies_across_single_and_packed_files(spark, landing, warehouse):
    write_landing_page(
        landing,
        "Patient",
        2,
        make_bundle({"id": "a", "gender": "single"}, {"id": "b", "gender": "single"}),
    )
    packed_pages = [
        {
            "page_id": page_id,
            "resource_type": "Patient",
            "body": make_bundle({"id": patient_id, "gender": "packed"}),
        }
        for page_id, patient_id in [(1, "a"), (3, "b")]
    ]
    land_pages(make_table_df(spark, "bundle_pages", packed_pages), str(landing))
    load_landing(str(landing), warehouse, kinds=[PATIENT])
    assert_same_rows(
        collect_rows(warehouse.read("patients"), "patient_id", "gender"),
        [("a", "packed"), ("b", "single")],
    )


def test_file_names_determine_page_order(landing, warehouse):
    (landing / "Patient").mkdir(parents=True)
    for name in (
        "2-001.json",
        "1-010.json",
        "1-009.json.gz",
        "0-001.json.tmp",
        "notes.json",
    ):
        body = make_bundle({"id": "a", "gender": name}).encode()
        (landing / "Patient" / name).write_bytes(
            gzip.compress(body) if name.endswith(".gz") else body
        )
    (result,) = load_landing(str(landing), warehouse, kinds=[PATIENT])
    assert result.entry.records_extracted == 3
    assert collect_rows(warehouse.read("patients"), "gender") == [("1-009.json.gz",)]


def test_every_landed_file_and_line_is_loaded_or_rejected(landing, warehouse):
    page = make_bundle({"id": "a"})
    invalid_lines = ["[]", "null", page, json.dumps({"page_id": 5, "body": page}) * 2]
    landed_files = {
        "page-1.json": page,
        "2.json": "",
        "sub folder/3 %.json": "",
        "notes.json": page,
        "4.JSON": make_bundle({}),
    }
    for name, text in {**landed_files, "part-0.json": "\n".join(invalid_lines)}.items():
        (landing / "Patient" / name).parent.mkdir(parents=True, exist_ok=True)
        (landing / "Patient" / name).write_text(text)
    load_landing(str(landing), warehouse, kinds=[PATIENT])
    assert_same_rows(
        collect_rows(warehouse.read("patients"), "patient_id"), [("a",), (None,)]
    )
    rejects = collect_rows(
        warehouse.rejects.read().filter("reason = 'unreadable_page'"),
        "page_id",
        "raw_text",
    )
    assert_same_rows(
        rejects,
        [(2, ""), (3, ""), (None, page), *((None, line) for line in invalid_lines)],
    )


def test_hidden_file_fails_load(landing, warehouse):
    write_landing_page(landing, "Patient", "_1", make_bundle({"id": "a"}))
    (result,) = load_landing(str(landing), warehouse, kinds=[PATIENT])
    assert "hidden file" in result.entry.status and result.entry.status.endswith(
        "_1.json"
    )


def test_25_mb_page_loads_completely(spark, tmp_path):
    body = make_bundle(*({"id": str(i), "note": "x" * 50_000} for i in range(500)))
    snapshot = write_snapshot(
        tmp_path,
        bundle_pages=[{"page_id": 1, "resource_type": "Patient", "body": body}],
    )
    assert (
        bundle_entries(spark, snapshot).count()
        == stream_ingest(spark, snapshot).count()
        == 500
    )
    assert collect_rows(etl_full_run(spark, snapshot), "records_loaded") == [
        (500,),
        (0,),
        (0,),
        (0,),
    ]


def test_fields_outside_schema_have_no_size_or_depth_limit(spark):
    values = ["[" * 1100 + "]" * 1100, "1" * 1200, '"' + "x" * 21_000_000 + '"']
    raw_df = make_table_df(
        spark,
        "patient_resources",
        [{"resource": f'{{"x": {value}, "id": "a"}}'} for value in values],
    )
    assert find_rejects(raw_df, PATIENT).count() == 0


@pytest.mark.parametrize(
    "ending",
    ['],"x":[1', '],"_ended":true} junk', '],"_values":[{}', ",{}", "]}", ',{"x":[1'],
)
def test_json_with_trailing_text_is_rejected(spark, ending):
    raw_df = make_table_df(
        spark, "patient_resources", [{"resource": '{"id":"a"}' + ending}]
    )
    assert collect_rows(find_rejects(raw_df, PATIENT), "reason") == [("unreadable",)]
    pages_df = make_table_df(
        spark,
        "bundle_pages",
        [{"resource_type": "Patient", "body": make_bundle({"id": "a"}) + ending}],
    )
    assert collect_rows(find_entry_rejects(explode_pages(pages_df)), "reason") == [
        ("unreadable_page",)
    ]


def test_page_id_overflow_fails_load(landing, warehouse):
    write_landing_page(landing, "Patient", 10**20, make_bundle({"id": "a"}))
    (result,) = load_landing(str(landing), warehouse, kinds=[PATIENT])
    assert f"too many digits in {10**20}.json" in result.entry.status


def test_truncated_line_in_packed_file_is_rejected(landing, warehouse):
    valid_line = json.dumps({"page_id": 1, "body": make_bundle({"id": "a"})})
    (landing / "Patient").mkdir(parents=True)
    (landing / "Patient" / "part-0.json").write_text(f"{valid_line}\n{valid_line[:40]}")
    load_landing(str(landing), warehouse, kinds=[PATIENT])
    assert collect_rows(warehouse.read("patients"), "patient_id") == [("a",)]
    assert collect_rows(warehouse.rejects.read(), "reason", "raw_text") == [
        ("unreadable_page", valid_line[:40])
    ]


@pytest.mark.parametrize(
    ("cap", "last_entry", "extracted", "loaded"),
    [(0, None, 0, 0), (3, (3, 0), 2, 1), (4, (3, 1), 3, 2), (9, (3, 2), 4, 3)],
)
def test_max_records_counts_entries_before_validation(
    landing, warehouse, cap, last_entry, extracted, loaded
):
    write_landing_page(
        landing, "Patient", 1, make_bundle({"id": "a"}, None, {"resourceType": "Group"})
    )
    write_landing_page(landing, "Patient", 2, "<html>")
    write_landing_page(
        landing, "Patient", 3, make_bundle({"id": "a"}, {"id": "b"}, {"id": "c"})
    )
    write_landing_page(landing, "Patient", 4, "<html>")
    (result,) = load_landing(str(landing), warehouse, max_records=cap, kinds=[PATIENT])
    assert result.last_entry == last_entry
    assert (result.entry.records_extracted, result.entry.records_loaded) == (
        extracted,
        loaded,
    )


def test_capped_run_skips_empty_pages_without_full_scan(spark):
    body = (
        F.when(F.col("id") < 10, make_bundle())
        .when(F.col("id") < 500, make_bundle({}))
        .otherwise(F.raise_error("too far"))
    )
    pages_df = (
        spark.range(1000)
        .select("id", F.lit("Patient"), body)
        .toDF("page_id", "resource_type", "body")
    )
    assert sorted(collect_rows(explode_first_entries(pages_df, 2), "page_id")) == [
        (10,),
        (11,),
    ]


def test_failed_resource_type_is_logged_and_others_load(
    spark, landing, warehouse, monkeypatch
):
    for resource_type in ("Patient", "MedicationRequest", "Encounter"):
        (landing / resource_type).mkdir(parents=True)
        (landing / resource_type / "1.json").write_text(
            make_bundle({"id": "a"}, "withheld")
        )
    inject_write_fault(monkeypatch, "medications", fail_in_a_task)
    summary_df = run_etl(spark, str(landing), warehouse.folder)
    assert collect_rows(summary_df, *COUNT_COLUMNS) == [
        (1, 1, 1, 1),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (4, 1, 1, 1),
    ]
    patients, observations, medications, encounters = (
        status for (status,) in collect_rows(summary_df, "status")
    )
    assert patients == encounters == "success"
    assert observations == f"failed: input folder {landing}/Observation does not exist"
    assert medications.startswith("failed: ") and "disk is full" in medications
    assert_same_rows(
        collect_rows(warehouse.rejects.read(), "resource_type"),
        [("Patient",), ("Encounter",)],
    )
    assert list(Path(warehouse.folder).glob("*/_staging*")) == []


@pytest.mark.usefixtures("interruptible")
@pytest.mark.parametrize("stop", [stop_after_writing, interrupt_while_writing])
def test_interrupted_run_leaves_no_partial_loads_and_can_be_rerun(
    spark, landing, warehouse, monkeypatch, stop
):
    with monkeypatch.context() as first_run_patch, pytest.raises(
        (SystemExit, KeyboardInterrupt)
    ):
        inject_write_fault(first_run_patch, "observations", stop)
        run_etl(spark, write_clinic_pages(landing), warehouse.folder)
    assert collect_rows(warehouse.read("run_log"), "run_id", "resource") == [
        (1, "patients")
    ]
    assert [
        warehouse.read(name).count()
        for name in ("patients", "observations", "encounters")
    ] == [5, 0, 0]
    rerun_df = run_etl(spark, str(landing), warehouse.folder)
    assert collect_rows(rerun_df, *COUNT_COLUMNS) == [
        (2, 6, 0, 5),
        (3, 5, 5, 5),
        (4, 5, 5, 5),
        (5, 5, 5, 5),
    ]


@pytest.mark.parametrize(
    ("stopped_before", "logged"), [("patients", []), ("run_log", [(1, "patients", 5)])]
)
def test_load_is_logged_if_and_only_if_committed(
    spark, landing, warehouse, monkeypatch, stopped_before, logged
):
    original_commit = StagedRows.commit

    def commit_or_exit(staged: StagedRows) -> None:
        if staged.table.folder.endswith(stopped_before):
            raise SystemExit
        original_commit(staged)

    with monkeypatch.context() as first_run_patch, pytest.raises(SystemExit):
        first_run_patch.setattr(StagedRows, "commit", commit_or_exit)
        load_landing(write_clinic_pages(landing), warehouse, kinds=[PATIENT])
    for _ in range(2):
        load_landing(str(landing), Warehouse(spark, warehouse.folder), kinds=[])
    assert (
        collect_rows(warehouse.read("run_log"), "run_id", "resource", "records_loaded")
        == logged
    )


def test_queued_resource_types_write_one_file_and_release_cache(
    spark, landing, warehouse
):
    for resource_type in ("Patient", "Observation", "MedicationRequest", "Encounter"):
        write_landing_page(
            landing,
            resource_type,
            1,
            make_bundle({}, *({"id": str(i % 50)} for i in range(80))),
        )
    spark.catalog.clearCache()
    results = load_landing(str(landing), warehouse)
    assert [
        (result.entry.records_extracted, result.entry.records_loaded)
        for result in results
    ] == [(81, 51)] * 4
    assert [
        len(warehouse.read(result.entry.resource).inputFiles())
        for result in results[1:]
    ] == [1, 1, 1]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_second_concurrent_load_fails_to_commit(spark, warehouse):
    pages_df = make_table_df(
        spark, "bundle_pages", [{"page_id": 1, "body": make_bundle({"id": "a"})}]
    )
    first_load, second_load = (
        stage_pages(pages_df, PATIENT, warehouse, NOON, tag)
        for tag in ("first", "second")
    )
    first_load.commit()
    with pytest.raises(ConcurrentWriteError):
        second_load.commit()
    assert warehouse.read("patients").count() == 1


def test_run_ids_are_sequential_across_writers(spark, warehouse):
    entry = LogEntry(NOON, "patients", 0, 0)
    writers = [warehouse, Warehouse(spark, warehouse.folder), warehouse]
    assert [list(writer.log([entry, entry])) for writer in writers] == [
        [1, 2],
        [3, 4],
        [5, 6],
    ]


def test_log_append_does_not_list_or_read_log(spark, warehouse, monkeypatch):
    entry = LogEntry(NOON, "patients", 0, 0)
    warehouse.log([entry])
    monkeypatch.delattr(Table, "loads")
    assert list(Warehouse(spark, warehouse.folder).log([entry])) == [2]


def test_cache_loss_and_task_retries_do_not_change_result(spark, awkward, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def simulate_executor_loss(write, rows) -> None:
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        write(rows.mapInArrow(fail_first_attempt, rows.schema))

    inject_write_fault(monkeypatch, "observations", simulate_executor_loss)
    assert_matches_sql(
        ingest_observations(spark, awkward), OBSERVATIONS_AFTER_LOAD, awkward
    )


def test_run_does_not_leak_cached_rdds(spark, landing, warehouse):
    initial_rdd_count = spark.sparkContext._jsc.getPersistentRDDs().size()
    run_etl(spark, write_clinic_pages(landing), warehouse.folder)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= initial_rdd_count


@pytest.fixture
def two_days(spark):
    """Return raw patients where ID 'a' has a record fetched on 2 May, then a late-arriving one fetched on 1 May."""
    arrivals = [
        (2, '{"id": "a", "gender": "second day"}'),
        (1, '{"id": "a", "gender": "first day"}'),
        (2, "{}"),
        (3, "{"),
    ]
    rows = [
        {
            "arrival_id": arrival_id,
            "fetched_at": datetime(2024, 5, day, 23, 30),
            "resource": text,
        }
        for arrival_id, (day, text) in enumerate(arrivals)
    ]
    return make_table_df(spark, "patient_resources", rows)


def test_backfill_deduplicates_by_earliest_fetch_date(warehouse, two_days):
    run_backfill({PATIENT: two_days}, warehouse)
    first_day = datetime(2024, 5, 1)
    second_day = datetime(2024, 5, 2)
    stored_rows = collect_rows(
        warehouse.read("patients"), "patient_id", "gender", "loaded_at"
    )
    assert_same_rows(
        stored_rows, [("a", "first day", first_day), (None, "unknown", second_day)]
    )
    assert sorted(collect_rows(warehouse.read("run_log"))) == [
        (1, first_day, "patients", 1, 1, "success"),
        (2, second_day, "patients", 2, 1, "success"),
    ]
    assert collect_rows(
        warehouse.rejects.read(), "arrival_id", "reason", "raw_text"
    ) == [(3, "unreadable", "{")]


def test_backfill_commits_other_resource_types_before_raising(
    warehouse, two_days, monkeypatch
):
    inject_write_fault(monkeypatch, "patients", fail_in_a_task)
    with pytest.raises(Exception, match="disk is full"):
        run_backfill({PATIENT: two_days, ENCOUNTER: two_days}, warehouse)
    assert [warehouse.read(name).count() for name in ("patients", "encounters")] == [
        0,
        2,
    ]
    assert collect_rows(
        warehouse.read("run_log").filter("status LIKE 'failed: %disk is full%'"),
        "resource",
    ) == [("patients",)]


def test_interrupted_backfill_logs_committed_loads(
    warehouse, two_days, monkeypatch, interruptible
):
    inject_write_fault(monkeypatch, "encounters", interrupt_while_writing)
    with pytest.raises(KeyboardInterrupt):
        run_backfill({PATIENT: two_days, ENCOUNTER: two_days}, warehouse)
    assert [
        warehouse.read(name).count() for name in ("patients", "encounters", "run_log")
    ] == [2, 0, 2]


def test_restore_does_not_overwrite_existing_table(awkward, warehouse):
    restore_tables(awkward, warehouse, ["run_log"])
    with pytest.raises(FileExistsError, match="run_log"):
        restore_tables(awkward, warehouse)
    assert warehouse.read("run_log").count() == 150
