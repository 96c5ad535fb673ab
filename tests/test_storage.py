"""Tests for tables, compaction, CSV I/O and checkpoint storage."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chartmill.plans.compaction import compact, auto_compact
from chartmill.sources import files
from chartmill.sources.csv_files import read_csv, write_csv
from chartmill.sources.datasets import read_table
from chartmill.sources.scratch import materialize, get_checkpoint_root
from chartmill.sources.tables import ConcurrentWriteError, Table
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table"), {"id": "bigint", "note": "string"})


def ids(table: Table) -> list[int]:
    return sorted(row_id for row_id, _ in collect_rows(table.read()))


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("id", "bigint"), ("note", "string")]
    assert ids(table) == []


def test_missing_data_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "misspelled"), "patients")


def test_staged_rows_are_invisible_until_committed(spark, table):
    table.stage(spark.range(5), "abandoned")
    staged = table.stage(spark.range(2), "finished")
    assert ids(table) == []
    staged.commit()
    staged.discard()
    assert ids(table) == [0, 1]


def test_tagged_append_is_idempotent_across_rewrite(spark, table):
    table.append(spark.range(2), "batch")
    table.rewrite(table.read())
    assert table.append(spark.range(7), "batch").count() == 2
    assert ids(table) == [0, 1]


def test_reads_before_and_after_append_keep_separate_snapshots_in_one_query(
    spark, table
):
    table.append(spark.range(1))
    before_df = table.read()
    table.append(spark.range(2))
    assert collect_rows(
        before_df.agg(F.count("*")).union(table.read().agg(F.count("*")))
    ) == [(1,), (3,)]


def test_latest_version_is_readable_as_plain_parquet(spark, table):
    table.append(spark.range(1))
    table.append(spark.range(2))
    assert spark.read.parquet(table.versions()[-1]).count() == 3


def test_retention_deletes_only_versions_written_by_same_instance(spark, table):
    table.rewrite(spark.range(1))
    reopened_table = Table(spark, table.folder, table.columns, editions_kept=2)
    for row_count in (2, 3, 4):
        reopened_table.rewrite(spark.range(row_count))
    assert [Path(version).name for version in table.versions()] == [
        "v00000001",
        "v00000003",
        "v00000004",
    ]
    assert ids(table) == [0, 1, 2, 3]


@pytest.fixture
def fragmented(spark, table) -> Table:
    for _ in range(4):
        table.append(spark.range(3, numPartitions=3))
    return table


def test_compaction_preserves_rows_and_is_idempotent(fragmented):
    old_loads = fragmented.loads()
    result = compact(fragmented)
    assert (result.files_before, result.files_after, result.superseded) == (
        12,
        1,
        old_loads,
    )
    rerun_result = compact(fragmented)
    assert (
        rerun_result.files_before,
        rerun_result.files_after,
        rerun_result.superseded,
    ) == (1, 1, old_loads)
    assert ids(fragmented) == sorted([0, 1, 2] * 4)


def test_compaction_uses_target_file_size(fragmented):
    total_bytes = sum(
        path.stat().st_size for path in Path(fragmented.folder).rglob("*.parquet")
    )
    assert compact(fragmented, target_file_bytes=total_bytes // 3 + 1).files_after == 3


def test_compaction_does_not_rewrite_large_files(spark, fragmented):
    large_files = fragmented.append(spark.range(10, 9000, numPartitions=1)).inputFiles()
    for iteration in range(2):
        fragmented.append(spark.range(3, 4, numPartitions=1))
        result = compact(fragmented, target_file_bytes=20_000)
        assert result.files_after == 2 and set(large_files) < set(
            fragmented.read().inputFiles()
        )
        assert len(result.superseded) == 5 + 2 * iteration
    assert ids(fragmented) == sorted([0, 1, 2] * 4 + [3, 3, *range(10, 9000)])


def test_auto_compact_merges_accumulated_small_loads(spark, table):
    max_load_count = 0
    for row_id in range(30):
        auto_compact(table)
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))
        max_load_count = max(max_load_count, len(table.loads()))
    assert max_load_count == 24 and ids(table) == list(range(30))


def test_files_are_sorted_by_key(spark, table):
    keyed_table = Table(spark, table.folder, table.columns, key="id")
    assert collect_rows(
        keyed_table.append(spark.range(3, 0, -1, numPartitions=1)), "id"
    ) == [(1,), (2,), (3,)]


def test_interrupted_compaction_leaves_table_unchanged(fragmented, monkeypatch):
    def simulate_crash(*_):
        raise SystemExit

    monkeypatch.setattr(files, "rename", simulate_crash)
    monkeypatch.setattr(files.OwnFolder, "remove", lambda _: None)
    with pytest.raises(SystemExit):
        compact(fragmented)
    assert ids(fragmented) == sorted([0, 1, 2] * 4)


def test_compaction_aborts_on_concurrent_commit(spark, fragmented, monkeypatch):
    concurrent_load = fragmented.stage(spark.range(7, 8), "late")
    write_files = fragmented.write_files

    def write_with_concurrent_commit(df, path: str) -> None:
        write_files(df, path)
        concurrent_load.commit()

    monkeypatch.setattr(fragmented, "write_files", write_with_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        compact(fragmented)
    assert ids(fragmented) == sorted([0, 1, 2] * 4 + [7])


def test_csv_text_round_trips_through_python_and_spark_readers(spark, tmp_path):
    line_breaks = ["one\ntwo", "one\r\ntwo", "one\rtwo"]
    texts = [
        "a,b",
        'say "hi"',
        '"',
        *line_breaks,
        " padded\t",
        " ",
        "#1",
        "back\\slash\\",
        "µ李😀",
        "",
        None,
    ]
    report_df = make_df(
        spark,
        "text string, place bigint",
        [(text, position) for position, text in enumerate(texts, 1)],
    )
    write_csv(report_df.repartition(4), [F.asc("place")], str(tmp_path), "report.csv")
    with open(tmp_path / "report.csv", encoding="utf-8", newline="") as csv_file:
        assert [record[0] for record in csv.reader(csv_file)] == [
            "text",
            *(text or "" for text in texts),
        ]
    actual_df = read_csv(spark, str(tmp_path / "report.csv"), report_df.schema)
    assert_same_rows(
        collect_rows(actual_df),
        [(text or None, position, position) for position, text in enumerate(texts, 1)],
    )


def test_repeated_export_overwrites_only_target_file(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    write_csv(spark.range(3), [F.asc("id")], str(tmp_path), "report.csv")
    write_csv(spark.range(0), [F.asc("id")], str(tmp_path), "report.csv")
    assert {path.name: path.read_text() for path in tmp_path.glob("[!.]*")} == {
        "notes.txt": "mine",
        "report.csv": "id\n",
    }


def make_stub_session(master: str, settings: dict):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_cluster_requires_shared_checkpoint_directory():
    assert (
        get_checkpoint_root(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_checkpoint_root(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_stub_session("yarn", {}))


def test_materialize_writes_to_checkpoint_root(spark):
    materialized_df = materialize(spark.range(3, numPartitions=1))
    assert [
        get_checkpoint_root(spark) in path for path in materialized_df.inputFiles()
    ] == [True]
