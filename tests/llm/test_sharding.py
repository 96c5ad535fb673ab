"""Tests for the slot-to-shard lookup table, shard assignment and sharded writes."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartmill.llm.queries import NUM_SHARDS, sharded_documents
from chartmill.llm.sharding import (
    assign_shards,
    build_slot_table,
    make_shard_names,
    write_shards,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    collect_and_check_passthrough,
    create_documents_df,
    make_edge_case_documents,
    with_clashing_columns,
)
from tests.test_query_plans import get_physical_plan


def test_slot_table_is_balanced_and_independent_of_shard_order():
    shards = make_shard_names(37)
    slot_counts = Counter(build_slot_table(shards, 1009))
    assert (
        set(slot_counts) == set(shards)
        and max(slot_counts.values()) - min(slot_counts.values()) == 1
    )
    assert build_slot_table(shards[::-1], 1009) == build_slot_table(shards, 1009)


def test_removing_a_shard_reassigns_few_other_slots():
    shards = make_shard_names(50)
    before = build_slot_table(shards)
    after = build_slot_table(shards[1:])
    assert sum(
        old not in (new, shards[0]) for old, new in zip(before, after, strict=True)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"),
    [([], 7), (["a", "a"], 7), (["a"], 9), (["a"], 1), (list("abc"), 2)],
)
def test_rejects_invalid_slot_table_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_assigns_edge_case_rows_to_shards_by_slot(spark):
    docs_df = with_clashing_columns(
        create_documents_df(spark, make_edge_case_documents()), "SHARD"
    )
    slot_table = build_slot_table(list("cab"), 101)
    assigned_rows = collect_and_check_passthrough(
        assign_shards(docs_df, list("cab"), 101), "doc_id", "text", "slot", "shard"
    )
    assert_same_rows([row[:2] for row in assigned_rows], make_edge_case_documents())
    assert all(shard == slot_table[slot] for *_, slot, shard in assigned_rows)
    assert len({slot for doc_id, _, slot, _ in assigned_rows if doc_id == 907}) == 1
    assert len({slot for doc_id, _, slot, _ in assigned_rows if doc_id is None}) == 2


@pytest.mark.parametrize("size", [0, 500])
def test_writes_each_document_exactly_once(spark, tmp_path, size):
    docs_df = create_documents_df(spark, [(doc_id, "é") for doc_id in range(size)])
    manifest = collect_rows(
        write_shards(docs_df, str(tmp_path / "shards"), make_shard_names(4), 101)
    )
    expected_df = (
        assign_shards(docs_df, make_shard_names(4), 101)
        .groupBy("shard")
        .agg(F.count("*"), 2 * F.count("*"))
    )
    assert_same_rows(manifest, collect_rows(expected_df))
    assert sum(n_docs for _, n_docs, _ in manifest) == size


def test_shard_assignment_uses_no_shuffle_or_python_udfs(spark, large_sample):
    sharded_df = sharded_documents(spark, large_sample)
    assert not any(
        node in get_physical_plan(sharded_df)
        for node in ("Exchange hash", "Python", "ExistingRDD")
    )
    sizes = [size for _, size in collect_rows(sharded_df.groupBy("shard").count())]
    assert len(sizes) == NUM_SHARDS and max(sizes) < 2 * sum(sizes) / NUM_SHARDS
