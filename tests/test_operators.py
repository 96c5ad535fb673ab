"""Test the generic operators against brute-force results on both the default and skew-handling code paths."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, groupby
from math import ceil
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from chartmill.operators.chains import find_reachable_nodes
from chartmill.operators.components import connected_components
from chartmill.operators.cooccurrence import count_cooccurrences
from chartmill.operators.dedup import deduplicate_records, get_new_records
from chartmill.operators.history import find_streaks, with_history, with_next_event
from chartmill.operators.periods import merge_periods, sum_within_periods
from chartmill.operators.prefilter import prefilter_by_keys
from chartmill.operators.quantiles import compute_weighted_mode, compute_summary_stats
from chartmill.operators.skew import LookupTable, find_skewed_keys, salted_join
from chartmill.session import BROADCAST_THRESHOLD_BYTES_CONF
from tests.building import make_df, session_settings
from tests.comparing import assert_same_rows, collect_rows

SKEWED_KEYS = ["heavy"] * 12 + ["", *"abcdefghijklmnopqrstuvw"]


@pytest.fixture
def random() -> Random:
    return Random(1)


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


def group_by_key(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def test_skewed_keys_are_detected_only_above_threshold(spark, as_if_huge):
    df = make_df(
        spark, "key string", [("big",)] * 30 + [(None,)] * 30 + [("small",)] * 12
    )
    skewed_keys = find_skewed_keys(df, ["key"])
    assert set(collect_rows(df.filter(skewed_keys.is_heavy))) == {("big",), (None,)}
    assert find_skewed_keys(df.filter("key = 'small'"), ["key"]) is None


def test_with_history_matches_sequential_scan_per_key(spark, random, either_size):
    rows = [
        (
            random.choice([*SKEWED_KEYS, None, None, None]),
            position,
            random.choice([None] * 20 + [1, 5]),
        )
        for position in range(400)
    ]
    amount = F.col("amount")
    actual_df = with_history(
        make_df(
            spark,
            "key string, place bigint, amount bigint",
            random.sample(rows, len(rows)),
        ),
        ["key"],
        ["place"],
        totals={"total": amount},
        latest={"latest": amount},
        overall={"size": F.lit(1)},
    )
    expected = []
    for key, group_rows in group_by_key(rows).items():
        total, latest = 0, None
        for position, value in group_rows:
            expected.append((key, position, value, total, latest, len(group_rows)))
            total = total + (value or 0)
            latest = value or latest
    assert_same_rows(collect_rows(actual_df), expected)


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_rows(
            df.select(F.spark_partition_id(), "measure")
        )
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def one_key(spark, as_if_huge):
    """Return a DataFrame of 4,000 identical rows in 40 partitions."""
    return spark.range(4000, numPartitions=40).selectExpr(
        "id < 0 AS key", "id div 4000 AS place"
    )


def test_with_history_distributes_identical_rows_across_partitions(one_key):
    numbered_df = with_history(
        one_key, ["key"], ["place"], totals={"measure": F.lit(1)}
    )
    assert sorted(collect_rows(numbered_df, "measure")) == [(i,) for i in range(4000)]
    assert largest_task_share(numbered_df) < 0.1


def test_salted_join_distributes_identical_rows_across_partitions(spark, one_key):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        joined_df = salted_join(
            one_key,
            make_df(spark, "key boolean, measure bigint", [(False, 1)]),
            ["key"],
        )
        assert joined_df.count() == 4000
        assert largest_task_share(joined_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_is_null_safe_and_preserves_duplicates(
    spark, random, either_size, how
):
    facts = [(random.choice([*SKEWED_KEYS, None]),) for _ in range(200)]
    labels = {"heavy": 1, None: 2, "": 3, "unused": 4}
    lookup = LookupTable(
        make_df(spark, "key string, label bigint", list(labels.items())), ["key"]
    )
    expected = [
        (key, labels.get(key)) for (key,) in facts if how == "left" or key in labels
    ]
    assert_same_rows(
        collect_rows(lookup.join(make_df(spark, "key string", facts), how)), expected
    )


def test_next_event_is_strictly_later_and_breaks_ties_by_smallest_value(
    spark, random, either_size
):
    rows = [(random.choice(SKEWED_KEYS), day(random.randrange(30))) for _ in range(200)]
    events = [
        (random.choice(SKEWED_KEYS), day(random.randrange(25)), random.choice("xyz"))
        for _ in range(60)
    ]
    actual_df = with_next_event(
        make_df(spark, "key string, day date", rows),
        make_df(spark, "key string, day date, name string", events),
        "key",
        "day",
    )
    expected = [
        (
            key,
            row_date,
            min(
                (event for event in group_by_key(events)[key] if event[0] > row_date),
                default=None,
            ),
        )
        for key, row_date in rows
    ]
    assert_same_rows(collect_rows(actual_df), expected)


def test_streaks_are_maximal(spark, random, either_size):
    rows = [
        (random.choice(SKEWED_KEYS), position, random.random() < 0.9)
        for position in range(400)
    ]
    streaks_df = find_streaks(
        make_df(spark, "key string, place bigint, flag boolean", rows),
        ["key"],
        ["place"],
        "flag",
    )
    expected = []
    for key, group_rows in group_by_key(rows).items():
        for is_flagged, streak in groupby(group_rows, key=lambda row: row[1]):
            positions = [position for position, _ in streak]
            next_position = min(
                (position for position, _ in group_rows if position > positions[-1]),
                default=None,
            )
            expected += [
                (key, len(positions), positions[0], positions[-1], next_position)
            ] * is_flagged
    assert_same_rows(
        collect_rows(
            streaks_df, "key", "length", "first.place", "last.place", "ended_by.place"
        ),
        expected,
    )


def test_quantiles_are_exact(spark, random, either_size):
    rows = [
        (
            random.choice(SKEWED_KEYS),
            random.choice([None, 3, random.randrange(-50, 50) / 4]),
        )
        for _ in range(500)
    ]
    summary_df = compute_summary_stats(
        make_df(spark, "key string, value double", [*rows, (None, None)]),
        ["key"],
        "value",
    )
    expected = [(None, 1, 0, None, None, None)]
    for key, group_rows in group_by_key(rows).items():
        values = sorted(value for (value,) in group_rows if value is not None)
        q1, q3 = (values[ceil(len(values) * quartile / 4) - 1] for quartile in (1, 3))
        expected.append((key, len(group_rows), len(values), q1, median(values), q3))
    assert_same_rows(
        collect_rows(
            summary_df, "key", "row_count", "value_count", "q1", "median", "q3"
        ),
        expected,
    )


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    rows = [("a", None)] * 3 + [
        ("a", "y"),
        ("a", "x"),
        ("b", "z"),
        ("b", "z"),
        ("b", "x"),
        ("c", None),
    ]
    assert_same_rows(
        collect_rows(
            compute_weighted_mode(
                make_df(spark, "key string, value string", rows), ["key"], "value"
            )
        ),
        [("a", "x"), ("b", "z")],
    )


def test_periods_merge_only_when_overlapping(spark):
    intervals = [(0, 10), (1, 2), (5, 6), (10, 11), (12, 12), (12, 12), (20, 21)]
    periods_df = make_df(
        spark,
        "key string, first_day date, last_day date",
        [("a", day(start), day(end)) for start, end in intervals],
    )
    expected = [
        ("a", day(0), day(11), 4),
        ("a", day(12), day(12), 2),
        ("a", day(20), day(21), 1),
    ]
    assert_same_rows(
        collect_rows(merge_periods(periods_df, "key", {"periods": F.lit(1)})), expected
    )


def test_events_are_summed_in_every_containing_period(spark, random, either_size):
    periods = [
        (
            random.choice(SKEWED_KEYS),
            *sorted(day(random.randrange(12)) for _ in range(2)),
            period_id,
        )
        for period_id in range(120)
    ]
    events = [
        (random.choice(SKEWED_KEYS), day(random.randrange(12)), random.randrange(5))
        for _ in range(200)
    ]
    actual_df = sum_within_periods(
        make_df(
            spark, "key string, first_day date, last_day date, name bigint", periods
        ),
        make_df(spark, "key string, day date, amount bigint", events),
        "key",
    )
    expected = [
        (
            key,
            start,
            end,
            period_id,
            sum(
                amount
                for event_date, amount in group_by_key(events)[key]
                if start <= event_date <= end
            ),
        )
        for key, start, end, period_id in periods
    ]
    assert_same_rows(collect_rows(actual_df), expected)


def test_deduplication_keeps_earliest_record_intact(spark):
    rows = [
        ("a", 2, "x", "y"),
        ("a", 1, None, "z"),
        ("a", 1, None, "z"),
        (None, 3, "n", "n"),
        (None, 3, "n", "n"),
    ]
    records_df = make_df(
        spark, "id string, arrival bigint, one string, two string", rows
    )
    for num_partitions in (1, 4):
        actual = collect_rows(
            deduplicate_records(
                records_df.repartition(num_partitions), "id", ["arrival"]
            )
        )
        assert_same_rows(
            actual,
            [("a", 1, None, "z", 3), (None, 3, "n", "n", 1), (None, 3, "n", "n", 1)],
        )


def test_salted_join_matches_int_and_bigint_keys(spark, as_if_huge):
    assert (
        salted_join(
            spark.range(40).selectExpr("id AS fact", "int(0) AS id"),
            spark.range(1),
            ["id"],
        ).count()
        == 40
    )


def test_get_new_records_keeps_only_unseen_and_null_ids(spark, either_size):
    batch_df = make_df(
        spark,
        "id string, arrival bigint",
        [("a", 2), ("a", 1), (None, 3), (None, 3), ("b", 4), ("B", 5), ("", 6)],
    )
    existing_df = make_df(spark, "id string", [("b",), (None,)])
    expected = [("a", 1), (None, 3), (None, 3), ("B", 5), ("", 6)]
    assert_same_rows(
        collect_rows(get_new_records(batch_df, 7, existing_df, "id", ["arrival"])),
        expected,
    )


@pytest.mark.parametrize(
    ("allowed_bytes", "batch_rows"),
    [(2**20, 2000), (2200, 2000), (100, 2000), (0, 100)],
)
def test_prefilter_keeps_all_matches_with_few_false_positives(
    spark, allowed_bytes, batch_rows
):
    df = spark.range(100_000).selectExpr(
        "concat('id-', id) AS key", f"id < {batch_rows} AS wanted"
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_BYTES_CONF: str(allowed_bytes)}):
        match_counts = dict(
            collect_rows(
                prefilter_by_keys(df, df.filter("wanted"), batch_rows, "key")
                .groupBy("wanted")
                .count()
            )
        )
    assert match_counts[True] == batch_rows
    assert match_counts.get(False, 0) <= 400


def test_connected_components_on_chain_star_and_random_graphs(
    spark, random, either_size
):
    chain = random.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 140)),
        (300, 300),
    ]
    edges += [
        (random.randrange(200, 260), random.randrange(200, 260)) for _ in range(45)
    ]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    actual_df = connected_components(
        make_df(spark, "one bigint, other bigint", edges), "one", "other"
    )
    assert_same_rows(
        collect_rows(actual_df),
        [(node, root) for node, root in roots.items() if node != root],
    )


@pytest.mark.parametrize("max_nodes_in_one_row", [0, 8, 100])
def test_find_reachable_nodes_traverses_entire_chain(
    spark, random, max_nodes_in_one_row
):
    groups = {
        size: {node: node + 1 for node in range(size)} for size in (1, 2, 8, 15, 16)
    }
    groups |= {
        100 + group: {node: random.choice([None, *range(14)]) for node in range(12)}
        for group in range(20)
    }
    nodes = [
        (group, node, next_node, node, node)
        for group, edges in groups.items()
        for node, next_node in edges.items()
    ]
    expected = []
    for group, edges in groups.items():
        path = [0]
        while edges.get(path[-1]) not in [None, *path]:
            path.append(edges[path[-1]])
        expected += [(group, node if node in edges else None) for node in path]
    nodes_df = make_df(
        spark,
        "group bigint, name bigint, next bigint, rank bigint, value bigint",
        random.sample(nodes, len(nodes)),
    )
    assert_same_rows(
        collect_rows(find_reachable_nodes(nodes_df, max_nodes_in_one_row)), expected
    )


@pytest.mark.parametrize("items_per_tile", [3, 64])
def test_cooccurrence_counts_are_exact(spark, random, either_size, items_per_tile):
    owner_items = [
        (random.choice([*SKEWED_KEYS, *["second"] * 8]), random.randrange(40))
        for _ in range(220)
    ]
    baskets = [
        sorted({item for (item,) in items})
        for items in group_by_key(owner_items).values()
    ]
    owner_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, count, owner_counts[a], owner_counts[b], len(baskets))
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    assert_same_rows(
        collect_rows(
            count_cooccurrences(
                make_df(spark, "owner string, item bigint", owner_items), items_per_tile
            )
        ),
        expected,
    )
