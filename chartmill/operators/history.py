"""Skew-aware window operations: running totals, previous values, as-of joins and streaks.

A regular window sorts all rows of a key in one task. Here the rows of skewed keys are range-partitioned
into evenly sized slices. Each slice is windowed independently and then adjusted using the aggregates
of the preceding slices. All other keys use a regular window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.operators.frames import union_by_name
from chartmill.operators.skew import SkewedKeys, find_skewed_keys, null_safe_join
from chartmill.sources.scratch import materialize

NamedColumns = Mapping[str, Column]


def with_history(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: NamedColumns | None = None,
    latest: NamedColumns | None = None,
    overall: NamedColumns | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add window aggregates, partitioned by `keys` and sorted by `order_by` ascending.

    `totals` defines sums over the preceding rows, 0 if there are none. `latest` defines the last non-null
    value among them. `overall` defines sums over all rows of the key. `sized_by` is a cheaper DataFrame
    to use for skew detection.
    """
    measures = _Measures(totals or {}, latest or {}, overall or {})
    skew = find_skewed_keys(df if sized_by is None else sized_by, keys)
    if skew is None:
        return df.withColumns(measures.windowed(keys, order_by))
    non_skewed = df.filter(~skew.is_heavy).withColumns(
        measures.windowed(keys, order_by)
    )
    return non_skewed.unionByName(
        _apply_sliced_window(df, keys, order_by, measures, skew)
    )


@dataclass(frozen=True)
class _Measures:
    totals: NamedColumns
    latest: NamedColumns
    overall: NamedColumns

    def windowed(
        self, keys: Sequence[str], order_by: Sequence[str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        all_rows = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            **{
                name: F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))
                for name, value in self.totals.items()
            },
            **{
                name: F.last(value, ignorenulls=True).over(preceding_rows)
                for name, value in self.latest.items()
            },
            **{
                name: F.sum(value).over(all_rows)
                for name, value in self.overall.items()
            },
        }

    def summarized(self, order_by: Sequence[str]) -> list[Column]:
        """Return the aggregates that reduce a slice to one summary row, for use with `of_summaries`."""
        sort_key = F.struct(*order_by)
        return [
            *(
                F.sum(value).alias(name)
                for name, value in {**self.totals, **self.overall}.items()
            ),
            *(
                F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
                for name, value in self.latest.items()
            ),
        ]

    def of_summaries(self) -> "_Measures":
        groups = (self.totals, self.latest, self.overall)
        return _Measures(*({name: F.col(name) for name in group} for group in groups))


def _range_partition_skewed_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], skew: SkewedKeys
) -> DataFrame:
    """Range-partition the rows of skewed keys and add an ascending `_slice` number.

    The input partition id breaks ties, so even identical rows are distributed. Spark samples the range
    bounds randomly, so the result is materialized: both passes over it must see the same boundaries.
    """
    partitioned = (
        df.filter(skew.is_heavy)
        .withColumn("_input_partition", F.spark_partition_id())
        .repartitionByRange(skew.pieces, *keys, *order_by, "_input_partition")
    )
    return materialize(
        partitioned.drop("_input_partition").withColumn(
            "_slice", F.spark_partition_id()
        )
    )


def _apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: _Measures,
    skew: SkewedKeys,
) -> DataFrame:
    sliced = _range_partition_skewed_keys(df, keys, order_by, skew)
    slice_keys = [*keys, "_slice"]
    summaries = sliced.groupBy(*slice_keys).agg(*measures.summarized(order_by))
    carry_cols = measures.of_summaries().windowed(keys, ["_slice"])
    carryover = summaries.withColumns(carry_cols).select(
        *slice_keys, F.struct(*carry_cols).alias("_carried")
    )
    # Force one task per slice. A skewed key compresses so well that AQE would coalesce the partitions again.
    local_results = sliced.repartitionById(skew.pieces, "_slice").withColumns(
        measures.windowed(slice_keys, order_by)
    )
    # Safe to broadcast: `carryover` has at most one row per slice plus one per skewed key, and both are bounded.
    joined = null_safe_join(local_results, F.broadcast(carryover), slice_keys)
    adjusted_cols = {
        **{name: F.col(name) + F.col(f"_carried.{name}") for name in measures.totals},
        **{name: F.coalesce(name, f"_carried.{name}") for name in measures.latest},
        **{name: F.col(f"_carried.{name}") for name in measures.overall},
    }
    return joined.withColumns(adjusted_cols).drop("_slice", "_carried")


def with_next_event(
    df: DataFrame, events: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Add `next_event`, the key's earliest event strictly after each row's date (a forward as-of join).

    Both DataFrames must have non-null `key` and `date_col` columns. `next_event` is a struct of the date
    and the other columns of `events`, or null if there is none; same-day ties go to the smallest struct.
    Rows and events are unioned and sorted together, so no row-event pairs are generated.
    """
    detail_cols = [name for name in events.columns if name not in (key, date_col)]
    daily_events = events.groupBy(key, date_col).agg(
        F.min(F.struct(date_col, *detail_cols)).alias("_event")
    )
    timeline = union_by_name([df, daily_events]).withColumns(
        {"_days_back": -F.unix_date(date_col), "_is_event": F.col("_event").isNotNull()}
    )
    # Each key now has at most one event per day, so only `df` can cause skew.
    matched = with_history(
        timeline,
        [key],
        ["_days_back", "_is_event"],
        latest={"next_event": F.col("_event")},
        sized_by=df,
    )
    return matched.filter(~F.col("_is_event")).select(*df.columns, "next_event")


def find_streaks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], flag_col: str
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows where `flag_col` is true (gaps and islands).

    The result has the keys, `length`, and three structs of the `order_by` columns: the run's `first` and
    `last` row, and `ended_by`, the row that follows it, or null if the run is ongoing.
    """
    is_flagged = F.col(flag_col)
    sort_key = F.struct(*order_by)
    with_streak_ids = with_history(
        df.select(*keys, *order_by, flag_col),
        keys,
        order_by,
        totals={"_breaks": (~is_flagged).cast("long")},
        latest={"_follows_flagged": is_flagged},
    )
    return (
        with_streak_ids.filter(is_flagged | F.col("_follows_flagged"))
        .groupBy(*keys, "_breaks")
        .agg(
            F.count_if(is_flagged).alias("length"),
            F.min(sort_key).alias("first"),
            F.max(F.when(is_flagged, sort_key)).alias("last"),
            F.max(F.when(~is_flagged, sort_key)).alias("ended_by"),
        )
        .drop("_breaks")
    )
