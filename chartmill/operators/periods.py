"""Operators on date ranges. A period includes both its `first_day` and its `last_day`."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.operators.frames import union_by_name
from chartmill.operators.history import with_history


def merge_periods(
    periods: DataFrame, key: str, sums: Mapping[str, Column]
) -> DataFrame:
    """Merge each key's directly or transitively overlapping periods and total the `sums` expressions.

    Periods that start on the same day are merged before the shuffle. The window then sees at most
    one row per key and calendar day, however many periods the key has.
    """
    periods_by_start = periods.groupBy(key, "first_day").agg(
        F.max("last_day").alias("last_day"),
        *(F.sum(value).alias(name) for name, value in sums.items()),
    )
    window = Window.partitionBy(key).orderBy("first_day")
    previous_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_period = F.coalesce(F.col("first_day") > previous_max_end, F.lit(True))
    return (
        periods_by_start.withColumn(
            "_opening", F.when(is_new_period, F.col("first_day"))
        )
        .withColumn("first_day", F.max("_opening").over(window))
        .groupBy(key, "first_day")
        .agg(
            F.max("last_day").alias("last_day"),
            *(F.sum(name).alias(name) for name in sums),
        )
    )


def sum_within_periods(periods: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Sum each key's events within each of its distinct periods (an aggregating range join).

    `events` has `key`, `day` and the columns to sum. A period's total is the running total at its end
    minus that at its start, so the cost is linear regardless of period length or overlap.
    """
    value_cols = [name for name in events.columns if name not in (key, "day")]
    daily_totals = events.groupBy(key, "day").agg(
        *(F.sum(name).alias(f"_daily_{name}") for name in value_cols)
    )
    # Within a day a period's start (-1) sorts before the events (0), and its end (+1) after them.
    boundaries = periods.withColumn("_sign", F.explode(F.lit([-1, 1]))).withColumn(
        "day",
        F.when(F.col("_sign") < 0, F.col("first_day")).otherwise(F.col("last_day")),
    )
    running_totals = with_history(
        union_by_name([boundaries, daily_totals.withColumn("_sign", F.lit(0))]),
        [key],
        ["day", "_sign"],
        totals={name: F.col(f"_daily_{name}") for name in value_cols},
        sized_by=periods,
    )
    differences = [
        F.sum(F.col("_sign") * F.col(name)).alias(name) for name in value_cols
    ]
    return (
        running_totals.filter(F.col("_sign") != 0)
        .groupBy(*periods.columns)
        .agg(*differences)
    )
