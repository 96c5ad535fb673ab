"""Exact quantiles and modes per group, computed from counts of distinct values.

Spark's exact `percentile` and `mode` keep all of a group's values in one task's memory. To avoid that,
values are counted before the shuffle and large histograms are range-partitioned across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartmill.operators.history import with_history
from chartmill.sources.scratch import materialize


def compute_summary_stats(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's `row_count` and summary statistics of its non-null values.

    The statistics are `value_count`, `min`, `max`, `mean`, `median`, `q1` and `q3`. For n values in
    ascending order, the quartiles are at ranks ceil(n/4) and ceil(3n/4). The median of an even number
    of values is the mean of the middle two.
    """
    count_aggs = [F.count("*").alias("_rows"), F.count(value_col).alias("_repeats")]
    histogram = materialize(df.groupBy(*keys, value_col).agg(*count_aggs))
    frequency = F.col("_repeats")
    ranked = with_history(
        histogram,
        keys,
        [value_col],
        totals={"_below": frequency},
        overall={"_all": frequency},
    )
    count_below = F.col("_below")
    total = F.col("_all")

    def max_value_where(condition: Column) -> Column:
        return F.max(F.when(condition, F.col(value_col)))

    return ranked.groupBy(*keys).agg(
        F.sum("_rows").alias("row_count"),
        F.sum(frequency).alias("value_count"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
        F.try_divide(F.sum(frequency * F.col(value_col)), F.sum(frequency)).alias(
            "mean"
        ),
        (
            max_value_where(count_below * 2 < total) / 2
            + max_value_where(count_below * 2 <= total) / 2
        ).alias("median"),
        max_value_where(count_below * 4 < total).alias("q1"),
        max_value_where(count_below * 4 < total * 3).alias("q3"),
    )


def compute_weighted_mode(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return each group's most frequent non-null value (the smallest on a tie), optionally weighted by `weight_col`."""
    frequency = F.sum(weight_col) if weight_col else F.count("*")
    histogram = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(frequency.alias("_frequency"))
    )
    return histogram.groupBy(*keys).agg(
        F.min_by(value_col, F.struct(-F.col("_frequency"), value_col)).alias(value_col)
    )
