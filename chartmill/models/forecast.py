"""Forecast monthly encounter volume."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartmill.functions.clinical import ENCOUNTER_CLASSES
from chartmill.functions.dates import real_day
from chartmill.sources.datasets import read_table
from chartmill.sources.scratch import materialize

FIRST_FORECAST_MONTH = date(2025, 1, 1)

# Half-life of the exponential decay applied to each month's training weight.
_HALF_LIFE_MONTHS = 24

# Pseudocount of encounters that shrinks each seasonal factor toward 1 when data is sparse.
_SEASON_PRIOR = 30


def forecast_volume(
    encounters: DataFrame,
    first_month: date = FIRST_FORECAST_MONTH,
    horizon_months: int = 6,
) -> DataFrame:
    """Return forecast and actual volume per class from `first_month` on, training only on earlier encounters.

    The model is a linear trend per class multiplied by a month-of-year seasonal factor shared across
    classes. Trend and seasonality are fitted alternately on all earlier months, with recent months weighted
    more heavily. The initial aggregation reduces the data to one row per class and month.
    """
    monthly_df = _monthly_counts(encounters, first_month, horizon_months).coalesce(1)
    month_offset = F.col("step")
    actual_count = F.col("actual_encounters")
    fitted_df = monthly_df.withColumn("known", F.when(month_offset < 0, actual_count))
    fitted_df = fitted_df.withColumns({"weight": _month_weight(), "season": F.lit(1.0)})
    for _ in range(2):
        fitted_df = _with_trend(fitted_df).withColumn("season", _seasonal_factor())
    return (
        _with_trend(fitted_df)
        .filter(month_offset >= 0)
        .select(
            "class",
            F.date_format(
                F.add_months(F.lit(first_month), month_offset), "yyyy-MM"
            ).alias("month"),
            actual_count,
            (F.col("trend") * F.col("season")).alias("forecast_encounters"),
        )
    )


def _monthly_counts(
    encounters: DataFrame, first_month: date, horizon_months: int
) -> DataFrame:
    """Count encounters per class and `step` (months since `first_month`), filling missing months with zero."""
    class_codes = list(ENCOUNTER_CLASSES.values())
    month_offset = (
        (F.year("day") - first_month.year) * 12 + F.month("day") - first_month.month
    )
    dated_df = encounters.filter(F.col("class").isin(class_codes)).withColumn(
        "day", real_day(F.col("start_date"))
    )
    counts_df = materialize(
        dated_df.groupBy("class", month_offset.alias("step")).count()
    ).filter(F.col("step") < horizon_months)
    month_spine_df = counts_df.select(
        F.explode(
            F.sequence(F.least(F.min("step"), F.lit(0)), F.lit(horizon_months - 1))
        ).alias("step")
    )
    zero_counts_df = month_spine_df.select(
        F.explode(F.lit(class_codes)).alias("class"), "step", F.lit(0).alias("count")
    )
    return (
        counts_df.union(zero_counts_df)
        .groupBy("class", "step")
        .agg(F.sum("count").alias("actual_encounters"))
    )


def _month_weight() -> Column:
    """Return the weight of each training month, or null before the class's first encounter.

    An early outlier date must not cause the empty years after it to be fitted as zero demand. An empty
    month therefore inherits the age of the preceding non-empty month, and a month only gets its full weight
    once the cumulative encounter count reaches that of a typical month.
    """
    train_count = F.col("known")
    class_window = Window.partitionBy("class")
    last_active_month = F.max(F.when(train_count > 0, F.col("step")))
    age_months = last_active_month.over(class_window) - last_active_month.over(
        class_window.orderBy("step")
    )
    typical_count = F.try_divide(
        F.sum(train_count.cast("double") * train_count).over(class_window),
        F.sum(train_count).over(class_window),
    )
    ramp_up = F.least(
        F.try_divide(
            F.sum(train_count).over(class_window.orderBy("step")), typical_count
        ),
        F.lit(1.0),
    )
    return F.when(
        train_count.isNotNull(), F.pow(0.5, age_months / _HALF_LIFE_MONTHS) * ramp_up**2
    )


def _with_trend(monthly_df: DataFrame) -> DataFrame:
    """Add a weighted least-squares `trend` of each class's deseasonalized counts; flat if it has only one month."""

    def weighted_mean(value: Column) -> Column:
        class_window = Window.partitionBy("class")
        return F.sum(value * F.col("weight")).over(class_window) / F.sum("weight").over(
            class_window
        )

    deseasonalized = F.col("known") / F.col("season")
    offset = F.col("offset")
    level = F.col("level")
    centered_df = monthly_df.withColumns(
        {
            "offset": F.col("step") - weighted_mean(F.col("step")),
            "level": weighted_mean(deseasonalized),
        }
    )
    slope = F.coalesce(
        F.try_divide(
            weighted_mean(offset * (deseasonalized - level)),
            weighted_mean(offset * offset),
        ),
        F.lit(0.0),
    )
    return centered_df.withColumn(
        "trend", F.greatest(level + slope * offset, F.lit(0.0))
    )


def _seasonal_factor() -> Column:
    month_window = Window.partitionBy(F.pmod("step", F.lit(12)))
    observed, expected = (
        F.sum(F.col(col_name) * F.col("weight")).over(month_window)
        for col_name in ("known", "trend")
    )
    return F.coalesce(
        (observed + _SEASON_PRIOR) / (expected + _SEASON_PRIOR), F.lit(1.0)
    )


def forecast_encounter_volume(
    spark: SparkSession, folder: str, first_month: date = FIRST_FORECAST_MONTH
) -> DataFrame:
    """Forecast ambulatory, inpatient and emergency volume six months ahead, alongside the actuals."""
    return forecast_volume(read_table(spark, folder, "encounters"), first_month)
