"""Reports on the run log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.numbers import percentage, rounded_percentage
from chartmill.operators.frames import sort_and_limit
from chartmill.operators.history import find_streaks
from chartmill.sources.datasets import read_table
from chartmill.sources.warehouse import SUCCESS


def _run_counts() -> list[Column]:
    return [
        F.count("*").alias("total_runs"),
        F.count_if(F.col("status") == SUCCESS).alias("successful_runs"),
    ]


def get_latest_runs(run_log: DataFrame, limit: int | None = 20) -> DataFrame:
    """Return the latest run log rows, breaking timestamp ties by descending run id."""
    return sort_and_limit(run_log, [F.desc("run_at"), F.desc("run_id")], limit).drop(
        "run_id"
    )


def compute_success_rate(runs: DataFrame) -> DataFrame:
    """Compute the percentage of successful loads with half-even rounding. Empty input returns no rows."""
    rate = rounded_percentage(
        F.col("successful_runs"), F.col("total_runs"), half_even=True
    )
    return (
        runs.agg(*_run_counts())
        .filter(F.col("total_runs") > 0)
        .withColumn("success_rate", rate)
    )


def compute_weekly_health(run_log: DataFrame) -> DataFrame:
    """Compute success rate and load volume per table and week (starting Monday) for batch or streaming input."""
    return (
        run_log.groupBy(
            "resource", F.trunc(F.to_date("run_at"), "week").alias("week_start")
        )
        .agg(
            *_run_counts(),
            *(
                F.sum(name).alias(name)
                for name in ("records_extracted", "records_loaded")
            )
        )
        .withColumn(
            "success_rate", percentage(F.col("successful_runs"), F.col("total_runs"))
        )
    )


def find_outages(run_log: DataFrame) -> DataFrame:
    """Find each table's streaks of consecutive failed loads and the time of the next successful load."""
    flagged = run_log.withColumn("failed", F.col("status") != SUCCESS)
    return find_streaks(flagged, ["resource"], ["run_at", "run_id"], "failed").select(
        "resource",
        F.col("first.run_id").alias("first_run_id"),
        F.col("first.run_at").alias("first_failed_at"),
        F.col("last.run_at").alias("last_failed_at"),
        F.col("length").alias("failed_runs"),
        F.col("ended_by.run_at").alias("recovered_at"),
    )


def run_history(spark: SparkSession, folder: str, limit: int | None = 20) -> DataFrame:
    """Report the latest run log rows (20 by default)."""
    return get_latest_runs(read_table(spark, folder, "run_log"), limit)


def run_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Report the load success rate over the latest 20 run log rows."""
    return compute_success_rate(run_history(spark, folder))


def run_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each outage in the run log with its recovery time."""
    return find_outages(read_table(spark, folder, "run_log"))
