"""Streaming aggregations. Each micro-batch publishes a complete new version of its report.

No watermarks are used, so a row updates its group however late it arrives.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.functions.clinical import ENCOUNTER_CLASSES
from chartmill.ingest.batches import checked_batch
from chartmill.ingest.versions import ARRIVAL_ORDER
from chartmill.plans.compaction import auto_compact
from chartmill.reports.encounters import count_by_month
from chartmill.reports.labs import finish_lab_statistics, compute_lab_subtotals
from chartmill.reports.runs import compute_weekly_health
from chartmill.schemas import ENCOUNTER
from chartmill.sources.tables import Table
from chartmill.streaming.sinks import (
    LiveReport,
    start_foreach_batch,
    limit_state_partitions,
)

# Retain recent versions because readers may still be using them.
_RETAINED_VERSIONS = 10


def _publish_aggregate(
    agg_df: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None,
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LiveReport:
    output_table = Table(
        agg_df.sparkSession, output, dict(finalize(agg_df).dtypes), _RETAINED_VERSIONS
    )

    def publish_batch(batch_df: DataFrame, tag: str) -> None:
        if output_table.has(tag):
            # A replayed batch must still be evaluated, or Spark would not commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            output_table.rewrite(finalize(batch_df), tag)

    return LiveReport(
        start_foreach_batch(
            limit_state_partitions(agg_df),
            publish_batch,
            checkpoint,
            interval,
            "complete",
        ),
        output_table,
    )


def start_lab_summary(
    observations: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> LiveReport:
    """Maintain statistics for every lab test from a stream of stored observations."""
    return _publish_aggregate(
        compute_lab_subtotals(observations),
        output,
        checkpoint,
        interval,
        finish_lab_statistics,
    )


def start_run_health(
    run_log: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> LiveReport:
    """Maintain the success rate and load volume per table and week from a stream of run log rows."""
    return _publish_aggregate(
        compute_weekly_health(run_log), output, checkpoint, interval
    )


def start_encounter_trends(
    arrivals: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> LiveReport:
    """Maintain monthly encounter counts from a stream of raw Encounter resources.

    Encounters are deduplicated by id, keeping the first arrival. Each batch adds the counts of its new
    encounters to the latest published version, so earlier encounters are never recounted.
    """
    spark = arrivals.sparkSession
    count_cols = ["total_encounters", *ENCOUNTER_CLASSES]
    state_schema = dict.fromkeys([ENCOUNTER.key, "class", "start_date"], "string")
    state_table = Table(spark, f"{output}/counted", state_schema, key=ENCOUNTER.key)
    output_schema = {"month": "string", **dict.fromkeys(count_cols, "bigint")}
    output_table = Table(spark, f"{output}/trends", output_schema, _RETAINED_VERSIONS)

    def update_counts(raw_df: DataFrame, tag: str) -> None:
        auto_compact(state_table)
        with checked_batch(raw_df, ENCOUNTER, ARRIVAL_ORDER) as batch:
            new_encounters = state_table.append(
                batch.records_missing_from(state_table.read()), tag
            )
        combined_df = output_table.read().unionByName(count_by_month(new_encounters))
        output_table.rewrite(
            combined_df.groupBy("month").agg(
                *(F.sum(name).alias(name) for name in count_cols)
            ),
            tag,
        )

    return LiveReport(
        start_foreach_batch(arrivals, update_counts, checkpoint, interval), output_table
    )
