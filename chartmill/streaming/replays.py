"""Replay a snapshot through the streaming jobs, as if its rows were arriving live.

The input is delivered in batches, in arrival order. After each batch, the production job resumes from
its checkpoint and processes all available data. Everything is written to scratch space.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.operators.frames import union_by_name
from chartmill.plans.dry_runs import create_scratch_warehouse
from chartmill.plans.restore import restore_tables
from chartmill.schemas import (
    ENCOUNTER,
    MEDICATION,
    OBSERVATION,
    PATIENT,
    RESOURCE_KINDS,
    ResourceKind,
)
from chartmill.sources.datasets import read_page_archive, read_raw_resources, read_table
from chartmill.sources.landing import land_pages
from chartmill.sources.scratch import scratch_folder, scratch_path
from chartmill.sources.warehouse import Warehouse
from chartmill.streaming.alerts import start_alerts
from chartmill.streaming.ingest import ingest_stream
from chartmill.streaming.sinks import STREAM_TAG_PREFIX, LiveReport
from chartmill.streaming.summaries import (
    start_encounter_trends,
    start_lab_summary,
    start_run_health,
)

# Source columns for the label, detail and amount fields in the list of inserted records.
_DIGEST_COLUMNS = {
    PATIENT: {"label": "full_name", "detail": "city"},
    OBSERVATION: {"label": "display", "detail": "status", "amount": "value"},
    MEDICATION: {
        "label": "medication_name",
        "detail": "status",
        "amount": "dose_value",
    },
    ENCOUNTER: {"label": "provider", "detail": "status"},
}


def split_into_batches(
    df: DataFrame, order_col: str, parts: int = 2
) -> list[DataFrame]:
    """Split `df` into consecutive batches of roughly equal size by the non-null column `order_col`."""
    (upper_bounds,) = df.agg(
        F.percentile_approx(order_col, [(i + 1) / parts for i in range(parts)])
    ).first()
    boundaries = upper_bounds[:-1] if upper_bounds else []
    after_boundary = [
        F.lit(True),
        *(F.col(order_col) > F.lit(boundary) for boundary in boundaries),
        F.lit(False),
    ]
    return [
        df.filter(after_start & ~after_end)
        for after_start, after_end in pairwise(after_boundary)
    ]


def replay(
    df: DataFrame,
    order_col: str,
    start_query: Callable[..., LiveReport],
    parts: int = 2,
) -> DataFrame:
    """Replay `df` through `start_query(stream, output=..., checkpoint=...)` and return the published output."""
    spark = df.sparkSession
    output = scratch_path(spark, "output")
    checkpoint = scratch_path(spark, "checkpoint")
    with scratch_folder(spark, "inbox") as input_dir:
        for batch_df in split_into_batches(df, order_col, parts):
            batch_df.write.mode("append").parquet(input_dir.path)
            stream = spark.readStream.schema(df.schema).parquet(input_dir.path)
            report = start_query(stream, output=output, checkpoint=checkpoint)
            report.query.awaitTermination()
    return report.published.read()


def _read_streamed_records(warehouse: Warehouse, kind: ResourceKind) -> DataFrame:
    table = warehouse.table(kind.table)
    return table.read(table.written(STREAM_TAG_PREFIX)).select(
        F.lit(kind.table).alias("table_name"),
        F.col(kind.key).alias("record_id"),
        "patient_id",
        F.col(kind.date_column).alias("record_date"),
        *(F.col(source).alias(name) for name, source in _DIGEST_COLUMNS[kind].items()),
    )


def stream_ingest(spark: SparkSession, snapshot: str, parts: int = 2) -> DataFrame:
    """Stream the archived pages into a copy of the snapshot's tables and return the inserted records."""
    warehouse = create_scratch_warehouse(spark)
    checkpoint = scratch_path(spark, "checkpoint")
    restore_tables(snapshot, warehouse, [kind.table for kind in RESOURCE_KINDS])
    with scratch_folder(spark, "landing") as landing:
        for pages in split_into_batches(
            read_page_archive(spark, snapshot), "page_id", parts
        ):
            land_pages(pages, landing.path)
            if failed_tables := ingest_stream(landing.path, warehouse, checkpoint):
                raise RuntimeError(f"streaming into {', '.join(failed_tables)} failed")
    return union_by_name(
        _read_streamed_records(warehouse, kind) for kind in RESOURCE_KINDS
    )


def stream_abnormal_alerts(
    spark: SparkSession, snapshot: str, parts: int = 2
) -> DataFrame:
    """Replay the snapshot's raw observations and return alerts for those not already in its observations table."""
    start_query = partial(
        start_alerts, known=read_table(spark, snapshot, "observations")
    )
    return replay(
        read_raw_resources(spark, snapshot, OBSERVATION),
        "arrival_id",
        start_query,
        parts,
    )


def stream_encounter_trends(
    spark: SparkSession, snapshot: str, parts: int = 2
) -> DataFrame:
    """Replay the snapshot's raw encounters and return monthly encounter counts by class."""
    return replay(
        read_raw_resources(spark, snapshot, ENCOUNTER),
        "arrival_id",
        start_encounter_trends,
        parts,
    )


def stream_lab_summary(spark: SparkSession, snapshot: str, parts: int = 2) -> DataFrame:
    """Replay the snapshot's stored observations in load order and return the summary of every lab test."""
    return replay(
        read_table(spark, snapshot, "observations"),
        "loaded_at",
        start_lab_summary,
        parts,
    )


def stream_run_health(spark: SparkSession, snapshot: str, parts: int = 2) -> DataFrame:
    """Replay the snapshot's run log in run order and return the success rate and load volume per table and week."""
    return replay(
        read_table(spark, snapshot, "run_log"), "run_id", start_run_health, parts
    )
