"""Backfill of multiple days of fetched resources in one job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartmill.ingest.batches import checked_batch, plan_load, stage_load
from chartmill.reports.overview import count_records
from chartmill.schemas import ResourceKind
from chartmill.sources import files
from chartmill.sources.warehouse import LogEntry, Warehouse, utc_now


def run_backfill(
    raw_by_kind: Mapping[ResourceKind, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Backfill in one pass, producing the same tables and run log as one load per `fetched_at` day.

    Each id is assigned to the first day it was fetched, and `loaded_at` is the start of that day.
    Returns, per table and day, the extracted and inserted counts and the table's row count after that day.
    Each resource kind is committed and logged before the next begins. If one fails, the others are still
    loaded; the failure is logged and then raised.
    """
    warehouse.prepare()
    run_ids, errors = [], []
    for kind, raw_df in raw_by_kind.items():
        try:
            run_ids += _backfill_resource(raw_df, kind, warehouse)
        except Exception as error:
            warehouse.log([LogEntry.failure(utc_now(), kind.table, error)])
            errors.append(error)
    if errors:
        raise errors[0]
    return _get_daily_load_counts(
        warehouse, run_ids, [kind.table for kind in raw_by_kind]
    )


def _backfill_resource(
    raw_df: DataFrame, kind: ResourceKind, warehouse: Warehouse
) -> range:
    """Load one resource kind, write one log entry per day, and return the entries' run ids."""
    dated_df = raw_df.select(
        "arrival_id",
        "resource",
        F.to_date("fetched_at").cast("timestamp_ntz").alias("loaded_at"),
    )
    with checked_batch(dated_df, kind, ["loaded_at", "arrival_id"]) as batch:
        extracted_counts = dict(batch.records().groupBy("loaded_at").count().collect())
        staged_load = stage_load(
            plan_load(batch, warehouse),
            F.col("loaded_at"),
            files.generate_unique_name("backfill"),
        )
    loaded_counts = dict(
        staged_load.records.read().groupBy("loaded_at").count().collect()
    )
    entries = [
        LogEntry(day, kind.table, count, loaded_counts.get(day, 0))
        for day, count in sorted(extracted_counts.items())
    ]
    return staged_load.commit_and_log(warehouse, entries)


def _get_daily_load_counts(
    warehouse: Warehouse, run_ids: list[int], tables: list[str]
) -> DataFrame:
    """Return the backfill's log rows per table and day, deriving historical row counts from the current ones."""
    backfill_log = warehouse.read("run_log").filter(F.col("run_id").isin(run_ids))
    current_counts = count_records({name: warehouse.read(name) for name in tables})
    latest_first_window = Window.partitionBy("table_name").orderBy(F.desc("run_at"))
    loaded_later = F.sum("records_loaded").over(latest_first_window) - F.col(
        "records_loaded"
    )
    # Safe to broadcast: `current_counts` has one row per table.
    return backfill_log.join(
        F.broadcast(current_counts), F.col("resource") == F.col("table_name")
    ).select(
        "table_name",
        F.to_date("run_at").alias("load_day"),
        "records_extracted",
        "records_loaded",
        (F.col("record_count") - loaded_later).alias("record_count"),
    )
