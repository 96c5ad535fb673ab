"""Main ETL job: load landed pages of all four resource types into the warehouse and log each load."""

import logging
from collections.abc import Sequence
from concurrent.futures import Future
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chartmill.ingest.batches import (
    PlannedLoad,
    StagedLoad,
    checked_batch,
    computed_ahead,
    plan_load,
    stage_load,
)
from chartmill.ingest.pages import PAGE_ORDER, explode_first_entries, explode_pages
from chartmill.plans.compaction import auto_compact
from chartmill.reports.overview import count_records
from chartmill.schemas import RESOURCE_KINDS, WAREHOUSE_TABLES, ResourceKind
from chartmill.session import started_together
from chartmill.sources import files
from chartmill.sources.landing import read_pages
from chartmill.sources.warehouse import SUCCESS, Clock, LogEntry, Warehouse, utc_now

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Outcome of loading one table. `last_entry` is the (page_id, entry_pos) of the last entry processed."""

    run_id: int
    entry: LogEntry
    last_entry: Row | None = None

    @property
    def succeeded(self) -> bool:
        """Whether the load committed successfully."""
        return self.entry.status == SUCCESS


def run_etl(
    spark: SparkSession,
    landing_path: str,
    warehouse_path: str,
    clock: Clock = utc_now,
    max_records: int | None = None,
) -> DataFrame:
    """Load the landing folder into the warehouse and return the run's log rows with table row counts.

    Loads are insert-only and deduplicated by ID, so the job can be rerun at any time.
    `max_records` limits a trial run to the first entries of each resource type.
    """
    warehouse = Warehouse(spark, warehouse_path)
    return summarize_run(
        warehouse, load_landing(landing_path, warehouse, clock, max_records)
    )


def load_landing(
    landing_path: str,
    warehouse: Warehouse,
    clock: Clock = utc_now,
    max_records: int | None = None,
    kinds: Sequence[ResourceKind] = RESOURCE_KINDS,
) -> list[LoadResult]:
    """Load the given resource kinds and log one row for each. A failure in one does not stop the others.

    All kinds are parsed and deduplicated against their tables concurrently, then written, committed and logged
    sequentially. An interruption never leaves a partial load or loses a committed one.
    """
    spark, run_at = warehouse.spark, clock()
    warehouse.prepare()
    with ExitStack() as cache_stack:

        def prepare_load(kind: ResourceKind) -> PlannedLoad:
            auto_compact(warehouse.table(kind.table))
            pages_df = read_pages(spark, landing_path, kind.resource_type)
            entries_df = (
                explode_pages(pages_df)
                if max_records is None
                else explode_first_entries(pages_df, max_records)
            )
            planned_load = plan_load(
                cache_stack.enter_context(checked_batch(entries_df, kind, PAGE_ORDER)),
                warehouse,
            )
            return (
                planned_load
                if kind == kinds[0]
                else cache_stack.enter_context(computed_ahead(planned_load))
            )

        with started_together(
            spark, [partial(prepare_load, kind) for kind in kinds]
        ) as futures:
            return [
                _commit_and_log_load(future, kind, warehouse, run_at)
                for kind, future in zip(kinds, futures, strict=True)
            ]


def stage_pages(
    pages_df: DataFrame,
    kind: ResourceKind,
    warehouse: Warehouse,
    loaded_at: datetime,
    tag: str,
) -> StagedLoad:
    """Explode, validate, flatten and clean pages of one resource kind, then stage the new records."""
    with checked_batch(explode_pages(pages_df), kind, PAGE_ORDER) as batch:
        return stage_load(
            plan_load(batch, warehouse), _to_timestamp_literal(loaded_at), tag
        )


def _to_timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def _commit_and_log_load(
    plan_future: Future[PlannedLoad],
    kind: ResourceKind,
    warehouse: Warehouse,
    run_at: datetime,
) -> LoadResult:
    """Commit and log the load for one resource kind, or log the error if it fails."""
    try:
        staged_load = stage_load(
            plan_future.result(),
            _to_timestamp_literal(run_at),
            files.generate_unique_name("run"),
        )
        log_entry = LogEntry(
            run_at,
            kind.table,
            staged_load.records_extracted,
            staged_load.records_loaded,
        )
        (run_id,) = staged_load.commit_and_log(warehouse, [log_entry])
    except Exception as error:
        logger.exception("Loading %s failed", kind.table)
        failure_entry = LogEntry.failure(run_at, kind.table, error)
        return LoadResult(warehouse.log([failure_entry]).start, failure_entry)
    logger.info(
        "Inserted %d of %d records into %s",
        staged_load.records_loaded,
        staged_load.records_extracted,
        kind.table,
    )
    return LoadResult(run_id, log_entry, staged_load.last_arrival)


def summarize_run(warehouse: Warehouse, results: Sequence[LoadResult]) -> DataFrame:
    """Return a run's persisted log rows, each with its table's current row count as `record_count`."""
    run_log_df = warehouse.read("run_log").filter(
        F.col("run_id").isin([result.run_id for result in results])
    )
    row_counts_df = count_records(
        {
            result.entry.resource: warehouse.read(result.entry.resource)
            for result in results
        }
    )
    # The counts have one row per table, so they are safe to broadcast.
    summary_df = run_log_df.join(
        F.broadcast(row_counts_df), F.col("resource") == F.col("table_name")
    )
    return summary_df.select(*WAREHOUSE_TABLES["run_log"], "record_count").orderBy(
        "run_id"
    )
