"""Validate, stage and commit a batch of raw resources. Shared by batch and streaming jobs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from chartmill.ingest.clean import clean_records
from chartmill.ingest.flatten import flatten
from chartmill.ingest.validate import build_reject_records, parse_resources
from chartmill.operators.dedup import get_new_records
from chartmill.schemas import ResourceKind
from chartmill.session import (
    try_run_concurrently,
    get_successful_results,
    get_skew_threshold_rows,
)
from chartmill.sources.tables import StagedRows
from chartmill.sources.warehouse import LogEntry, Warehouse


@dataclass(frozen=True)
class ValidatedBatch:
    """Cached resources of one kind, with accepted and rejected counts and the last arrival position."""

    rows: DataFrame
    kind: ResourceKind
    order: Sequence[str]
    accepted: int
    rejected: int
    last_arrival: Row | None

    def records(self) -> DataFrame:
        """Return the accepted records, including duplicates, with the ordering columns first."""
        return self.rows.filter("accepted").select(
            *self.order, *self.kind.record_columns
        )

    def rejects(self) -> DataFrame:
        """Return the rejected rows in the schema of the rejects table."""
        return build_reject_records(self.rows, F.lit(self.kind.resource_type))

    def records_missing_from(self, existing_df: DataFrame) -> DataFrame:
        """Return the deduplicated records that are not already in `existing_df`."""
        return get_new_records(
            self.records(), self.accepted, existing_df, self.kind.key, self.order
        )


@contextmanager
def checked_batch(
    raw: DataFrame, kind: ResourceKind, order: Sequence[str]
) -> Iterator[ValidatedBatch]:
    """Parse, validate and clean raw resources once, caching the result for the `with` block.

    `order` lists the columns that define arrival order. Only rejected rows retain their raw JSON. The
    cache preserves lineage, so partitions on a lost executor are recomputed.
    """
    is_accepted = F.col("accepted")
    batch_df = clean_records(flatten(parse_resources(raw, kind), kind), kind)
    batch_df = batch_df.withColumn(
        "resource", F.when(~is_accepted, F.col("resource"))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    # The row for an unreadable page has no entry position, so it does not count as an arrival.
    position = F.when(F.col(order[-1]).isNotNull(), F.struct(*order))
    try:
        stats = batch_df.agg(
            F.count_if(is_accepted), F.count_if(~is_accepted), F.max(position)
        ).first()
        yield ValidatedBatch(batch_df, kind, order, *stats)
    finally:
        batch_df.unpersist()


@dataclass(frozen=True)
class PlannedLoad:
    """A batch and its new `records`, deduplicated against the table loads in `checked_against`."""

    batch: ValidatedBatch
    warehouse: Warehouse
    records: DataFrame
    checked_against: list[str]


def plan_load(batch: ValidatedBatch, warehouse: Warehouse) -> PlannedLoad:
    """Plan a load by deduplicating a batch against the current state of its target table."""
    table = warehouse.table(batch.kind.table)
    loads = table.loads()
    return PlannedLoad(
        batch, warehouse, batch.records_missing_from(table.read(loads)), loads
    )


@contextmanager
def computed_ahead(load: PlannedLoad) -> Iterator[PlannedLoad]:
    """Materialize and cache the load's new records for the `with` block, so only the write remains."""
    records_df = load.records.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Coalesce to avoid small files: caching retains every shuffle partition, however small.
        num_partitions = (
            records_df.count() // get_skew_threshold_rows(load.warehouse.spark) + 1
        )
        yield replace(load, records=records_df.coalesce(num_partitions))
    finally:
        records_df.unpersist()


@dataclass(frozen=True)
class StagedLoad:
    """A load whose files are written but not yet visible to readers.

    `rejects` is None if no rows were rejected. The records are deduplicated against the table loads
    in `checked_against`.
    """

    records_extracted: int
    records_loaded: int
    last_arrival: Row | None
    rejects: StagedRows | None
    records: StagedRows
    checked_against: list[str]

    def commit(self) -> None:
        """Commit the rejects before the records, so records are never visible without their rejects."""
        try:
            self.records.table.require_unchanged(self.checked_against)
            if self.rejects:
                self.rejects.commit()
            if self.records_loaded:
                self.records.commit()
        finally:
            self.discard()

    def commit_and_log(
        self, warehouse: Warehouse, entries: Sequence[LogEntry]
    ) -> range:
        """Commit the load together with its log entries and return their run IDs."""
        try:
            with warehouse.logging(entries, self.records.tag) as run_ids:
                self.commit()
                return run_ids
        finally:
            self.discard()

    def discard(self) -> None:
        """Discard any uncommitted staged files."""
        if self.rejects:
            self.rejects.discard()
        self.records.discard()


def stage_load(load: PlannedLoad, loaded_at: Column, tag: str) -> StagedLoad:
    """Stage a batch's rejects and new records under `tag`, which must be unique across loads and tables.

    Large loads are range-partitioned by ID so later ID lookups can skip all but one of the load's files.
    The new record count is read from the staged files.
    """
    batch, warehouse = load.batch, load.warehouse

    def stage_rejects() -> StagedRows | None:
        if not batch.rejected:
            return None
        return warehouse.rejects.stage(batch.rejects().hint("rebalance"), tag)

    def stage_records() -> StagedRows:
        records_df = load.records.withColumn("loaded_at", loaded_at)
        if batch.accepted > get_skew_threshold_rows(warehouse.spark):
            records_df = records_df.repartitionByRange(batch.kind.key, *batch.order)
        return warehouse.table(batch.kind.table).stage(records_df, tag)

    futures = try_run_concurrently(warehouse.spark, [stage_records, stage_rejects])
    try:
        records, rejects = (future.result() for future in futures)
        loaded_count = records.read().count()
        return StagedLoad(
            batch.accepted,
            loaded_count,
            batch.last_arrival,
            rejects,
            records,
            load.checked_against,
        )
    except BaseException:
        for staged_rows in filter(None, get_successful_results(futures)):
            staged_rows.discard()
        raise
