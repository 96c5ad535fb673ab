"""Streaming ingestion of landed pages into the warehouse, with the same results as the batch job.

Duplicate ids must be detected however late they arrive, so no watermark can be used and a state store
would grow unbounded. The target tables serve as the deduplication state instead.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartmill.operators.frames import union_by_name
from chartmill.plans.compaction import auto_compact
from chartmill.plans.etl import stage_pages
from chartmill.schemas import RESOURCE_KINDS, ResourceKind
from chartmill.session import started_together
from chartmill.sources.landing import to_malformed_pages, find_empty_files, stream_pages
from chartmill.sources.scratch import scratch_folder
from chartmill.sources.tables import Table
from chartmill.sources.warehouse import Clock, LogEntry, Warehouse, utc_now
from chartmill.streaming.sinks import start_foreach_batch

logger = logging.getLogger(__name__)


def ingest_stream(
    landing: str,
    warehouse: Warehouse,
    checkpoint: str,
    clock: Clock = utc_now,
    interval: str | None = None,
    max_files_per_batch: int | None = None,
) -> list[str]:
    """Load the pages that landed since the checkpoint, and return the names of the tables that failed.

    Without an `interval`, stop once all available pages are processed. Each resource type runs as a
    separate query and writes one log row per batch. A failed query is logged and stops without advancing
    its checkpoint, so the next run retries its pages. The other queries continue.

    Pending pages are loaded in id order, regardless of which files contain them. With
    `max_files_per_batch`, they are split into id ranges, each with about that many files' worth of
    pages. A page that lands after one with a higher id was loaded is treated as the later arrival.
    """
    warehouse.prepare()
    queries = []

    def run_query(kind: ResourceKind) -> bool:
        loader = _BatchLoader(
            kind,
            landing,
            warehouse,
            f"{checkpoint}/{kind.table}/notes",
            clock,
            max_files_per_batch,
        )
        try:
            pages = stream_pages(warehouse.spark, landing, kind.resource_type)
            query = start_foreach_batch(
                pages, loader.load, f"{checkpoint}/{kind.table}", interval
            )
            queries.append(query)
            query.awaitTermination()
        except Exception as error:
            logger.exception("Streaming into %s failed", kind.table)
            warehouse.log(
                [LogEntry.failure(clock(), kind.table, loader.error or error)]
            )
            return False
        return True

    with started_together(
        warehouse.spark, [partial(run_query, kind) for kind in RESOURCE_KINDS]
    ) as futures:
        try:
            return [
                kind.table
                for kind, future in zip(RESOURCE_KINDS, futures, strict=True)
                if not future.result()
            ]
        finally:
            for query in queries:
                query.stop()


@dataclass
class _BatchLoader:
    """Loads one resource kind's micro-batches. Keeps the original exception, which Spark would bury in a stack trace.

    Each batch's empty files and range boundaries are persisted under `notes` first, so replays are deterministic.
    """

    kind: ResourceKind
    landing: str
    warehouse: Warehouse
    notes: str
    clock: Clock
    max_files: int | None
    error: Exception | None = None

    def load(self, pages: DataFrame, tag: str) -> None:
        try:
            pages = self._with_new_empty_files(pages, tag)
            if not (boundaries := self._cuts(pages, tag)):
                self._store(pages, tag)
                return
            with scratch_folder(self.warehouse.spark, "pages") as folder:
                for range_id, range_df in _split_page_ranges(
                    pages, boundaries, folder.path
                ):
                    self._store(range_df, f"{tag}-{range_id}")
        except Exception as error:
            self.error = error
            raise

    def _store(self, pages: DataFrame, tag: str) -> None:
        run_at, table_name = self.clock(), self.kind.table
        auto_compact(self.warehouse.table(table_name))
        load = stage_pages(pages, self.kind, self.warehouse, run_at, tag)
        load.commit_and_log(
            self.warehouse,
            [LogEntry(run_at, table_name, load.records_extracted, load.records_loaded)],
        )

    def _with_new_empty_files(self, pages: DataFrame, tag: str) -> DataFrame:
        spark = self.warehouse.spark
        resource_type = self.kind.resource_type
        if (
            empty_files := find_empty_files(spark, self.landing, resource_type)
        ) is None:
            return pages
        state_table = Table(spark, f"{self.notes}/empty_files", {"file": "string"})
        new_files = empty_files.join(state_table.read(), "file", "left_anti")
        if not state_table.has(tag) and new_files.isEmpty():
            return pages
        return union_by_name(
            [
                pages,
                to_malformed_pages(state_table.append(new_files, tag), resource_type),
            ]
        )

    def _cuts(self, pages: DataFrame, tag: str) -> list[int]:
        """Return the page ids at which to split the batch, as inclusive upper bounds."""
        state_table = Table(
            self.warehouse.spark, f"{self.notes}/cuts", {"page_id": "bigint"}
        )
        num_ranges = (
            ceil(pages.select("file").distinct().count() / self.max_files)
            if self.max_files
            else 1
        )
        if num_ranges <= 1 and not state_table.has(tag):
            return []
        percentiles = [i / num_ranges for i in range(1, num_ranges)] or [1.0]
        boundaries_df = pages.select(
            F.explode(F.percentile_approx("page_id", percentiles)).alias("page_id")
        )
        return sorted(
            {
                boundary
                for (boundary,) in state_table.append(boundaries_df, tag).collect()
            }
        )


def _split_page_ranges(
    pages: DataFrame, boundaries: list[int], folder: str
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each range's id and pages, in order. Pages are partitioned on disk once, so each range scans only its own."""
    range_id = F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary < F.col("page_id"))
    )
    with_range_df = pages.withColumn("range", range_id)
    with_range_df.write.partitionBy("range").parquet(folder)
    partitioned_df = pages.sparkSession.read.schema(with_range_df.schema).parquet(
        folder
    )
    for (range_id,) in sorted(partitioned_df.select("range").distinct().collect()):
        yield range_id, partitioned_df.filter(F.col("range") == range_id)
