"""Dry runs of the batch jobs on a snapshot's raw input.

Each dry run executes the real job against an isolated copy in scratch space and returns its output.
The snapshot is never modified. A fixed clock keeps the results deterministic.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.ingest.pages import list_entries, explode_pages
from chartmill.ingest.validate import find_entry_rejects, find_rejects
from chartmill.operators.frames import create_literal_df, union_by_name
from chartmill.plans.backfill import run_backfill
from chartmill.plans.etl import load_landing, run_etl, summarize_run
from chartmill.plans.restore import restore_tables
from chartmill.reports.labs import summarize_labs
from chartmill.schemas import (
    ENCOUNTER,
    MEDICATION,
    OBSERVATION,
    PATIENT,
    RESOURCE_KINDS,
    WAREHOUSE_TABLES,
    ResourceKind,
)
from chartmill.session import run_concurrently
from chartmill.sources.datasets import read_page_archive, read_raw_resources
from chartmill.sources.landing import land_pages, read_all_pages
from chartmill.sources.scratch import scratch_folder, scratch_path
from chartmill.sources.warehouse import Warehouse

DRY_RUN_MAX_RECORDS = 100


def stopped_clock() -> datetime:
    """Return the fixed timestamp used for dry-run output."""
    return datetime(2025, 10, 1)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch space."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


@contextmanager
def sandbox(
    spark: SparkSession,
    snapshot: str,
    tables: Iterable[str] = WAREHOUSE_TABLES,
    kinds: Sequence[ResourceKind] = RESOURCE_KINDS,
) -> Iterator[tuple[str, Warehouse]]:
    """Yield a landing folder with the snapshot's pages for `kinds` and a warehouse with copies of its `tables`.

    The landing folder is deleted on exit. The warehouse is kept so that results remain readable.
    """
    warehouse = create_scratch_warehouse(spark)
    type_filter = F.col("resource_type").isin([kind.resource_type for kind in kinds])
    with scratch_folder(spark, "landing") as landing:
        landing_task = partial(
            land_pages,
            read_page_archive(spark, snapshot).filter(type_filter),
            landing.path,
            kinds,
        )
        run_concurrently(
            spark, [landing_task, partial(restore_tables, snapshot, warehouse, tables)]
        )
        yield landing.path, warehouse


def etl_full_run(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load all archived pages into copies of the snapshot's tables and return the log rows with table row counts."""
    with sandbox(spark, snapshot) as (landing_path, warehouse):
        return run_etl(spark, landing_path, warehouse.folder, stopped_clock)


def etl_capped_run(
    spark: SparkSession, snapshot: str, max_records: int = DRY_RUN_MAX_RECORDS
) -> DataFrame:
    """Load the first `max_records` entries per resource type and return the run summary with cutoff positions."""
    with sandbox(spark, snapshot) as (landing_path, warehouse):
        results = load_landing(landing_path, warehouse, stopped_clock, max_records)
    cutoffs_df = create_literal_df(
        spark,
        {"resource": "string", "last_page_id": "bigint", "last_entry_pos": "int"},
        [
            (result.entry.resource, *(result.last_entry or (None, None)))
            for result in results
        ],
    )
    return cutoffs_df.join(
        summarize_run(warehouse, results).drop("run_id", "run_at"), "resource"
    )


def etl_repeat_run(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load the same pages twice into an initially empty warehouse to show what a rerun inserts."""
    with sandbox(spark, snapshot, tables=()) as (landing_path, warehouse):
        first_run_df = run_etl(spark, landing_path, warehouse.folder, stopped_clock)
        second_run_df = run_etl(spark, landing_path, warehouse.folder, stopped_clock)
    return first_run_df.unionByName(second_run_df).drop("run_at")


def _table_after_load(
    spark: SparkSession, snapshot: str, kind: ResourceKind
) -> DataFrame:
    with sandbox(spark, snapshot, [kind.table], [kind]) as (landing_path, warehouse):
        (result,) = load_landing(landing_path, warehouse, stopped_clock, kinds=[kind])
    if not result.succeeded:
        raise RuntimeError(f"loading {kind.table} {result.entry.status}")
    return warehouse.read(kind.table)


def ingest_patients(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the patients table after loading the archived Patient pages."""
    return _table_after_load(spark, snapshot, PATIENT)


def ingest_observations(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the observations table after loading the archived Observation pages."""
    return _table_after_load(spark, snapshot, OBSERVATION)


def ingest_medications(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the medications table after loading the archived MedicationRequest pages."""
    return _table_after_load(spark, snapshot, MEDICATION)


def ingest_encounters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the encounters table after loading the archived Encounter pages."""
    return _table_after_load(spark, snapshot, ENCOUNTER)


def etl_then_lab_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the lab summary after loading the archived Observation pages."""
    return summarize_labs(ingest_observations(spark, snapshot))


def backfill_daily_loads(spark: SparkSession, snapshot: str) -> DataFrame:
    """Backfill the snapshot's raw resources into copies of its tables and return the daily load counts."""
    warehouse = create_scratch_warehouse(spark)
    restore_tables(snapshot, warehouse, [kind.table for kind in RESOURCE_KINDS])
    return run_backfill(
        {kind: read_raw_resources(spark, snapshot, kind) for kind in RESOURCE_KINDS},
        warehouse,
    )


def bundle_entries(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write the archived pages to a landing folder and list every resource a load would read from them."""
    landing_path = scratch_path(spark, "landing")
    land_pages(read_page_archive(spark, snapshot), landing_path)
    return list_entries(read_all_pages(spark, landing_path))


def bundle_rejects(spark: SparkSession, snapshot: str) -> DataFrame:
    """Quarantine the archive's malformed pages and invalid entries, and return their positions and reject reasons."""
    rejects_df = find_entry_rejects(explode_pages(read_page_archive(spark, snapshot)))
    return (
        create_scratch_warehouse(spark)
        .rejects.append(rejects_df)
        .select("page_id", "entry_pos", "resource_type", "reason")
    )


def validate_resources(spark: SparkSession, snapshot: str) -> DataFrame:
    """Quarantine invalid raw resources and return them with their reject reasons."""
    rejects_df = union_by_name(
        find_rejects(read_raw_resources(spark, snapshot, kind), kind)
        for kind in RESOURCE_KINDS
    )
    quarantined_df = create_scratch_warehouse(spark).rejects.append(rejects_df)
    return quarantined_df.select(
        "resource_type", "arrival_id", "reason", F.col("raw_text").alias("resource")
    )
