"""Load audits: counts of values modified by cleaning, and source-to-target record reconciliation."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.ingest.clean import CLEANING_RULES, clean_records
from chartmill.ingest.flatten import flatten_resources, flatten
from chartmill.ingest.validate import parse_resources
from chartmill.operators.frames import union_by_name
from chartmill.operators.prefilter import prefilter_by_keys
from chartmill.schemas import RESOURCE_KINDS, ResourceKind
from chartmill.session import run_concurrently
from chartmill.sources.datasets import read_raw_resources, read_table
from chartmill.sources.scratch import materialize


def audit_cleaning(flattened_df: DataFrame, kind: ResourceKind) -> DataFrame:
    """Count the values changed, nulled or filled in each column that has a cleaning rule."""

    def count_changes(column_name: str) -> Column:
        before = F.col(f"before.{column_name}")
        after = F.col(column_name)
        return F.struct(
            F.lit(kind.table).alias("table_name"),
            F.lit(column_name).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count_if(before != after).alias("changed_rows"),
            F.count_if(before.isNotNull() & after.isNull()).alias("nulled_rows"),
            F.count_if(before.isNull() & after.isNotNull()).alias("filled_rows"),
        )

    columns = list(CLEANING_RULES[kind])
    comparison_df = clean_records(
        flattened_df.withColumn("before", F.struct(*columns)), kind
    )
    return comparison_df.agg(
        F.array(*map(count_changes, columns)).alias("columns")
    ).select(F.inline("columns"))


def reconcile_load(
    raw_df: DataFrame, target_df: DataFrame, kind: ResourceKind
) -> DataFrame:
    """Return one row of raw resource counts by load outcome. The last five counts sum to `received`.

    `repeats` counts duplicates of an ID seen earlier in the input. `already_stored` counts first
    occurrences of IDs that already exist in the target table.
    """
    is_accepted = F.col("accepted")
    has_id = F.col(kind.key).isNotNull()
    row_count = F.col("rows")
    cleaned_df = clean_records(flatten(parse_resources(raw_df, kind), kind), kind)
    record_id = F.when(is_accepted, F.col(kind.key)).alias(kind.key)
    id_counts_df = materialize(
        cleaned_df.groupBy(is_accepted, record_id).agg(F.count("*").alias("rows"))
    )
    existing_ids_df = prefilter_by_keys(
        target_df, id_counts_df, id_counts_df.count(), kind.key
    ).select(kind.key, F.lit(True).alias("is_stored"))

    def sum_or_zero(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return id_counts_df.join(existing_ids_df, kind.key, "left").agg(
        F.lit(kind.table).alias("table_name"),
        sum_or_zero(row_count).alias("received"),
        sum_or_zero(F.when(~is_accepted, row_count)).alias("rejected"),
        sum_or_zero(F.when(has_id, row_count - 1)).alias("repeats"),
        F.count("is_stored").alias("already_stored"),
        F.count_if(has_id & F.col("is_stored").isNull()).alias("new_with_id"),
        sum_or_zero(F.when(is_accepted & ~has_id, row_count)).alias("new_without_id"),
    )


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile received and inserted record counts per table for a snapshot's raw resources."""

    def reconcile(kind: ResourceKind) -> DataFrame:
        return reconcile_load(
            read_raw_resources(spark, folder, kind),
            read_table(spark, folder, kind.table),
            kind,
        )

    return union_by_name(
        run_concurrently(spark, [partial(reconcile, kind) for kind in RESOURCE_KINDS])
    )


def cleaning_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values modified in each cleaned column of a snapshot's raw resources."""
    return union_by_name(
        audit_cleaning(
            flatten_resources(read_raw_resources(spark, folder, kind), kind), kind
        )
        for kind in RESOURCE_KINDS
    )
