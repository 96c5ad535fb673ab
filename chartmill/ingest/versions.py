"""Deduplicate records that arrive more than once, keeping the first version and ignoring later ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.ingest.clean import read_clean_records
from chartmill.operators.dedup import deduplicate_records
from chartmill.operators.frames import union_by_name
from chartmill.operators.prefilter import prefilter_by_keys
from chartmill.operators.skew import salted_join
from chartmill.schemas import OBSERVATION, RESOURCE_KINDS
from chartmill.sources.datasets import read_table
from chartmill.sources.scratch import materialize

ARRIVAL_ORDER = ("arrival_id",)

CORRECTABLE_COLUMNS = (
    "status",
    "value",
    "unit",
    "reference_low",
    "reference_high",
    "effective_date",
)


def find_ignored_corrections(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the incoming observations that differ from the version retained in the warehouse.

    The retained version is the stored row if there is one, otherwise the id's first arrival. Nothing is
    updated; the result is for manual review, especially rows where `flag_changed` is true.
    """
    has_id = F.col("observation_id").isNotNull()
    version = F.struct(*CORRECTABLE_COLUMNS, "is_abnormal")
    batch_df = materialize(
        incoming_df.filter(has_id).select(
            "arrival_id", "observation_id", version.alias("new")
        )
    )
    stored_versions_df = prefilter_by_keys(
        stored_df, batch_df, batch_df.count(), "observation_id"
    )
    retained_df = (
        batch_df.groupBy("observation_id")
        .agg(
            F.min_by("new", "arrival_id").alias("first"),
            F.count("*").alias("times_sent"),
        )
        .join(
            stored_versions_df.select("observation_id", version.alias("stored")),
            "observation_id",
            "left",
        )
        .filter(F.col("stored").isNotNull() | (F.col("times_sent") > 1))
        .select(
            "observation_id",
            F.when(F.col("stored").isNotNull(), "warehouse")
            .otherwise("batch")
            .alias("kept_from"),
            F.coalesce("stored", "first").alias("kept"),
        )
    )
    changes = [
        F.when(~F.col(f"kept.{name}").eqNullSafe(F.col(f"new.{name}")), name)
        for name in CORRECTABLE_COLUMNS
    ]
    return (
        salted_join(batch_df, retained_df, ["observation_id"])
        .select(
            "arrival_id",
            "observation_id",
            "kept_from",
            F.concat_ws(",", *changes).alias("changed_columns"),
            F.col("kept.value").alias("kept_value"),
            F.col("new.value").alias("new_value"),
            (F.col("kept.is_abnormal") != F.col("new.is_abnormal")).alias(
                "flag_changed"
            ),
        )
        .filter(F.col("changed_columns") != "")
        .distinct()
    )


def dedup_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first arrival and the occurrence count of each id in a snapshot's raw resources."""
    return union_by_name(
        deduplicate_records(
            read_clean_records(spark, folder, kind), kind.key, ARRIVAL_ORDER
        ).select(
            F.lit(kind.table).alias("table_name"),
            F.col(kind.key).alias("record_id"),
            "arrival_id",
            "copies",
        )
        for kind in RESOURCE_KINDS
    )


def ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Return later versions of lab results that differ from the retained one and that a load silently skips."""
    incoming_df = read_clean_records(spark, folder, OBSERVATION)
    return find_ignored_corrections(
        incoming_df, read_table(spark, folder, "observations")
    )
