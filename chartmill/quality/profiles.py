"""Data profiling for warehouse tables: completeness, date quality, orphaned references and load lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.functions.dates import date_kind, real_day
from chartmill.operators.frames import (
    unpivot_to_cells,
    create_literal_df,
    union_by_name,
)
from chartmill.reports.patients import count_by_patient
from chartmill.schemas import EVENT_KINDS
from chartmill.sources.datasets import Tables, read_clinical_tables

DATE_COLUMNS = {
    "patients": ["birth_date"],
    "observations": ["effective_date"],
    "medications": ["authored_on"],
    "encounters": ["start_date", "end_date"],
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null, empty-string and exact distinct counts for each string or double column.

    A single scan counts every (column, value) pair, so frequent values are aggregated before the shuffle.
    """
    value_counts = (
        unpivot_to_cells(df)
        .groupBy("column_name", "text_value", "number_value")
        .agg(F.count("*").alias("rows"))
    )
    zero_counts = create_literal_df(
        df.sparkSession,
        {"column_name": "string", "rows": "bigint"},
        [(name, 0) for name in df.columns],
    )
    is_null = F.col("text_value").isNull() & F.col("number_value").isNull()
    return (
        union_by_name([value_counts, zero_counts])
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum(F.when(is_null, F.col("rows")).otherwise(0)).alias("null_rows"),
            F.sum(F.when(F.col("text_value") == "", F.col("rows")).otherwise(0)).alias(
                "empty_rows"
            ),
            F.count_if(~is_null).alias("distinct_values"),
        )
    )


def profile_dates(tables: Tables) -> DataFrame:
    """Return the row count and the minimum and maximum date strings for each date column and date kind.

    Dates are highly repetitive, so each distinct string is classified only once per column.
    """
    dates = union_by_name(
        tables[table_name]
        .withColumn("table_name", F.lit(table_name))
        .unpivot("table_name", columns, "column_name", "text")
        for table_name, columns in DATE_COLUMNS.items()
    )
    return (
        dates.groupBy("table_name", "column_name", "text")
        .agg(F.count("*").alias("rows"))
        .groupBy(
            "table_name", "column_name", date_kind(F.col("text")).alias("date_kind")
        )
        .agg(
            F.sum("rows").alias("total_rows"),
            F.min("text").alias("min_text"),
            F.max("text").alias("max_text"),
        )
    )


def find_orphans(tables: Tables) -> DataFrame:
    """Return referenced patient IDs that are missing from the patients table, with their record counts."""
    count_columns = ["observation_count", "medication_count", "encounter_count"]
    referenced_patients = count_by_patient(tables).select(
        "patient_id", *count_columns, "last_loaded_at"
    )
    return referenced_patients.join(tables["patients"], "patient_id", "left_anti")


def measure_load_lag(tables: Tables, late_after_days: int = 30) -> DataFrame:
    """Summarize the days from event date to load per table and load month, for records with a valid date."""
    lags = union_by_name(
        tables[kind.table].select(
            F.lit(kind.table).alias("table_name"),
            F.trunc(F.to_date("loaded_at"), "month").alias("load_month"),
            F.datediff(F.to_date("loaded_at"), real_day(F.col(kind.date_column))).alias(
                "lag"
            ),
        )
        for kind in EVENT_KINDS
    )
    return (
        lags.groupBy("table_name", "load_month")
        .agg(
            F.count("lag").alias("total_records"),
            F.try_divide(F.sum("lag"), F.count("lag")).alias("avg_lag_days"),
            F.max("lag").alias("max_lag_days"),
            F.count_if(F.col("lag") > late_after_days).alias("late_records"),
        )
        .filter(F.col("total_records") > 0)
        .withColumn("load_month", F.date_format("load_month", "yyyy-MM"))
    )


def column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Return null, empty and distinct value counts for every clinical column."""
    return union_by_name(
        profile_columns(df.drop("is_abnormal", "loaded_at")).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name, df in read_clinical_tables(spark, folder).items()
    )


def date_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored dates that are full, partial, invalid or missing."""
    return profile_dates(read_clinical_tables(spark, folder))


def orphan_patient_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return patients referenced by clinical records but never loaded, so they can be backfilled."""
    return find_orphans(read_clinical_tables(spark, folder))


def load_lag_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Report how long clinical records take to reach the warehouse, by load month."""
    return measure_load_lag(read_clinical_tables(spark, folder, EVENT_KINDS))
