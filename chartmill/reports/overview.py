"""Row counts for the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.operators.frames import union_by_name
from chartmill.sources.datasets import Tables, read_clinical_tables


def count_records(tables: Tables) -> DataFrame:
    """Return one (`table_name`, `record_count`) row per table, including empty tables."""
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("record_count"))
        for name, df in tables.items()
    )


def warehouse_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of records in each clinical table."""
    return count_records(read_clinical_tables(spark, folder))
