"""Single-file CSV I/O in a spreadsheet-friendly format: UTF-8, one header row, quotes escaped by doubling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartmill.sources import files

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    report: DataFrame, order: Sequence[Column], folder: str, file_name: str
) -> None:
    """Write an aggregated report to a single CSV file. Nulls and empty strings both become empty fields."""
    spark = report.sparkSession
    with files.OwnFolder(spark, folder, "_staging") as staging:
        report.coalesce(1).sortWithinPartitions(*order).write.csv(
            staging.path, emptyValue="", **_CSV_OPTIONS
        )
        (part_file,) = files.glob_paths(spark, staging.path, "part-*.csv")
        files.publish_file(spark, part_file, f"{folder}/{file_name}")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file written by `write_csv` and add a 1-based `row_no` column."""
    df = spark.read.csv(
        path,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
    # A multiline CSV is not splittable, so it is read as one partition and the ids are consecutive.
    return df.withColumn("row_no", (F.monotonically_increasing_id() + 1).cast("int"))
