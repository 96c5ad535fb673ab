"""CSV export of the four main reports."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.operators.frames import unpivot_to_cells, union_by_name
from chartmill.reports import encounters, labs, medications, population
from chartmill.session import run_concurrently
from chartmill.sources.csv_files import read_csv, write_csv
from chartmill.sources.scratch import scratch_path


class _ExportSpec(NamedTuple):
    report: DataFrame
    order: Sequence[Column]


def export_reports(
    spark: SparkSession, folder: str, output: str
) -> dict[str, DataFrame]:
    """Write one CSV per report to `output`, overwriting existing files, and read each back as a DataFrame."""
    export_specs = {
        "patient_demographics.csv": _ExportSpec(
            population.patient_demographics(spark, folder),
            population.gender_sort_order(),
        ),
        "lab_results.csv": _ExportSpec(
            labs.lab_result_summary(spark, folder), labs.summary_sort_order()
        ),
        "medication_summary.csv": _ExportSpec(
            medications.medication_summary(spark, folder), medications.summary_order()
        ),
        "encounter_trends.csv": _ExportSpec(
            encounters.encounter_trends(spark, folder), encounters.trend_sort_order()
        ),
    }
    run_concurrently(
        spark,
        [
            partial(write_csv, *spec, output, file_name)
            for file_name, spec in export_specs.items()
        ],
    )
    return {
        file_name: read_csv(spark, f"{output}/{file_name}", spec.report.schema)
        for file_name, spec in export_specs.items()
    }


def export_report_csvs(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the reports, by default to scratch space, and return one row per cell of the written files."""
    exported_reports = export_reports(
        spark, folder, output or scratch_path(spark, "export")
    )
    return union_by_name(
        unpivot_to_cells(
            report_df.withColumn("file_name", F.lit(file_name)), "file_name", "row_no"
        )
        for file_name, report_df in exported_reports.items()
    )
