"""Command-line interface. Commands exit with status 1 if any table fails to load."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from chartmill import catalog
from chartmill.plans.adhoc import warehouse_sql
from chartmill.plans.backfill import run_backfill
from chartmill.plans.compaction import DEFAULT_FILE_BYTES, compact
from chartmill.plans.etl import load_landing, summarize_run
from chartmill.plans.export import export_reports
from chartmill.plans.restore import restore_tables
from chartmill.schemas import RESOURCE_KINDS, STORED_TABLES
from chartmill.session import build_session
from chartmill.sources.datasets import read_raw_resources, read_table
from chartmill.sources.warehouse import Warehouse
from chartmill.streaming.alerts import start_alerts
from chartmill.streaming.ingest import ingest_stream
from chartmill.streaming.inputs import stream_raw_resources, stream_table
from chartmill.streaming.sinks import LiveReport
from chartmill.streaming.summaries import (
    start_encounter_trends,
    start_lab_summary,
    start_run_health,
)

_MIB = 2**20


def _load(options: Namespace) -> int:
    warehouse = Warehouse(build_session(), options.warehouse)
    results = load_landing(options.landing, warehouse, max_records=options.max_records)
    summarize_run(warehouse, results).show(truncate=False)
    return 0 if all(result.succeeded for result in results) else 1


def _stream(options: Namespace) -> int:
    warehouse = Warehouse(build_session(), options.warehouse)
    failed = ingest_stream(
        options.landing,
        warehouse,
        options.checkpoint,
        interval=options.every,
        max_files_per_batch=options.max_files,
    )
    return 1 if failed else 0


def _run_streaming_report(
    start: Callable[..., LiveReport], stream_df: DataFrame, options: Namespace
) -> None:
    report = start(
        stream_df,
        output=options.output,
        checkpoint=options.checkpoint,
        interval=options.every,
    )
    report.query.awaitTermination()
    report.published.read().show(truncate=False)


def _watch_table(
    name: str, start: Callable[..., LiveReport], options: Namespace
) -> None:
    table = Warehouse(build_session(), options.warehouse).table(name)
    _run_streaming_report(start, stream_table(table, options.checkpoint), options)


def _watch_encounters(options: Namespace) -> None:
    _run_streaming_report(
        start_encounter_trends,
        stream_raw_resources(build_session(), options.inbox),
        options,
    )


def _alert(options: Namespace) -> None:
    spark = build_session()
    start = partial(
        start_alerts, known=read_table(spark, options.folder, "observations")
    )
    _run_streaming_report(start, stream_raw_resources(spark, options.inbox), options)


def _backfill(options: Namespace) -> None:
    spark = build_session()
    raw_dfs = {
        kind: read_raw_resources(spark, options.snapshot, kind)
        for kind in RESOURCE_KINDS
    }
    _output_result(
        run_backfill(raw_dfs, Warehouse(spark, options.warehouse)).orderBy(
            "load_day", "table_name"
        ),
        options,
    )


def _restore(options: Namespace) -> None:
    restore_tables(options.snapshot, Warehouse(build_session(), options.warehouse))


def _compact(options: Namespace) -> None:
    result = compact(
        Warehouse(build_session(), options.warehouse).table(options.table),
        options.file_mib * _MIB,
    )
    print(
        f"{options.table}: {result.files_before} files before, {result.files_after} after"
    )
    for folder in result.superseded:
        print(f"no longer read: {folder}")


def _export(options: Namespace) -> None:
    for file_name in export_reports(build_session(), options.folder, options.output):
        print(f"{options.output}/{file_name}")


def _sql(options: Namespace) -> None:
    _output_result(
        warehouse_sql(build_session(), options.folder, options.statement), options
    )


def _report(options: Namespace) -> None:
    _output_result(
        catalog.REPORTS[options.name](
            build_session(), options.folder, **dict(options.parameters)
        ),
        options,
    )


def _list_reports(_: Namespace) -> None:
    for section, reports in catalog.SECTIONS.items():
        print(section)
        for report in reports:
            optional_params = list(inspect.signature(report).parameters.values())[2:]
            defaults = "".join(
                f" [{parameter.name}={parameter.default}]"
                for parameter in optional_params
            )
            print(f"  {report.__name__:31}{report.__doc__.splitlines()[0]}{defaults}")


def _output_result(result_df: DataFrame, options: Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _parameter(assignment: str) -> tuple[str, int | date | None]:
    name, _, value = assignment.partition("=")
    if value == "none":
        return name, None
    return name, int(value) if value.isdigit() else date.fromisoformat(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chartmill", description="Load FHIR R4 records and report on them."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    load_parser = add_command(
        "load", _load, "load landed pages into the warehouse", "landing", "warehouse"
    )
    load_parser.add_argument(
        "--max-records", type=int, help="take only this many entries of each type"
    )

    stream_parser = add_command(
        "stream",
        _stream,
        "load only newly landed pages",
        "landing",
        "warehouse",
        "checkpoint",
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="most files per batch and type"
    )
    watch_labs = partial(_watch_table, "observations", start_lab_summary)
    watch_runs = partial(_watch_table, "run_log", start_run_health)
    sink_args = ("output", "checkpoint")
    for command_parser in (
        stream_parser,
        add_command(
            "watch-labs",
            watch_labs,
            "keep the lab summary current",
            "warehouse",
            *sink_args,
        ),
        add_command(
            "watch-runs",
            watch_runs,
            "keep the weekly run health current",
            "warehouse",
            *sink_args,
        ),
        add_command(
            "watch-encounters",
            _watch_encounters,
            "count arriving raw encounters by month",
            "inbox",
            *sink_args,
        ),
        add_command(
            "alert",
            _alert,
            "alert on arriving abnormal results that a folder lacks",
            "inbox",
            "folder",
            *sink_args,
        ),
    ):
        command_parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, with a batch every '5 minutes', say",
        )

    add_command(
        "restore",
        _restore,
        "start a warehouse from a snapshot's tables",
        "snapshot",
        "warehouse",
    )
    add_command(
        "export",
        _export,
        "write the four main reports as CSV files",
        "folder",
        "output",
    )

    compact_parser = add_command(
        "compact", _compact, "merge a table's small files", "warehouse"
    )
    compact_parser.add_argument("table", choices=STORED_TABLES)
    compact_parser.add_argument(
        "--file-mib",
        type=int,
        default=DEFAULT_FILE_BYTES // _MIB,
        help="target file size",
    )

    backfill_parser = add_command(
        "backfill",
        _backfill,
        "load a snapshot's raw resources day by day",
        "snapshot",
        "warehouse",
    )
    sql_parser = add_command("sql", _sql, "run a read-only SQL query", "folder")
    sql_parser.add_argument("statement")
    report_parser = add_command("report", _report, "run a report", "folder")
    report_parser.add_argument(
        "name",
        choices=catalog.REPORTS,
        metavar="name",
        help="see the command 'reports'",
    )
    report_parser.add_argument(
        "parameters",
        nargs="*",
        type=_parameter,
        help="such as limit=none or train_before=2026-01-01",
    )
    for command_parser_with_output in (backfill_parser, sql_parser, report_parser):
        command_parser_with_output.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        command_parser_with_output.add_argument(
            "--rows",
            type=int,
            default=50,
            help="rows to print when there is no --output",
        )

    add_command("reports", _list_reports, "list the reports")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chartmill").setLevel(logging.INFO)
    return options.run(options) or 0
