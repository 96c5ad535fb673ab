"""The warehouse: four clinical tables, the run log and the rejects table, under one root directory."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.operators.frames import create_literal_df
from chartmill.schemas import RESOURCE_KINDS, STORED_TABLES, WAREHOUSE_TABLES
from chartmill.sources import files
from chartmill.sources.tables import Table

SUCCESS = "success"

_TABLE_KEYS = {kind.table: kind.key for kind in RESOURCE_KINDS}

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime truncated to seconds. This is the default clock."""
    return datetime.now(UTC).replace(microsecond=0, tzinfo=None)


class LogEntry(NamedTuple):
    """A run log entry for one load of one table."""

    run_at: datetime
    resource: str
    records_extracted: int
    records_loaded: int
    status: str = SUCCESS

    @classmethod
    def failure(cls, run_at: datetime, resource: str, error: Exception) -> "LogEntry":
        """Create the entry for a failed load, with zero counts and the first line of the error message."""
        java_error = getattr(error, "java_exception", None)
        message = (java_error.toString() if java_error else str(error)).strip() or type(
            error
        ).__name__
        return cls(run_at, resource, 0, 0, f"failed: {message.splitlines()[0]}")


class Warehouse:
    """The tables under one root directory. Only one job at a time may write to them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._run_id_lock = Lock()

    def table(self, name: str) -> Table:
        """Return a clinical table, the run log or the rejects table by name."""
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            STORED_TABLES[name],
            key=_TABLE_KEYS.get(name),
        )

    @property
    def rejects(self) -> Table:
        """The table of pages and resources that could not be loaded."""
        return self.table("rejects")

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def prepare(self) -> None:
        """Create any of the five tables that are missing, and recover log entries for loads a killed job committed."""
        for name in WAREHOUSE_TABLES:
            self.table(name).create()
        run_log = self.table("run_log")
        for tag, folder in run_log.unfinished().items():
            if any(self.table(name).has(tag) for name in _TABLE_KEYS):
                run_log.append(run_log.read([folder]), tag)

    def log(self, entries: Sequence[LogEntry]) -> range:
        """Append entries to the run log and return the consecutive run ids assigned to them."""
        with self.logging(entries, files.generate_unique_name("append")) as run_ids:
            return run_ids

    @contextmanager
    def logging(self, entries: Sequence[LogEntry], tag: str) -> Iterator[range]:
        """Log entries for the load that the `with` block commits under the same tag, and yield their run ids.

        The entries are staged before the block and committed after it. If the job is killed in
        between, `prepare` recovers them, provided that the load was committed.
        """
        run_ids = self._take_run_ids(len(entries))
        run_log = self.table("run_log")
        log_rows = [
            (run_id, *entry) for run_id, entry in zip(run_ids, entries, strict=True)
        ]
        staged = run_log.stage(
            create_literal_df(self.spark, run_log.columns, log_rows), tag
        )
        try:
            yield run_ids
        except Exception:
            staged.discard()
            raise
        staged.commit()

    def _take_run_ids(self, count: int) -> range:
        """Allocate the next `count` run ids. The last id is stored as a directory name to avoid scanning the log."""
        counter_dir = f"{self.folder}/run_log/_last_run_id"
        with self._run_id_lock:
            if markers := files.glob_paths(self.spark, counter_dir, "*"):
                last_id = int(files.get_basename(markers[0]))
            else:
                latest_run = (
                    self.read("run_log")
                    .select("run_id")
                    .orderBy(F.desc("run_id"))
                    .first()
                )
                last_id = latest_run.run_id if latest_run else 0
                files.make_folder(self.spark, f"{counter_dir}/{last_id}")
            if count:
                files.rename(
                    self.spark,
                    f"{counter_dir}/{last_id}",
                    f"{counter_dir}/{last_id + count}",
                )
        return range(last_id + 1, last_id + count + 1)
