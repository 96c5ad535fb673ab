"""Versioned Parquet tables with atomic writes.

    <table>/v00000001/load=<tag>/part-*.parquet

Each write goes to a hidden staging directory and is then renamed into place. An append adds a `load=`
directory to the latest version; a rewrite creates the next version. A rewrite can retain loads from earlier
versions in place, recording each with an empty marker directory `_kept/<version>/load=<tag>`.

Writes are idempotent per tag: repeating a write with the same tag is a no-op, so micro-batches can be
replayed safely. A table requires a single writer at a time and a file system with atomic renames.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chartmill.operators.frames import conform_to_schema, create_empty_df
from chartmill.schemas import ColumnTypes, to_ddl
from chartmill.sources import files

_VERSION_GLOB = "v[0-9]*"
_RETAINED_MARKER = "_kept"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job modified a table while this job was computing from it."""


class Table:
    """A table with a declared schema, stored in its own directory.

    If `key` is set, files are sorted by it so that selective key lookups can skip most of the data.
    `editions_kept` sets version retention for reports that are repeatedly overwritten in full. It only
    applies to versions written by this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: ColumnTypes,
        editions_kept: int | None = None,
        key: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.columns = columns
        self.key = key
        self._editions_kept = editions_kept
        self._own_versions: list[files.OwnFolder] = []

    def versions(self) -> list[str]:
        """List the version directories, oldest first."""
        return files.glob_paths(self.spark, self.folder, _VERSION_GLOB)

    def loads(self) -> list[str]:
        """List the load directories that make up the table's current contents."""
        if not (versions := self.versions()):
            return []
        root = versions[-1].rpartition("/")[0]
        retained_loads = [
            f"{root}/{load}" for load in self.kept_by(files.get_basename(versions[-1]))
        ]
        return retained_loads + files.glob_paths(self.spark, versions[-1], "load=*")

    def kept_by(self, version: str) -> list[str]:
        """List the loads that the named version retains from earlier versions, as `<version>/load=<tag>`."""
        markers = files.glob_paths(
            self.spark, f"{self.folder}/{version}/{_RETAINED_MARKER}", "*/*"
        )
        return [marker.rpartition(f"/{_RETAINED_MARKER}/")[2] for marker in markers]

    def count_new_loads(self) -> int:
        """Count the loads since the last rewrite, including the rewrite itself."""
        return sum(
            len(files.glob_paths(self.spark, version, "load=*"))
            for version in self.versions()[-1:]
        )

    def written(self, tag_prefix: str = "") -> list[str]:
        """List all loads whose tag starts with `tag_prefix`, including superseded ones."""
        return files.glob_paths(
            self.spark, self.folder, f"{_VERSION_GLOB}/load={tag_prefix}*"
        )

    def superseded(self) -> list[str]:
        """List the loads that have been replaced by a rewrite."""
        return sorted(set(self.written()) - set(self.loads()))

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return self._folder_of(tag) is not None

    def require_unchanged(self, expected_loads: list[str]) -> None:
        """Raise if the table's loads differ from `expected_loads`. This detects concurrent writes but is not a lock."""
        if self.loads() != expected_loads:
            raise ConcurrentWriteError(f"another job wrote to {self.folder} meanwhile")

    def create(self) -> str:
        """Create the table if it does not exist, and return its latest version directory."""
        if versions := self.versions():
            return versions[-1]
        files.make_folder(self.spark, self._version(1))
        return self._version(1)

    def read(self, loads: list[str] | None = None) -> DataFrame:
        """Read the current snapshot, or the given load directories. The result is empty if there are no loads.

        Directories are listed explicitly because Spark treats two scans of the same directory as the same
        data, and would confuse reads from before and after an append.
        """
        loads = self.loads() if loads is None else loads
        return (
            self.spark.read.schema(to_ddl(self.columns)).parquet(*loads)
            if loads
            else create_empty_df(self.spark, self.columns)
        )

    def stage(self, df: DataFrame, tag: str) -> "StagedRows":
        """Write rows to a staging directory that is not visible to readers."""
        if committed_path := self._folder_of(tag):
            return StagedRows(self, tag, committed_path, None)
        with self._staged(df, tag) as staging:
            return StagedRows(self, tag, f"{staging.path}/load={tag}", staging)

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append rows to the table and return them as stored."""
        staged = self.stage(df, tag or files.generate_unique_name("append"))
        staged.commit()
        return staged.read()

    def rewrite(
        self,
        df: DataFrame,
        tag: str | None = None,
        retained_loads: Sequence[str] = (),
        based_on: list[str] | None = None,
    ) -> None:
        """Replace the table's contents with `df` plus `retained_loads`. `df` may be derived from the table itself.

        Raises `ConcurrentWriteError` if the table's loads no longer match `based_on` (default: the loads at call time).
        """
        tag = tag or files.generate_unique_name("rewrite")
        if self.has(tag):
            return
        versions = self.versions()
        expected_loads = self.loads() if based_on is None else based_on
        latest_version = (
            int(files.get_basename(versions[-1]).removeprefix("v")) if versions else 0
        )
        with self._staged(df, tag) as version_dir:
            for load in retained_loads:
                files.make_folder(
                    self.spark,
                    "/".join(
                        [version_dir.path, _RETAINED_MARKER, *load.split("/")[-2:]]
                    ),
                )
            self.require_unchanged(expected_loads)
            version_dir.rename(self._version(latest_version + 1))
        self._own_versions.append(version_dir)
        if self._editions_kept and len(self._own_versions) > self._editions_kept:
            self._own_versions.pop(0).remove()

    def write_files(self, df: DataFrame, folder: str) -> None:
        """Write rows to a new directory using the table's schema, matching columns by name."""
        df = conform_to_schema(df, self.columns)
        (df.sortWithinPartitions(self.key) if self.key else df).write.parquet(folder)

    def unfinished(self) -> dict[str, str]:
        """Return the directories of staged writes that were neither committed nor discarded, keyed by tag."""
        folders = files.glob_paths(self.spark, self.folder, "_staging-*/load=*")
        return {
            files.get_basename(folder).removeprefix("load="): folder
            for folder in folders
        }

    @contextmanager
    def _staged(self, df: DataFrame, tag: str) -> Iterator[files.OwnFolder]:
        """Yield a hidden staging directory with `df` as its only load. Delete it if the write or the block fails."""
        staging = files.OwnFolder(self.spark, self.folder, "_staging")
        try:
            self.write_files(df, f"{staging.path}/load={tag}")
            yield staging
        except BaseException:
            staging.remove()
            raise

    def _version(self, number: int) -> str:
        return f"{self.folder}/v{number:08d}"

    def _folder_of(self, tag: str) -> str | None:
        return next(
            iter(
                files.glob_paths(self.spark, self.folder, f"{_VERSION_GLOB}/load={tag}")
            ),
            None,
        )


@dataclass
class StagedRows:
    """A staged write waiting to be committed to its table. `staging` is None once committed."""

    table: Table
    tag: str
    folder: str
    staging: files.OwnFolder | None

    def read(self) -> DataFrame:
        """Read the written rows. A DataFrame obtained before `commit` is invalid afterwards."""
        return self.table.read([self.folder])

    def commit(self) -> None:
        """Commit the staged rows to the table."""
        if self.staging:
            target = f"{self.table.create()}/load={self.tag}"
            files.rename(self.table.spark, self.folder, target)
            self.staging.remove()
            self.folder, self.staging = target, None

    def discard(self) -> None:
        """Delete the staged rows unless they have been committed."""
        if self.staging:
            self.staging.remove()
