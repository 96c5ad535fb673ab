"""File and folder operations for any Hadoop-compatible file system."""

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class FolderSize(NamedTuple):
    """The count and total size of the data files in a folder, excluding subfolders."""

    files: int = 0
    bytes: int = 0


@lru_cache(maxsize=32)
def _get_java_class(
    spark: SparkSession, name: str, package: str = "org.apache.hadoop.fs"
):
    return getattr(spark._jvm, f"{package}.{name}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_basename(path: str) -> str:
    """Return the last component of a path."""
    return path.rpartition("/")[2]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern."""
    escaped_folder = "".join(
        f"\\{char}" if char in "\\*?[]{}" else char for char in folder
    )
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{escaped_folder}/{pattern}")
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Fetch all paths from the JVM as one string to avoid a slow Py4J round trip per path.
    paths = _get_java_class(spark, "Predef", "scala").genericWrapArray(
        _get_java_class(spark, "FileUtil").stat2Paths(statuses)
    )
    return sorted(paths.mkString("\0").split("\0"))


def get_folder_sizes(
    spark: SparkSession, folders: Sequence[str]
) -> dict[str, FolderSize]:
    """Return the sizes of folders found by `glob_paths`, using Spark's file listing without opening any files."""
    sizes = dict.fromkeys(folders, FolderSize())
    if folders:
        files_df = spark.read.format("binaryFile").load(list(folders))
        totals = files_df.groupBy(F.regexp_replace("path", "/[^/]*$", "")).agg(
            F.count("*"), F.sum("length")
        )
        sizes |= {folder: FolderSize(*size) for folder, *size in totals.collect()}
    return sizes


def empty_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return paths of empty files under `folder` that match `pattern`. Spark lists these but skips them in scans."""
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    if files_df.count() == len(files_df._jdf.inputFiles()):
        return []
    scanned_files = files_df.select("_metadata.file_path").toLocalIterator()
    paths = {urlsplit(uri).path for uri in files_df.inputFiles()} - {
        urlsplit(uri).path for (uri,) in scanned_files
    }
    return sorted(map(unquote, paths))


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder, recursively."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising `FileExistsError` if the target exists."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_java_class(spark, "Path")(source), target_path):
        raise OSError(f"could not rename {source} to {target}")


def publish_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a completed file to its final path in a single rename, overwriting any existing file."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_context = _get_java_class(spark, "FileContext").getFileContext(
        fs.getUri(), hadoop_conf
    )
    rename_enum = _get_java_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context.rename(_get_java_class(spark, "Path")(source), target_path, options)


class OwnFolder:
    """A uniquely named folder owned by the current run. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{generate_unique_name(prefix)}"
        self._spark = spark

    def rename(self, target: str) -> None:
        """Rename the folder, raising `FileExistsError` if the target exists."""
        rename(self._spark, self.path, target)
        self.path = target

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        make_folder(self._spark, self.path)
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()


def generate_unique_name(prefix: str) -> str:
    """Append a random UUID to `prefix` to avoid name collisions between runs."""
    return f"{prefix}-{uuid4().hex}"
