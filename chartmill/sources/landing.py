"""Read and write the landing zone: downloaded Bundle pages as JSON files, one directory per resource type.

    <landing>/<ResourceType>/<page_id>.json           one raw response
    <landing>/<ResourceType>/<delivery>/part-*.json   JSON Lines, one page per line

The first layout is what a simple downloader writes. The second packs many pages into splittable files
with the columns of `LANDED_PAGES_SCHEMA`, and is preferred for large volumes. In both, `page_id`
defines the arrival order. The id is built from all digits in the file name, so a zero-padded
`<run>-<page>.json` works too. Files may be gzipped.

No JSON file or line is silently skipped. Empty files, files with no digit in their name and lines that
are not a complete page are flagged `is_broken` and go to the rejects table. The load fails if a file name
has too many digits, or starts with `_` or `.` and is therefore hidden from Spark.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartmill.operators.frames import create_literal_df, create_empty_df, union_by_name
from chartmill.operators.json_objects import parse_json_object
from chartmill.schemas import LANDED_PAGES_SCHEMA, RESOURCE_KINDS, ResourceKind, to_ddl
from chartmill.session import run_concurrently
from chartmill.sources import files

# By default, a file stream ignores files more than a week older than the newest one.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_JSON_FILE_GLOB = "*.{json,json.gz,JSON,JSON.gz}"
_PACKED_PREFIX = "part-"
_OTHER_TYPES_FOLDER = "Other"


def land_pages(
    pages: DataFrame, landing: str, kinds: Sequence[ResourceKind] = RESOURCE_KINDS
) -> None:
    """Write pages to the landing zone as JSON Lines. Each resource type's files are published atomically.

    A directory is created for each of `kinds`, even if it has no pages. All other types share one that is never loaded.
    """
    spark = pages.sparkSession
    resource_types = [kind.resource_type for kind in kinds]
    type_col = F.col("resource_type")
    partition_col = F.when(type_col.isin(resource_types), type_col).otherwise(
        _OTHER_TYPES_FOLDER
    )
    delivery_id = files.generate_unique_name("delivery")
    with files.OwnFolder(spark, landing, "_staging") as staging:
        pages.withColumn("folder", partition_col).write.partitionBy("folder").json(
            staging.path
        )
        for name in [*resource_types, _OTHER_TYPES_FOLDER]:
            files.make_folder(spark, f"{landing}/{name}")
            if files.exists(spark, partition_path := f"{staging.path}/folder={name}"):
                files.rename(spark, partition_path, f"{landing}/{name}/{delivery_id}")


def read_pages(spark: SparkSession, landing: str, resource_type: str) -> DataFrame:
    """Read one type's pages as `LANDED_PAGES_SCHEMA` plus `file` and `is_broken`. Its directory must exist."""
    pages = _scan_pages(spark, lambda: spark.read, landing, resource_type)
    empty_files = find_empty_files(spark, landing, resource_type)
    return (
        pages
        if empty_files is None
        else union_by_name([pages, to_malformed_pages(empty_files, resource_type)])
    )


def find_empty_files(
    spark: SparkSession, landing: str, resource_type: str
) -> DataFrame | None:
    """Return one type's empty files in a `file` column, or None. Raise on hidden files, which scans also skip."""
    folder = f"{landing}/{resource_type}"
    if hidden_paths := [
        path
        for subdir in ("", "*/")
        for path in files.glob_paths(spark, folder, f"{subdir}[_.]{_JSON_FILE_GLOB}")
    ]:
        raise ValueError(f"cannot read the hidden file {hidden_paths[0]}")
    paths = files.empty_files(spark, folder, _JSON_FILE_GLOB)
    return (
        create_literal_df(spark, {"file": "string"}, [(path,) for path in paths])
        if paths
        else None
    )


def to_malformed_pages(empty_files: DataFrame, resource_type: str) -> DataFrame:
    """Convert each empty `file` to a page flagged `is_broken`."""
    page_id = _parse_page_id(F.substring_index("file", "/", -1))
    return empty_files.withColumns(
        {
            "page_id": page_id,
            "resource_type": F.lit(resource_type),
            "body": F.lit(""),
            "is_broken": F.lit(True),
        }
    )


def read_all_pages(spark: SparkSession, landing: str) -> DataFrame:
    """Read the pages of every resource type in the landing zone."""
    resource_types = [
        files.get_basename(path) for path in files.glob_paths(spark, landing, "[A-Z]*")
    ]
    page_dfs = run_concurrently(
        spark, [partial(read_pages, spark, landing, name) for name in resource_types]
    )
    return union_by_name([create_empty_df(spark, LANDED_PAGES_SCHEMA), *page_dfs])


def stream_pages(spark: SparkSession, landing: str, resource_type: str) -> DataFrame:
    """Stream pages like `read_pages`, excluding empty files. Each batch includes all new files, regardless of age."""
    return _scan_pages(
        spark,
        lambda: spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS),
        landing,
        resource_type,
    )


def _scan_pages(
    spark: SparkSession, reader_factory: Callable, landing: str, resource_type: str
) -> DataFrame:
    folder = f"{landing}/{resource_type}"
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"input folder {folder} does not exist")

    def read_text(pattern: str, whole_text: bool) -> DataFrame:
        text_df = reader_factory().text(
            folder,
            wholetext=whole_text,
            pathGlobFilter=pattern,
            recursiveFileLookup=True,
        )
        return text_df.selectExpr(
            "value", "_metadata.file_path AS file", "_metadata.file_name AS name"
        )

    packed_pages = _parse_packed_pages(
        read_text(_PACKED_PREFIX + _JSON_FILE_GLOB, whole_text=False)
    )
    single_pages = read_text(_JSON_FILE_GLOB, whole_text=True).filter(
        ~F.col("name").startswith(_PACKED_PREFIX)
    )
    single_pages = single_pages.select(
        "file",
        _parse_page_id(F.col("name")).alias("page_id"),
        F.col("value").alias("body"),
    )
    return union_by_name([packed_pages, single_pages]).withColumns(
        {
            "resource_type": F.coalesce("resource_type", F.lit(resource_type)),
            "is_broken": F.col("page_id").isNull(),
        }
    )


def _parse_packed_pages(lines: DataFrame) -> DataFrame:
    """Parse one page per line. A truncated or otherwise malformed line gets a null id and its raw text as the body."""
    string_schema = to_ddl(dict.fromkeys(LANDED_PAGES_SCHEMA, "string"))
    parsed_df = parse_json_object(
        lines.filter("value != ''"), F.col("value"), string_schema, "page"
    )
    metadata_exprs = [
        f"try_cast(page.{name} AS {dtype}) AS {name}"
        for name, dtype in LANDED_PAGES_SCHEMA.items()
        if name != "body"
    ]
    return parsed_df.selectExpr(
        *metadata_exprs, "if(page.page_id IS NULL, value, page.body) AS body", "file"
    )


def _parse_page_id(file_name: Column) -> Column:
    digits = F.regexp_replace(file_name, r"\D", "")
    overflow_error = F.raise_error(F.concat(F.lit("too many digits in "), file_name))
    return F.when(digits != "", F.coalesce(digits.try_cast("bigint"), overflow_error))
