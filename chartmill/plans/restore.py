"""Initialize a warehouse from a snapshot, such as tables exported from a legacy system."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import functions as F

from chartmill.plans.compaction import DEFAULT_FILE_BYTES
from chartmill.schemas import WAREHOUSE_TABLES
from chartmill.session import run_concurrently
from chartmill.sources import files
from chartmill.sources.datasets import read_table
from chartmill.sources.tables import Table
from chartmill.sources.warehouse import Warehouse


def restore_tables(
    snapshot: str, warehouse: Warehouse, names: Iterable[str] = WAREHOUSE_TABLES
) -> None:
    """Copy the named tables into the warehouse, raising `FileExistsError` if any already exist."""
    tables = {name: warehouse.table(name) for name in names}
    if existing_tables := [name for name, table in tables.items() if table.versions()]:
        raise FileExistsError(
            f"{warehouse.folder} already has {', '.join(existing_tables)}"
        )
    run_concurrently(
        warehouse.spark,
        [
            partial(_restore_table, snapshot, name, table)
            for name, table in tables.items()
        ],
    )


def _restore_table(snapshot: str, name: str, table: Table) -> None:
    """Restore one table. As with large loads, range-partition by key if it exceeds the target file size."""
    spark = table.spark
    source_path = f"{snapshot}/{name}.parquet"
    df = read_table(spark, snapshot, name)
    if (
        table.key
        and files.exists(spark, source_path)
        and files.get_total_bytes(spark, source_path) > DEFAULT_FILE_BYTES
    ):
        df = df.repartitionByRange(table.key, F.hash(*df.columns))
    table.rewrite(df, "restored")
