"""Compaction of the small files produced by frequent loads."""

import logging
from dataclasses import dataclass
from math import ceil

from chartmill.sources import files
from chartmill.sources.tables import Table

logger = logging.getLogger(__name__)

DEFAULT_FILE_BYTES = 128 * 2**20
COMPACTION_TAG_PREFIX = "compacted"

# Compacted loads are recompacted while they remain small, and each compaction leaves a superseded copy on disk.
_AUTO_COMPACT_FILE_BYTES = 16 * 2**20
_AUTO_COMPACT_LOAD_THRESHOLD = 24


@dataclass(frozen=True)
class CompactionResult:
    """File counts before and after a compaction, and the `superseded` folders the table no longer references."""

    files_before: int
    files_after: int
    superseded: list[str]


def compact(
    table: Table, target_file_bytes: int = DEFAULT_FILE_BYTES
) -> CompactionResult:
    """Rewrite loads whose average file size is at most half the target into files near the target size.

    The new files and the untouched loads are committed as the next table version in one atomic rename,
    so an interruption cannot lose or duplicate rows. Old files are kept for in-flight readers; deleting
    them is left to the retention policy. If a load commits concurrently, the compaction fails and
    leaves the table unchanged.
    """
    files_before = len(table.read().inputFiles())
    _merge_small_loads(table, target_file_bytes)
    files_after = len(table.read().inputFiles())
    logger.info(
        "Compacted %s from %d files into %d", table.folder, files_before, files_after
    )
    return CompactionResult(files_before, files_after, table.superseded())


def auto_compact(table: Table) -> None:
    """Compact small loads once the new load count reaches the threshold, to keep reads from slowing down."""
    if table.count_new_loads() >= _AUTO_COMPACT_LOAD_THRESHOLD:
        _merge_small_loads(table, _AUTO_COMPACT_FILE_BYTES)


def _merge_small_loads(table: Table, target_file_bytes: int) -> None:
    loads = table.loads()
    load_sizes = files.get_folder_sizes(table.spark, loads)
    small_loads = {
        load: size
        for load, size in load_sizes.items()
        if 2 * size.bytes <= size.files * target_file_bytes
    }
    num_partitions = max(
        1, ceil(sum(size.bytes for size in small_loads.values()) / target_file_bytes)
    )
    if num_partitions < sum(size.files for size in small_loads.values()):
        df = table.read(list(small_loads))
        if num_partitions == 1:
            compacted_df = df.coalesce(1)
        else:
            compacted_df = (
                df.repartitionByRange(num_partitions, table.key)
                if table.key
                else df.repartition(num_partitions)
            )
        retained_loads = [load for load in loads if load not in small_loads]
        table.rewrite(
            compacted_df,
            files.generate_unique_name(COMPACTION_TAG_PREFIX),
            retained_loads,
            based_on=loads,
        )
