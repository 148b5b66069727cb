"""Small-file compaction. Rows are unchanged, and readers never see a partial rewrite."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.types import ArrayType

from camtally.sources.tables import SnapshotTable

TARGET_FILE_BYTES = 128 << 20


def compact(
    table: SnapshotTable,
    target_bytes: int = TARGET_FILE_BYTES,
    partitions: Iterable[str] | None = None,
) -> list[str]:
    """Compact until each partition has at most one small file; return the changed partitions.

    Files of at least half the target size are skipped, so compaction is idempotent. In a
    clustered table, the new files of a partition cover non-overlapping ranges.
    """
    names = table.partitions() if partitions is None else partitions
    pending = _find_small_files(table, names, target_bytes)
    changed = sorted(pending)
    while pending:
        n_files = {
            name: sum(sizes.values()) // target_bytes for name, sizes in pending.items()
        }
        for name in pending:
            if n_files[name] > 1:
                df = table.read_folders(pending[name])
                repartition = (
                    df.repartitionByRange if table.cluster_by else df.repartition
                )
                table.replace_files(
                    pending[name], repartition(n_files[name], *table.cluster_by)
                )
        # Compact all partitions that need only one output file in a single job.
        if single_file := [name for name in pending if n_files[name] <= 1]:
            files = [file for name in single_file for file in pending[name]]
            df = table.read_folders(files)
            table.replace_files(
                files, _repartition_by_index(df, table.partition_by, single_file)
            )
        pending = _find_small_files(table, pending, target_bytes)
    return changed


def find_fragmented_partitions(
    table: SnapshotTable, partitions: Iterable[str], min_writes: int
) -> list[str]:
    """Return the partitions that contain small files from at least `min_writes` writes."""
    candidates = [
        name for name in partitions if len(table.folders([name])) >= min_writes
    ]
    return [
        name
        for name, files in _find_small_files(
            table, candidates, TARGET_FILE_BYTES
        ).items()
        if len({file.partition("/")[0] for file in files}) >= min_writes
    ]


def _repartition_by_index(
    df: DataFrame, column: str | None, partitions: list[str]
) -> DataFrame:
    """Assign each table partition to its own task by index, avoiding hash collisions."""
    if not column:
        return df.repartition(1)
    partition_values = lit(partitions).cast(ArrayType(df.schema[column].dataType))
    partition_index = array_position(partition_values, col(column)) - 1
    return df.repartitionById(len(partitions), partition_index.cast("int"))


def _find_small_files(
    table: SnapshotTable, partitions: Iterable[str], target_bytes: int
) -> dict[str, dict[str, int]]:
    """Return the small files and their sizes for each partition that has more than one."""
    small_files = {
        name: {
            file: size
            for file, size in table.files([name]).items()
            if size < target_bytes / 2
        }
        for name in partitions
    }
    return {name: files for name, files in small_files.items() if len(files) > 1}
