"""Parquet tables with atomic, snapshot-based commits.

Spark's overwrite mode deletes before it writes, so a failed job loses data and readers can see
partial results. Here each write is staged in a new folder, then committed by creating a small
versioned manifest that lists the table's folders:

    <path>/write=<id>/<column>=<value>/part-*.parquet
    <path>/_snapshots/0000000007.json

Until the manifest exists, readers see the previous snapshot. It also stores metadata (`notes`),
such as the last batch applied, so a job's progress and data are committed together. When only
some files in a folder are replaced, the manifest lists the remaining files instead of the folder.
"""

from __future__ import annotations

import json
import time
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import lru_cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from camtally.sources.storage import Storage

# Retention period for replaced files, so readers of an older snapshot can finish.
READER_GRACE_S = 3_600

SnapshotMetadata = Mapping[str, Any]

# Per table: paths this process wrote and when it replaced them. No other paths are ever deleted.
_WRITTEN: dict[str, set[str]] = defaultdict(set)
_REPLACED_AT: dict[str, dict[str, float]] = defaultdict(dict)


class WriteConflictError(RuntimeError):
    """Raised when a concurrent writer has already changed the same folders or metadata keys."""


@dataclass(frozen=True)
class Snapshot:
    """The folders of a committed table version, or of a staged write if `version` is 0."""

    schema: dict[str, Any] | None = None
    folders: Sequence[str] = ()
    notes: SnapshotMetadata = field(default_factory=dict)
    version: int = 0

    def partitions(self) -> list[str]:
        return sorted({_parse_partition_value(folder) for folder in self.folders})


class SnapshotTable:
    """A table handle that sees the snapshot it was opened at, plus its own commits.

    `partition_by` must be a non-null column of dates, numbers or strings without special
    characters. `cluster_by` sorts rows across a partition's files; end it with a unique column
    so that a skewed key can span multiple files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.cluster_by = tuple(cluster_by)
        self._storage = Storage(spark, path)
        self._made_here = _WRITTEN[self._storage.root]
        self._replaced_at = _REPLACED_AT[self._storage.root]
        self._file_sizes = lru_cache(100_000)(self._storage.file_sizes)
        self._current = self._latest()

    def refresh(self) -> SnapshotTable:
        """Load the latest snapshot to pick up commits from other writers."""
        self._current = self._latest()
        return self

    def step_back(self) -> None:
        """Point this handle at the previous snapshot version."""
        previous_version = self.version - 1
        self._current = (
            self._snapshot(_get_snapshot_path(previous_version))
            if previous_version > 0
            else Snapshot()
        )

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def version(self) -> int:
        return self._current.version

    @property
    def notes(self) -> dict[str, Any]:
        return dict(self._current.notes)

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return self._current.partitions()

    def partitions_of(self, df: DataFrame) -> list[Any]:
        """Return the distinct partition values in `df`."""
        return [value for (value,) in df.select(self.partition_by).distinct().collect()]

    def dates(self) -> list[date]:
        """Return the partition dates of a date-partitioned table, oldest first."""
        return [date.fromisoformat(value) for value in self.partitions()]

    def folders(self, partitions: Iterable[Any] | None = None) -> list[str]:
        """List the folders of the given partitions, or of the whole table."""
        if partitions is None:
            return list(self._current.folders)
        partition_values = {str(value) for value in partitions}
        return [
            folder
            for folder in self._current.folders
            if _parse_partition_value(folder) in partition_values
        ]

    def files(self, partitions: Iterable[Any] | None = None) -> dict[str, int]:
        """Return data file sizes by path for the given partitions, or for the whole table."""
        listings = (self._file_sizes(folder) for folder in self.folders(partitions))
        return {file: size for sizes in listings for file, size in sizes.items()}

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table."""
        return self.read_folders(self.folders(partitions))

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return self.read_draft(Snapshot(self._current.schema, sorted(folders)))

    def append(
        self,
        df: DataFrame,
        *,
        notes: SnapshotMetadata | None = None,
        regroup: bool = True,
    ) -> None:
        """Append `df` without modifying existing files."""
        self.publish(self.draft(df, regroup), (), notes)

    def overwrite(
        self,
        df: DataFrame,
        partitions: Iterable[Any] | None = None,
        *,
        notes: SnapshotMetadata | None = None,
        regroup: bool = True,
    ) -> None:
        """Atomically replace the given partitions, or the whole table, with `df`."""
        self.publish(self.draft(df, regroup), self.folders(partitions), notes)

    def replace_files(self, files: Iterable[str], df: DataFrame) -> None:
        """Replace the given data files with `df`, without repartitioning. Other files are kept."""
        files, staged = set(files), self.draft(df, regroup=False)
        affected_paths = (files | {file.rpartition("/")[0] for file in files}) & set(
            self.folders()
        )
        retained_files = []
        for path in affected_paths:
            if sibling_files := self._file_sizes(path).keys() - files:
                retained_files += sibling_files
                if path in self._made_here:
                    self._made_here ^= {path, *self._file_sizes(path)}
        self.publish(
            Snapshot(staged.schema, [*sorted(retained_files), *staged.folders]),
            affected_paths,
        )
        self._retire(files)

    def drop(self, partitions: Iterable[Any]) -> None:
        """Drop whole partitions without reading or writing any rows."""
        self.drop_folders(self.folders(partitions))

    def drop_folders(self, folders: Collection[str]) -> None:
        if folders:
            self.publish(Snapshot(self._current.schema), folders)

    def draft(self, df: DataFrame, regroup: bool = True) -> Snapshot:
        """Stage `df` in a new folder that is not visible to readers until published.

        `regroup` shuffles each table partition into a small number of files. Disable it when each
        task already holds only a few table partitions.
        """
        folder = f"write={uuid.uuid4().hex}"
        writer = self._lay_out(df, regroup).write
        if self.partition_by:
            writer.partitionBy(self.partition_by).parquet(self._storage.url(folder))
        else:
            writer.parquet(self._storage.url(folder))
        folders = self._data_folders(folder)
        self._made_here.update(folders)
        return Snapshot(df.schema.jsonValue(), folders)

    def read_draft(self, snapshot: Snapshot) -> DataFrame:
        schema = StructType.fromJson(snapshot.schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._storage.url, snapshot.folders)).select(
            *schema.names
        )

    def publish(
        self,
        staged: Snapshot,
        replacing: Iterable[str],
        notes: SnapshotMetadata | None = None,
    ) -> None:
        """Commit `staged` on top of the latest snapshot, removing the folders in `replacing`."""
        replaced_folders, notes = set(replacing), notes or {}
        while True:
            latest = self._latest()
            has_metadata_conflict = any(
                latest.notes.get(key) != self._current.notes.get(key) for key in notes
            )
            if has_metadata_conflict or not replaced_folders <= set(latest.folders):
                raise WriteConflictError(f"{self.path} was changed by another writer")
            retained_folders = [
                folder for folder in latest.folders if folder not in replaced_folders
            ]
            new_snapshot = Snapshot(
                staged.schema,
                [*retained_folders, *staged.folders],
                {**latest.notes, **notes},
                latest.version + 1,
            )
            if self._storage.create_text(
                _get_snapshot_path(new_snapshot.version),
                json.dumps(asdict(new_snapshot)),
            ):
                break
            if not self._storage.exists(_get_snapshot_path(new_snapshot.version)):
                raise OSError(f"Could not publish a snapshot of {self.path}")
        self._current = new_snapshot
        self._made_here.add(_get_snapshot_path(new_snapshot.version))
        self._retire({*replaced_folders, _get_snapshot_path(latest.version)})
        self.vacuum(READER_GRACE_S)

    def vacuum(self, retention_s: float = 0) -> None:
        """Delete paths that this process wrote and replaced at least `retention_s` seconds ago."""
        for path, replaced_at in list(self._replaced_at.items()):
            if time.monotonic() - replaced_at >= retention_s:
                self._storage.delete(path)
                self._made_here.discard(path)
                del self._replaced_at[path]

    def unused_folders(self) -> list[str]:
        """List folders and files not referenced by the latest snapshot, for external cleanup.

        They come from earlier runs or from uncommitted writes, which may still be in progress.
        """
        write_folders = [
            name for name in self._storage.children() if name.startswith("write=")
        ]
        data_folders = [
            folder
            for write_folder in write_folders
            for folder in self._data_folders(write_folder)
        ]
        referenced_paths = set(self._latest().folders)
        partial_folders = {
            path.rpartition("/")[0]
            for path in referenced_paths
            if path.endswith(".parquet")
        }
        all_paths = {
            *data_folders,
            *(
                file
                for folder in partial_folders
                for file in self._storage.file_sizes(folder)
            ),
        }
        return [
            self._storage.url(path)
            for path in sorted(all_paths - referenced_paths - partial_folders)
        ]

    def _retire(self, paths: set[str]) -> None:
        self._replaced_at.update(
            dict.fromkeys(self._made_here & paths, time.monotonic())
        )

    def _data_folders(self, write_folder: str) -> list[str]:
        if not self.partition_by:
            return [write_folder]
        return [
            f"{write_folder}/{name}"
            for name in self._storage.children(write_folder)
            if "=" in name
        ]

    def _lay_out(self, df: DataFrame, regroup: bool) -> DataFrame:
        """Distribute and sort `df` for writing. Range and rebalance shuffles both handle skew."""
        layout_cols = [name for name in (self.partition_by, *self.cluster_by) if name]
        if self.cluster_by:
            partitioned_df = df.repartitionByRange(*layout_cols) if regroup else df
            return partitioned_df.sortWithinPartitions(*layout_cols)
        return df.hint("rebalance", *layout_cols) if regroup and layout_cols else df

    def _latest(self) -> Snapshot:
        name = self._storage.last_match("_snapshots/*.json")
        return self._snapshot(f"_snapshots/{name}") if name else Snapshot()

    def _snapshot(self, path: str) -> Snapshot:
        return Snapshot(**json.loads(self._storage.read_text(path)))


def _get_snapshot_path(version: int) -> str:
    return f"_snapshots/{version:010d}.json"


def _parse_partition_value(folder: str) -> str:
    """Extract the value from `write=<id>/<column>=<value>`, or an empty string if unpartitioned."""
    return folder.partition("/")[2].partition("=")[2].partition("/")[0]
