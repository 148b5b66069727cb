"""Shared streaming infrastructure: checkpointing, micro-batches and idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from camtally.model import BATCH_MARKER_PREFIX
from camtally.operators.compaction import compact, find_fragmented_partitions
from camtally.operators.totals import upsert_totals
from camtally.session import (
    PARQUET_TIMESTAMP_SETTINGS,
    materialize,
    configured,
    run_concurrently,
    get_shuffle_partitions,
)
from camtally.sources.tables import SnapshotMetadata, SnapshotTable, WriteConflictError

BATCH_INTERVAL = "10 seconds"

# Compact a partition once this many batches have appended to it.
MERGE_EVERY = 16

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# RocksDB keeps deduplication state on disk, not on the heap, and uploads only each batch's changes.
# Batches are cached too briefly to benefit from compression. Session settings take precedence.
_STREAM_DEFAULTS = {
    **PARQUET_TIMESTAMP_SETTINGS,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# Spark disables adaptive query execution (AQE) for stateful streams. Micro-batch writes are regular
# batch queries and need AQE to coalesce small partitions and split skewed ones.
_AQE_SETTINGS = {"spark.sql.adaptive.enabled": "true"}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, using an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def get_checkpoint_path(folder: str) -> str:
    """Return the checkpoint location for the job in `folder`."""
    return f"{folder}/checkpoint"


@dataclass(frozen=True)
class Batch:
    """A micro-batch of a checkpointed stream, with idempotent write methods.

    Spark replays the last uncommitted batch after a restart. Each table commits the batch ID with
    the data, so the replay writes only to tables that are missing the batch. Skipped writes still
    materialize their input, because streaming state advances only when the rows are computed.
    """

    stream_id: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.stream_id}/{self.number}"

    def append(
        self, table: SnapshotTable, df: DataFrame, notes: SnapshotMetadata | None = None
    ) -> None:
        """Append `df` idempotently. A batch spans few dates, so it is written without a shuffle.

        Small files from recent batches are compacted inline, so read and write costs scale with
        table size rather than with the number of batches.
        """
        if not self._is_new_to(table):
            materialize(df)
            return
        staged = table.draft(df, regroup=False)
        table.publish(staged, (), self._signed(notes))
        # A conflict is harmless if scheduled maintenance compacts the same files first.
        with suppress(WriteConflictError):
            compact(
                table,
                partitions=find_fragmented_partitions(
                    table, staged.partitions(), MERGE_EVERY
                ),
            )

    def append_all(self, dfs_by_table: Mapping[SnapshotTable, DataFrame]) -> None:
        """Append to multiple tables concurrently."""
        spark = next(iter(dfs_by_table)).spark
        run_concurrently(
            spark, *(partial(self.append, *pair) for pair in dfs_by_table.items())
        )

    def add_to_totals(
        self,
        table: SnapshotTable,
        increments_df: DataFrame,
        keys: Sequence[str],
        greatest: Sequence[str] = (),
        notes: SnapshotMetadata | None = None,
    ) -> None:
        """Upsert the batch's counts idempotently; see `upsert_totals`."""
        if self._is_new_to(table):
            upsert_totals(table, increments_df, keys, greatest, self._signed(notes))
        else:
            materialize(increments_df)

    def add_to_log(
        self, table: SnapshotTable, increments_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Append counts to a log that is summed on read, periodically compacting it into totals."""
        if len(table.folders()) >= MERGE_EVERY - 1:
            self.add_to_totals(table, increments_df, keys)
        else:
            self.append(table, increments_df)

    @property
    def _note(self) -> str:
        return f"{BATCH_MARKER_PREFIX}{self.stream_id}"

    def _signed(self, notes: SnapshotMetadata | None) -> SnapshotMetadata:
        return {**(notes or {}), self._note: self.number}

    def _is_new_to(self, table: SnapshotTable) -> bool:
        return table.notes.get(self._note, -1) < self.number


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under one folder.

    Restarting with the same folder resumes from the checkpoint with exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = get_checkpoint_path(folder)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may keep state across batches."""
        return stream_df

    @abstractmethod
    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch to the job's tables. Cache `batch_df` if it is reused."""

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = BATCH_INTERVAL,
        after_write: Callable[[int], None] | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every `interval`; if None, process available data and stop.

        `after_write` is called with each batch ID after the writes, before the checkpoint commit.
        `state_partitions` is the number of state store partitions. Size it for the full history,
        as the checkpoint fixes it on the first run. Batch writes use the session's own shuffle
        partition count.
        """
        spark = stream_df.sparkSession
        shuffle_partitions = str(get_shuffle_partitions(spark))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = self.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with configured(
                batch_df.sparkSession,
                {**_AQE_SETTINGS, _SHUFFLE_PARTITIONS_KEY: shuffle_partitions},
            ):
                self.write(batch_df, Batch(stream_id or self.checkpoint, batch_id))
            if after_write:
                after_write(batch_id)

        settings = {
            key: spark.conf.get(key, value) for key, value in _STREAM_DEFAULTS.items()
        }
        settings[_SHUFFLE_PARTITIONS_KEY] = str(state_partitions or shuffle_partitions)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.queryName(self.folder)
            .outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        with configured(spark, settings):
            return writer.start()
