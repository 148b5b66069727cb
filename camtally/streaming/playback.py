"""Replay a stored table through a streaming job for backfills or failure recovery testing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, unix_micros, when

from camtally.model import DELIVERY, INGESTED
from camtally.operators.dedup import flag_first
from camtally.operators.joins import estimate_size_bytes
from camtally.operators.ordered import range_partition_id
from camtally.session import (
    PARQUET_TIMESTAMP_SETTINGS,
    configured,
    get_shuffle_partitions,
)
from camtally.sources.storage import Storage
from camtally.sources.workspace import new_folder
from camtally.streaming.job import StreamJob, read_file_stream

MIN_BATCHES = 3
# Target input file bytes per shuffle partition in each batch.
_BATCH_BYTES_PER_PARTITION = 64 << 20


class PlannedStop(Exception):
    """Injected to fail a stream between a batch's writes and its checkpoint commit."""


class Playback:
    """Replay a table's rows unchanged as a file stream, in arrival order and similar-sized batches.

    Each batch is staged in its own directory. The next directory is moved into the stream's inbox
    while the job is still busy, so the job never reads a partial batch. File modification times are
    set to the time of the move. Committed batches are deleted, because Spark lists the entire inbox
    on every trigger. With `redeliver_last`, duplicates of each `tiebreak_col` value are deferred to
    an extra final batch.
    """

    def __init__(
        self,
        df: DataFrame,
        time_col: str = INGESTED,
        tiebreak_col: str = DELIVERY,
        batches: int | None = None,
        redeliver_last: bool = False,
    ):
        spark = df.sparkSession
        estimated_batches = _estimate_batch_count(df)
        batches = batches or estimated_batches
        self._storage = Storage(spark, new_folder(spark, "playback"))
        batch_col = range_partition_id(
            df, struct(unix_micros(time_col), tiebreak_col), batches
        )
        batched_df = df.withColumn("batch", batch_col)
        if redeliver_last:
            adjusted_batch_col = when(col("is_unique"), col("batch")).otherwise(batches)
            batched_df = flag_first(batched_df, [tiebreak_col], ()).withColumn(
                "batch", adjusted_batch_col
            )
        if batches > estimated_batches:
            # Rebalance so that each task does not write a small file for every batch.
            batched_df = batched_df.hint("rebalance", "batch")
        with configured(spark, PARQUET_TIMESTAMP_SETTINGS):
            writer = batched_df.select(*df.columns, "batch").write.partitionBy("batch")
            writer.parquet(self._storage.url("waiting"))
        parsed_names = [
            name.partition("=") for name in self._storage.children("waiting")
        ]
        self._waiting = sorted(
            int(batch_id) for _, _, batch_id in parsed_names if batch_id
        )
        self._released: list[int] = []
        if self._waiting:
            self._storage.make_folder("inbox")
            self._release_next()
        else:
            df.write.parquet(self._storage.url("inbox"))
        self.stream = read_file_stream(spark, self._storage.url("inbox"), df.schema)

    def run(self, job: StreamJob, stream_df: DataFrame | None = None) -> None:
        """Run `job` until all rows are processed, then delete the staged files.

        Pass `stream_df` to use a transformed version of `self.stream` as the source.
        """
        source_df = self.stream if stream_df is None else stream_df
        self._drive(job, source_df, lambda _: self._release_next())
        self._storage.delete("")

    def run_until_failure(self, job: StreamJob) -> None:
        """Run `job` and inject a failure halfway, between a batch's writes and its commit."""
        n_pending_at_failure = (len(self._waiting) + 1) // 2

        def release_or_fail(batch_id: int) -> None:
            if len(self._waiting) <= n_pending_at_failure:
                raise PlannedStop(f"after the writes of batch {batch_id}")
            self._release_next()

        try:
            self._drive(job, self.stream, release_or_fail)
        except StreamingQueryException as exc:
            if PlannedStop.__name__ not in str(exc):
                raise

    def _drive(
        self, job: StreamJob, stream_df: DataFrame, after_write: Callable[[int], None]
    ) -> None:
        query = job.start(stream_df, interval="0 seconds", after_write=after_write)
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def _release_next(self) -> None:
        if self._waiting:
            batch_id = self._waiting.pop(0)
            for path in self._storage.file_sizes(f"waiting/batch={batch_id}"):
                self._storage.touch(path)
            if not self._storage.move(
                f"waiting/batch={batch_id}", f"inbox/batch-{batch_id}"
            ):
                raise OSError(
                    f"Could not move batch {batch_id} to {self._storage.url('inbox')}"
                )
            self._released.append(batch_id)
            # Keep the previous batch: it is not committed yet and may be retried.
            if len(self._released) > 2:
                self._storage.delete(f"inbox/batch-{self._released.pop(0)}")


def _estimate_batch_count(df: DataFrame) -> int:
    """Estimate the number of batches needed for each one to fit in the cluster's cache."""
    bytes_per_batch = _BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(
        df.sparkSession
    )
    return MIN_BATCHES + (
        estimate_size_bytes(df) // bytes_per_batch if df.inputFiles() else 0
    )
