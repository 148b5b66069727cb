"""Latency and checkpoint progress monitoring for streaming jobs.

The stream logs one small record per batch to its folder. The report reads only that log and the
checkpoint, so it can run in a separate process and still alerts after the stream has crashed.
"""

from __future__ import annotations

import json
import threading
import time
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    timestamp_seconds,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQueryListener

from camtally.functions.clock import MICROS_PER_SECOND
from camtally.model import LAG_ALERT_S, LATENCY_TARGET_S, PUBLISHED
from camtally.sources.storage import Storage
from camtally.streaming.job import StreamJob, get_checkpoint_path

_PROBE = "latency_probe"
_LOG_SCHEMA = (
    "batch_id bigint, n_rows bigint, finished double, batch_s double, n_behind_watermark bigint,"
    " mean_entered double, first_entered double, day date"
)
_LAST_RECORD_WAIT_S = 30


class HealthMonitor(StreamingQueryListener):
    """Log a job's batch metrics. Start the job on `probe(stream_df)` inside a `with` block."""

    def __init__(self, job: StreamJob):
        self._job = job
        self._log = _get_health_log_storage(job.spark, job.folder)
        self._run_id = None
        self._ended = threading.Event()

    def probe(
        self, stream_df: DataFrame, entry_time_col: Column | str = PUBLISHED
    ) -> DataFrame:
        """Attach observed metrics for row count and system entry time, without an extra pass."""
        entry_time_s = unix_micros(entry_time_col) / MICROS_PER_SECOND
        return stream_df.observe(
            _PROBE,
            count("*").alias("n_rows"),
            avg(entry_time_s).alias("mean_entered"),
            F.min(entry_time_s).alias("first_entered"),
        )

    def __enter__(self) -> HealthMonitor:
        self._log.make_folder("")
        self._job.spark.streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        # Listener events are asynchronous; the termination event follows the last progress event.
        if self._run_id:
            self._ended.wait(_LAST_RECORD_WAIT_S)
        self._job.spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        if event.name == self._job.folder:
            self._run_id = event.runId
            self._ended.clear()

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.runId != self._run_id or _PROBE not in progress.observedMetrics:
            return
        started_at = datetime.fromisoformat(progress.timestamp)
        duration_s = progress.batchDuration / 1000
        record = {
            "batch_id": progress.batchId,
            "finished": started_at.timestamp() + duration_s,
            "batch_s": duration_s,
            "n_behind_watermark": sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            ),
            **progress.observedMetrics[_PROBE].asDict(),
        }
        self._log.create_text(
            f"day={started_at.date()}/{progress.batchId}.json", json.dumps(record)
        )

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run_id:
            self._ended.set()


def get_checkpoint_age_s(
    spark: SparkSession, folder: str, now: float | None = None
) -> float | None:
    """Return seconds since the job in `folder` last committed a batch, or None if it never has."""
    storage = Storage(spark, get_checkpoint_path(folder))
    committed_ids = [
        int(name) for name in storage.children("commits") if name.isdigit()
    ]
    if not committed_ids:
        return None
    return (now or time.time()) - storage.modified_at(f"commits/{max(committed_ids)}")


def build_health_report(
    spark: SparkSession, folder: str, since: date = date.min, now: float | None = None
) -> DataFrame:
    """Return latency metrics and alerts for each non-empty logged batch of the job in `folder`.

    Latency is measured from a row's entry time to the end of its batch. `checkpoint_age_s` is the
    time between a batch's commit and the next, or the commit's current age for the latest batch.
    A positive `n_behind_watermark` means rows arrived late enough to require a ledger lookup.
    If the job has never committed a batch, a placeholder row has only the checkpoint alert set.
    """
    reader = spark.read.schema(_LOG_SCHEMA).option("pathGlobFilter", "*.json")
    storage = _get_health_log_storage(spark, folder)
    last_commit_age_s = get_checkpoint_age_s(spark, folder, now)
    log_df = reader.json([storage.root] if storage.exists("") else [])
    log_df = log_df.filter(col("day") >= since.isoformat())
    batch_id = col("batch_id")
    finished = col("finished")
    next_batch_df = log_df.select(
        (batch_id - 1).alias("batch_id"), finished.alias("next_finished")
    )
    is_latest = batch_id == log_df.agg(F.max("batch_id")).scalar()
    checkpoint_age = when(is_latest, last_commit_age_s).otherwise(
        col("next_finished") - finished
    )
    max_latency = finished - col("first_entered")
    report_df = (
        log_df.filter("n_rows > 0")
        .join(next_batch_df, "batch_id", "left")
        .select(
            batch_id,
            timestamp_seconds(finished).alias("finished_at"),
            "n_rows",
            "n_behind_watermark",
            try_divide("n_rows", "batch_s").alias("rows_per_s"),
            (finished - col("mean_entered")).alias("mean_latency_s"),
            max_latency.alias("max_latency_s"),
            checkpoint_age.alias("checkpoint_age_s"),
            (max_latency < LATENCY_TARGET_S).alias("meets_target"),
            (max_latency > LAG_ALERT_S).alias("lag_alert"),
            (checkpoint_age > LAG_ALERT_S).alias("checkpoint_alert"),
        )
    )
    if last_commit_age_s is not None:
        return report_df
    alert_df = spark.sql(
        "SELECT false AS meets_target, false AS lag_alert, true AS checkpoint_alert"
    )
    return report_df.unionByName(alert_df, allowMissingColumns=True)


def _get_health_log_storage(spark: SparkSession, folder: str) -> Storage:
    return Storage(spark, f"{folder}/health")
