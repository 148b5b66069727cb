"""Commands that run and monitor the streaming jobs."""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from camtally.model import ALLOWED_LATENESS_S, FEED_SCHEMA, MESSAGE_SCHEMA
from camtally.streaming import counts, landing
from camtally.streaming.health import HealthMonitor, build_health_report
from camtally.streaming.job import BATCH_INTERVAL, read_file_stream

JobName = Literal[
    "layers",
    "bus-layers",
    "raw",
    "unique",
    "naming",
    "messages",
    "location-counts",
    "hourly-counts",
    "top-items",
    "duplicate-rate",
    "totals",
]


def stream(
    spark: SparkSession,
    job: JobName,
    inbox: str,
    folder: str,
    lookup: str | None = None,
    interval: str = BATCH_INTERVAL,
    allowed_s: int = ALLOWED_LATENESS_S,
    horizon_s: int | None = None,
    state_partitions: int | None = None,
    files_per_batch: int | None = None,
    once: bool = False,
):
    """Run a streaming job on the Parquet files arriving in INBOX."""
    if job in ("layers", "bus-layers", "top-items", "naming") and not lookup:
        raise SystemExit(f"The {job} job needs --lookup")

    def read_lookup() -> DataFrame:
        return spark.read.parquet(lookup)

    time_limits = {"allowed_s": allowed_s, "horizon_s": horizon_s}
    stream_job = {
        "layers": lambda: landing.ThreeLayerJob(
            spark, folder, read_lookup, **time_limits
        ),
        "bus-layers": lambda: landing.ThreeLayerMessageJob(
            spark, folder, read_lookup, **time_limits
        ),
        "raw": lambda: landing.RawLanding(spark, folder, horizon_s),
        "unique": lambda: landing.UniqueDetectionStream(spark, folder, **time_limits),
        "naming": lambda: landing.VersionedLookupEnrichment(spark, folder, read_lookup),
        "messages": lambda: landing.MessageIngest(spark, folder),
        "location-counts": lambda: counts.LocationCounts(spark, folder, **time_limits),
        "hourly-counts": lambda: counts.HourlyCounts(spark, folder, **time_limits),
        "top-items": lambda: counts.TopItems(spark, folder, read_lookup, **time_limits),
        "duplicate-rate": lambda: counts.DuplicateRate(spark, folder, horizon_s),
        "totals": lambda: counts.DeliveryTotals(spark, folder, horizon_s),
    }[job]()
    schema = MESSAGE_SCHEMA if job in ("messages", "bus-layers") else FEED_SCHEMA
    source_df = read_file_stream(spark, inbox, schema, files_per_batch)
    with HealthMonitor(stream_job) as monitor:
        trigger = None if once else interval
        query = stream_job.start(
            monitor.probe(source_df), trigger, state_partitions=state_partitions
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def health(spark: SparkSession, folder: str, since: date = date.min):
    """Show a stream's recent micro-batches and fail if the latest one has an alert."""
    report_df = build_health_report(spark, folder, since).orderBy(desc("batch_id"))
    report_df.show(truncate=False)
    latest_batch = report_df.first()
    if latest_batch is None or latest_batch.batch_id is None:
        raise SystemExit("No batch has been committed and logged")
    alerts = [name for name in ("lag_alert", "checkpoint_alert") if latest_batch[name]]
    if alerts:
        raise SystemExit(f"Batch {latest_batch.batch_id}: {', '.join(alerts)}")
