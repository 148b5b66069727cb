"""Streaming queries that replay the stored feed in arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from camtally.model import (
    BUS_RETENTION_S,
    DELIVERY,
    DETECTION,
    DETECTION_FIELDS,
    LOCATION,
    MESSAGE,
    NAME,
    PUBLISHED,
    VERSION,
)
from camtally.plans.layers import REFRESH
from camtally.session import configured, get_small_shuffle_settings
from camtally.sources.dataset import DataFolder
from camtally.sources.workspace import new_folder
from camtally.streaming import counts, landing
from camtally.streaming.health import HealthMonitor, build_health_report
from camtally.streaming.playback import Playback


def stream_three_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the raw, processed and enriched tables, and return the enriched table.

    Invalid rows are dead-lettered and rows more than two minutes late are quarantined. The first
    on-time delivery of each detection is written to the enriched table with its location name.
    """
    data = DataFolder(spark, data_dir)
    job = landing.ThreeLayerJob(spark, new_folder(spark, "layers"), data.locations)
    Playback(data.feed()).run(job)
    return job.layers.enriched.read().drop(DELIVERY, REFRESH)


def stream_bus_to_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bus payloads into the layered tables in one stream and return each message's outcome.

    `outcome` is `dead_letter`, `late`, `unique` or `duplicate`. Redeliveries are replayed last and
    add no rows to any table.
    """
    data = DataFolder(spark, data_dir)
    job = landing.ThreeLayerMessageJob(
        spark, new_folder(spark, "layers"), data.locations
    )
    Playback(data.messages(), PUBLISHED, MESSAGE, redeliver_last=True).run(job)
    return job.outcomes()


def raw_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery into the raw table, flagging duplicates across batches.

    The raw table is the audit trail and replay source, so it also retains late and invalid rows.
    """
    job = landing.RawLanding(spark, new_folder(spark, "layers"))
    Playback(DataFolder(spark, data_dir).feed()).run(job)
    return job.raw.read()


def stream_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and ingest each valid bus message exactly once.

    The bus has at-least-once delivery, so redeliveries are replayed in a later batch than their
    originals. Malformed payloads are dead-lettered and never fail the stream.
    """
    job = landing.MessageIngest(spark, new_folder(spark, "messages"))
    messages = DataFolder(spark, data_dir).messages()
    Playback(messages, PUBLISHED, MESSAGE, redeliver_last=True).run(job)
    return job.tables.landed.read().drop("publish_date")


def stream_watermark_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate detections that arrived at most two minutes late.

    IDs are retained indefinitely because a duplicate can arrive days later with a new timestamp.
    See `stream_bounded_dedup` for the variant that evicts them with a watermark.
    """
    job = landing.UniqueDetectionStream(spark, new_folder(spark, "unique-stream"))
    Playback(DataFolder(spark, data_dir).feed()).run(job)
    return job.detections.read().select(*DETECTION_FIELDS)


def stream_bounded_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on-time detections with bounded state.

    A watermark on arrival time evicts old IDs, so state size stays stable in a long-running
    stream. An ID can be emitted again only after at least seven days.
    """
    folder = new_folder(spark, "unique-stream")
    job = landing.UniqueDetectionStream(spark, folder, horizon_s=BUS_RETENTION_S)
    Playback(DataFolder(spark, data_dir).feed()).run(job)
    return job.detections.read().drop("ingest_date")


def stream_enrich_with_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each delivery with its location name as of its arrival time.

    The versioned lookup table is reloaded for every batch. Existing rows are never updated.
    """
    data = DataFolder(spark, data_dir)
    job = landing.VersionedLookupEnrichment(
        spark, new_folder(spark, "named-stream"), data.location_versions
    )
    Playback(data.feed()).run(job)
    return job.named.read().select(DELIVERY, DETECTION, LOCATION, VERSION, NAME)


def stream_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of unique detections per location, with location names."""
    data = DataFolder(spark, data_dir)
    job = counts.LocationCounts(spark, new_folder(spark, "location-counts"))
    Playback(data.feed()).run(job)
    return job.read(data.locations())


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts per location and item, updated with each batch.

    Windows are based on event time, and windows that are still open are included.
    """
    job = counts.HourlyCounts(spark, new_folder(spark, "hourly-counts"))
    Playback(DataFolder(spark, data_dir).feed()).run(job)
    return job.read()


def stream_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items per location, updated with each batch.

    Counts are cumulative from the start of the stream and include each on-time detection once.
    """
    data = DataFolder(spark, data_dir)
    job = counts.TopItems(spark, new_folder(spark, "top-items-stream"), data.locations)
    Playback(data.feed()).run(job)
    return job.ranking.read()


def stream_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's hourly duplicate rate, flagging hours at or above 5%.

    A rising rate indicates camera retries or bus redeliveries.
    """
    job = counts.DuplicateRate(spark, new_folder(spark, "duplicate-rate"))
    Playback(DataFolder(spark, data_dir).feed()).run(job)
    return job.read()


def stream_restart_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a mid-stream failure and restart, then return the totals per location.

    The stream fails after writing a batch but before committing it. The restarted stream
    reprocesses that batch, and the totals match those of an uninterrupted run.
    """
    folder = new_folder(spark, "delivery-totals")
    playback = Playback(DataFolder(spark, data_dir).feed())
    playback.run_until_failure(counts.DeliveryTotals(spark, folder))
    restarted_job = counts.DeliveryTotals(spark, folder)
    playback.run(restarted_job)
    return restarted_job.totals.read()


def stream_live_health(
    spark: SparkSession, data_dir: str, batch_rows: int = 50_000
) -> DataFrame:
    """Report latency, throughput and alerts for each batch of the location counts stream.

    The feed is replayed in batches of about `batch_rows` rows. Its publish times are historical,
    so latency is measured from when a batch's files landed in the stream's input folder.
    """
    job = counts.LocationCounts(spark, new_folder(spark, "location-counts"))
    feed = DataFolder(spark, data_dir).feed()
    playback = Playback(feed, batches=feed.count() // batch_rows + 1)
    stream = playback.stream.withColumn(
        "landed_at", col("_metadata.file_modification_time")
    )
    # Every batch commits one state store per shuffle partition, regardless of its row count.
    with configured(spark, get_small_shuffle_settings(spark)), HealthMonitor(
        job
    ) as monitor:
        playback.run(job, monitor.probe(stream, "landed_at"))
    return build_health_report(spark, job.folder)
