"""Commands for table loading, repair and retention. Each is safe to rerun after an interruption."""

import time
from datetime import date, datetime

from pyspark.sql import SparkSession

from camtally.model import INGESTED, VERSION
from camtally.operators.compaction import TARGET_FILE_BYTES, compact
from camtally.operators.versions import get_time_range, get_version_timestamps
from camtally.plans import retention
from camtally.plans.dashboard import refresh_panels, write_hourly_rollup
from camtally.plans.layers import Layers, normalize_labels, replay_raw
from camtally.plans.live_dashboard import REFRESH_INTERVAL_S, LiveDashboard
from camtally.plans.locations import LocationHistory, EnrichedDetections
from camtally.plans.merges import CorrectedHourlyCounts, UniqueDetectionTable
from camtally.plans.messages import MessageTables
from camtally.plans.replay import accept_late_and_normalize, replay_layers
from camtally.sources.dataset import DataFolder


def backfill(spark: SparkSession, data: str, folder: str):
    """Rebuild the raw and processed tables from the full feed."""
    tables = DataFolder(spark, data)
    layers = Layers(spark, folder)
    layers.backfill_raw(tables.feed())
    layers.backfill_processed(tables.feed(), tables.locations())


def refresh(spark: SparkSession, data: str, folder: str, up_to: datetime | None = None):
    """Load new deliveries into the enriched table, by default up to the latest ingestion time."""
    tables = DataFolder(spark, data)
    feed_df = tables.feed()
    up_to = up_to or get_time_range(feed_df, INGESTED)[1]
    Layers(spark, folder).refresh_enriched(feed_df, tables.locations(), up_to)


def replay(spark: SparkSession, folder: str, derived: str, first: date, last: date):
    """Replay raw rows from FIRST through LAST into a derived table with normalized labels."""
    replay_raw(Layers(spark, folder).raw, derived, normalize_labels, first, last)


def replay_live(spark: SparkSession, folder: str, lookup: str, first: date, last: date):
    """Normalize and replay raw rows from FIRST through LAST into the layers, including late data."""
    locations_df = spark.read.parquet(lookup)
    replay_layers(
        Layers(spark, folder), locations_df, accept_late_and_normalize, first, last
    )


def retry(spark: SparkSession, folder: str):
    """Reprocess dead letters with lenient parsing that accepts quoted numbers and ISO timestamps."""
    count_before, count_after, _ = MessageTables(spark, folder).retry()
    print(f"Dead letters: {count_before} before, {count_after} after")


def tidy(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    keep_days: int = retention.RAW_DAYS,
    hot_days: int = retention.HOT_DAYS,
    cold_days: int = retention.COLD_DAYS,
    target_bytes: int = TARGET_FILE_BYTES,
):
    """Apply retention to all five tables and compact small files.

    AS_OF defaults to the latest date in the raw table. Orphaned files are printed and left for the
    storage system's own cleanup to delete.
    """
    as_of = as_of or max(Layers(spark, folder).raw.dates(), default=None)
    if as_of:
        retention.apply_layer_retention(
            spark, folder, as_of, keep_days, hot_days, cold_days
        )
    for table in Layers(spark, folder).tables().values():
        tiers = retention.TieredTable(table)
        tiers.finish_move()
        compact(tiers.hot, target_bytes)
        compact(tiers.cold, target_bytes)
    print(*retention.report_orphaned_files(spark, folder), sep="\n")


def live_dashboard(
    spark: SparkSession,
    folder: str,
    first: date = date.min,
    last: date = date.max,
    interval_s: float = REFRESH_INTERVAL_S,
    once: bool = False,
):
    """Periodically refresh FOLDER/dashboard from the layers for event dates FIRST through LAST."""
    layers = Layers(spark, folder)
    dashboard_job = LiveDashboard(spark, f"{folder}/dashboard")
    while True:
        next_refresh = time.monotonic() + interval_s
        dashboard_job.refresh(layers, first, last)
        if once:
            return
        time.sleep(max(next_refresh - time.monotonic(), 0))


def dashboard(spark: SparkSession, data: str, folder: str):
    """Atomically replace all dashboard panels."""
    tables = DataFolder(spark, data)
    refresh_panels(tables.feed(), tables.locations(), folder)


def hourly_rollup(spark: SparkSession, data: str, folder: str):
    """Overwrite the stored hourly counts per location and item."""
    write_hourly_rollup(DataFolder(spark, data).detections(), folder)


def merge_feed(spark: SparkSession, data: str, folder: str):
    """Upsert the feed into the unique detections table, seeding it from the archive if needed."""
    tables = DataFolder(spark, data)
    target = UniqueDetectionTable(spark, folder)
    if not target.table.exists:
        target.load(tables.detections())
    target.merge(tables.feed())


def merge_late(spark: SparkSession, data: str, folder: str):
    """Count new on-time detections by hour, then merge late-arriving ones into the counts."""
    hourly_counts = CorrectedHourlyCounts(spark, folder)
    hourly_counts.load(DataFolder(spark, data).feed())
    hourly_counts.merge_late_rows()


def location_history(spark: SparkSession, data: str, folder: str):
    """Merge new lookup versions into the location name history."""
    versions_df = DataFolder(spark, data).location_versions()
    history = LocationHistory(spark, folder)
    version_timestamps = get_version_timestamps(versions_df, VERSION)
    if not history.table.exists:
        history.rebuild(versions_df, version_timestamps)
    for published_at in version_timestamps:
        history.merge(versions_df, published_at)


def name_archive(
    spark: SparkSession,
    data: str,
    folder: str,
    version: datetime,
    files: int | None = None,
):
    """Write the archive enriched with location names from the lookup published at VERSION."""
    tables = DataFolder(spark, data)
    target = EnrichedDetections(spark, folder)
    target.load(tables.detections(), tables.location_versions(), version, files)


def rollback(spark: SparkSession, data: str, folder: str, version: datetime):
    """Roll back location names in the enriched archive to the lookup published at VERSION."""
    versions_df = DataFolder(spark, data).location_versions()
    EnrichedDetections(spark, folder).restore(versions_df, version).show()
