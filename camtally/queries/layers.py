"""Load, replay, merge, compaction and retention queries for the storage layers."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from camtally.model import DELIVERY, DETECTION_FIELDS, INGESTED, NAME
from camtally.operators.versions import get_time_range
from camtally.plans.layers import DUPLICATE, Layers, normalize_labels, replay_raw
from camtally.plans.merges import CorrectedHourlyCounts, UniqueDetectionTable
from camtally.plans.replay import accept_late_and_normalize, replay_layers
from camtally.plans.retention import (
    RAW_DAYS,
    TieredDetections,
    apply_layer_retention,
    compact_layers,
    purge_raw,
)
from camtally.sources.dataset import DataFolder
from camtally.sources.workspace import new_folder
from camtally.streaming.landing import ThreeLayerJob
from camtally.streaming.playback import Playback

# Cutoff for each refresh of the enriched table, as an offset before the latest ingestion time.
REFRESH_OFFSETS = (timedelta(hours=24), timedelta(minutes=5), timedelta(0))
RETENTION_RUNS = (date(2025, 4, 10), date(2025, 5, 5), date(2026, 4, 5))


def processed_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the processed table from all valid deliveries and return it.

    Rows get a location name and a duplicate flag. The table is partitioned by event date and sorted
    by location, so queries that filter on either can skip most files.
    """
    data = DataFolder(spark, data_dir)
    layers = Layers(spark, new_folder(spark, "layers"))
    return (
        layers.backfill_processed(data.feed(), data.locations()).read().drop(INGESTED)
    )


def enriched_layer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched table after three incremental refreshes.

    The table backs the dashboard and holds valid, deduplicated detections with location names.
    Partitions with no new rows are untouched. `refresh_no` identifies the refresh that added a row.
    """
    data = DataFolder(spark, data_dir)
    layers = Layers(spark, new_folder(spark, "layers"))
    feed, locations = data.feed(), data.locations()
    _, max_ingested_at = get_time_range(feed, INGESTED)
    for offset in REFRESH_OFFSETS:
        layers.refresh_enriched(feed, locations, up_to=max_ingested_at - offset)
    return layers.enriched.read().drop(DELIVERY, INGESTED)


def raw_layer_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the last seven days with label normalization and return the deduplicated detections.

    A replay applies a logic change to stored data by reprocessing the raw rows for those days and
    overwriting their previous output.
    """
    base_dir = new_folder(spark, "layers")
    raw_table = Layers(spark, base_dir).backfill_raw(DataFolder(spark, data_dir).feed())
    start_date = max(raw_table.dates(), default=date.max) - timedelta(RAW_DAYS - 1)
    replay_raw(raw_table, f"{base_dir}/derived", logic=lambda df: df)
    derived_table = replay_raw(
        raw_table, f"{base_dir}/derived", logic=normalize_labels, first=start_date
    )
    is_replayed = (col("ingest_date") >= start_date).alias("replayed")
    return derived_table.read().select(*DETECTION_FIELDS, is_replayed)


def layers_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the last seven days with new logic and return the live processed and enriched tables.

    The new logic accepts late rows and normalizes labels. Duplicate flags are recomputed across all
    rows, including those outside the replay window.
    """
    data = DataFolder(spark, data_dir)
    layers = Layers(spark, new_folder(spark, "layers")).load(
        data.feed(), data.locations()
    )
    start_date = max(layers.raw.dates(), default=date.max) - timedelta(RAW_DAYS - 1)
    replay_layers(layers, data.locations(), accept_late_and_normalize, start_date)
    columns = DELIVERY, *DETECTION_FIELDS, NAME, DUPLICATE, "event_date"
    enriched = layers.enriched.read().withColumn(DUPLICATE, lit(False))
    processed = layers.processed.read().select(
        lit("processed").alias("table_name"), *columns
    )
    return processed.union(enriched.select(lit("enriched"), *columns))


def layer_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the streaming job's small files and return statistics per table and partition.

    Rows and ids are counted after compaction to show that only the file count has changed.
    """
    data = DataFolder(spark, data_dir)
    base_dir = new_folder(spark, "layers")
    Playback(data.feed()).run(ThreeLayerJob(spark, base_dir, data.locations))
    return compact_layers(Layers(spark, base_dir))


def layers_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three scheduled retention runs to all five streaming tables and report per partition.

    Processed and enriched partitions stay in the hot tier for 30 days, then in the cold tier until
    they are a year old. Raw, late and dead-letter partitions are retained for seven days.
    """
    data = DataFolder(spark, data_dir)
    base_dir = new_folder(spark, "layers")
    Layers(spark, base_dir).load(data.feed(), data.locations())
    return reduce(
        DataFrame.union,
        (apply_layer_retention(spark, base_dir, as_of) for as_of in RETENTION_RUNS),
    )


def raw_layer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply seven-day retention to the raw table and report what was purged.

    Expired ingestion-date partitions are dropped without rewriting the remaining partitions.
    """
    layers = Layers(spark, new_folder(spark, "layers"))
    return purge_raw(layers.backfill_raw(DataFolder(spark, data_dir).feed()))


def processed_layer_retention(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 4, 7)
) -> DataFrame:
    """Apply tiered retention to stored detections and report each date as hot, cold or expired.

    Partitions stay in the hot tier for 30 days, then in the cold tier until they are a year old.
    Rows without an event date are stored separately and do not expire.
    """
    tiered_table = TieredDetections(spark, new_folder(spark, "tiers"))
    tiered_table.add(DataFolder(spark, data_dir).detections())
    return tiered_table.age(as_of)


def archive_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the deduplicated archive, inserting new ids and updating invalid rows.

    `merge_action` is `inserted`, `updated` or `unchanged`. Valid rows are never replaced.
    """
    data = DataFolder(spark, data_dir)
    target_table = UniqueDetectionTable(spark, new_folder(spark, "unique-detections"))
    target_table.load(data.detections())
    target_table.merge(data.feed())
    return target_table.read()


def late_arrival_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts per location, corrected for late-arriving detections.

    The stream excludes rows that are over two minutes late. Only ids with no on-time delivery are
    merged in, so late duplicates are not double-counted.
    """
    hourly_counts = CorrectedHourlyCounts(spark, new_folder(spark, "hourly-counts"))
    hourly_counts.load(DataFolder(spark, data_dir).feed())
    hourly_counts.merge_late_rows()
    return hourly_counts.read()
