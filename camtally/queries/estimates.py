"""Queries for approximate aggregation, pattern mining and forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from camtally.plans import patterns, sketches
from camtally.sources.dataset import DataFolder
from camtally.sources.tables import SnapshotTable
from camtally.sources.workspace import new_folder

# Train/test split: models are trained on earlier dates and evaluated from this date onward.
HELD_OUT_FROM = date(2025, 3, 31)


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top ten items per location in fixed memory.

    Skips deduplication to avoid shuffling the rows, so the counts include duplicates.
    """
    return sketches.estimate_top_items(DataFolder(spark, data_dir).detections())


def approx_weekly_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct detections and items per location and week from stored daily sketches.

    The sketches are mergeable, so any date range can be queried without rescanning the archive.
    """
    daily_sketches = SnapshotTable(spark, new_folder(spark, "daily-sketches"))
    daily_sketches.overwrite(
        sketches.build_daily_sketches(DataFolder(spark, data_dir).detections())
    )
    return sketches.estimate_weekly_distinct_counts(daily_sketches.read())


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 event lag per location."""
    return sketches.estimate_lag_percentiles(DataFolder(spark, data_dir).feed())


def approx_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed's ids against a persisted Bloom filter of the whole archive.

    This catches duplicates far older than streaming state retains. There are no false negatives,
    and the false positive rate is about 1 in 700.
    """
    data = DataFolder(spark, data_dir)
    bloom_filter = sketches.ArchiveBloomFilter(
        spark, new_folder(spark, "archive-screen")
    )
    bloom_filter.build(data.detections())
    return bloom_filter.screen(data.feed())


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sets of items that frequently co-occur in a scene (one camera, one minute).

    The minimum support is five scenes or 0.1% of all scenes, whichever is greater.
    """
    return patterns.mine_frequent_item_sets(DataFolder(spark, data_dir).detections())


def location_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into at most eight clusters by their item distribution.

    A large `squared_distance` marks a location as an outlier within its cluster.
    """
    return patterns.cluster_locations(DataFolder(spark, data_dir).detections())


def location_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = HELD_OUT_FROM
) -> DataFrame:
    """Forecast a week of daily volume per location from the previous four weeks.

    This extends the dashboard's trend and gives early warning of high-volume locations.
    """
    return patterns.forecast_volume(DataFolder(spark, data_dir).detections(), first_day)


def missing_item_prediction(
    spark: SparkSession, data_dir: str, train_before: date = HELD_OUT_FROM
) -> DataFrame:
    """Predict the item for unlabelled detections, and for recent labelled ones as a test set."""
    return patterns.predict_items(
        DataFolder(spark, data_dir).detections(), train_before
    )
