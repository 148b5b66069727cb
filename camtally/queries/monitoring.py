"""Queries that monitor feed and camera health."""

from pyspark.sql import DataFrame, SparkSession

from camtally.plans import monitoring
from camtally.sources.dataset import DataFolder


def event_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event lag statistics.

    Lag is measured from camera event time to ingestion. The median and 95th percentile are exact.
    """
    return monitoring.compute_hourly_event_lag(DataFolder(spark, data_dir).feed())


def processing_lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which consumer lag on the message bus exceeded two minutes.

    Consecutive lagging minutes are merged so that a single stall raises only one alert.
    """
    return monitoring.build_processing_lag_alerts(DataFolder(spark, data_dir).feed())


def feed_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog size and the age of the oldest pending message per minute."""
    return monitoring.compute_backlog(DataFolder(spark, data_dir).feed())


def watermark_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries that arrived behind a two-minute event-time watermark.

    Use this to audit what the watermark would drop. Future-dated events do not advance it.
    """
    return monitoring.find_rows_behind_watermark(DataFolder(spark, data_dir).feed())


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare data loss and missed duplicates across allowed-lateness limits.

    `n_lost` counts detections with no delivery within the limit. `n_slipped` counts duplicates that
    arrive after their id would have been evicted from the stream's deduplication state.
    """
    return monitoring.evaluate_lateness_limits(DataFolder(spark, data_dir).feed())


def camera_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, invalid and late deliveries per camera.

    This helps the field team prioritize camera repairs.
    """
    return monitoring.build_camera_scorecard(DataFolder(spark, data_dir).feed())


def camera_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each camera's inactivity gaps longer than one day.

    Gaps use message bus publish times because camera clocks can be wrong. Ongoing gaps are flagged
    with `still_silent`.
    """
    return monitoring.find_camera_inactivity_gaps(DataFolder(spark, data_dir).feed())


def location_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per known location and ingestion date, including zero counts.

    `last_active_date` is the location's latest date with a delivery, as of that row's date.
    """
    data = DataFolder(spark, data_dir)
    return monitoring.compute_daily_location_coverage(data.feed(), data.locations())
