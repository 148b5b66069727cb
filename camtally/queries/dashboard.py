"""Dashboard queries."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from camtally.model import LOCATION
from camtally.plans import dashboard
from camtally.plans.layers import Layers
from camtally.plans.live_dashboard import LiveDashboard
from camtally.sources.dataset import DataFolder
from camtally.sources.workspace import new_folder


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all panels in one pass over the feed and publish them together for consistent totals.

    The `day`, `item` and `location` panels each sum to the `unique` row of the `quality` panel.
    """
    data = DataFolder(spark, data_dir)
    panels = dashboard.refresh_panels(
        data.feed(), data.locations(), new_folder(spark, "panels")
    )
    return panels.read()


def dashboard_from_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report detections, duplicates and lag by hour, by location and for the last hour.

    The dashboard reads the stored layers, not the feed, so it is cheap to refresh every minute.
    """
    data = DataFolder(spark, data_dir)
    output_dir = new_folder(spark, "layers")
    live_dashboard = LiveDashboard(spark, f"{output_dir}/dashboard")
    live_dashboard.refresh(
        Layers(spark, output_dir).load(data.feed(), data.locations())
    )
    return live_dashboard.panels()


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return hourly counts of deduplicated detections per location and item.

    The dashboard reads this small table instead of the archive.
    """
    detections = DataFolder(spark, data_dir).detections()
    rollup = dashboard.write_hourly_rollup(
        detections, new_folder(spark, "hourly-rollup")
    )
    return rollup.read().drop("event_date")


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, distinct items and cameras, top item and peak hour per location and day."""
    return dashboard.build_daily_summary(DataFolder(spark, data_dir).detections())


def volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume, its 24-hour moving average and the same hour's volume a week earlier.

    Days with data include all 24 hours, so that an outage shows as zeros.
    """
    return dashboard.compute_volume_trend(DataFolder(spark, data_dir).detections())


def volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a location exceeded three times its baseline volume.

    The baseline is the location's median daily count. `top_item` suggests what caused the surge.
    """
    return dashboard.find_volume_surges(DataFolder(spark, data_dir).detections())


def geo_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated detections by location name.

    Used by the map view. Ids with the same name are merged, and the shares sum to 1.
    """
    data = DataFolder(spark, data_dir)
    return dashboard.count_by_location_name(data.detections(), data.locations())


def drill_down_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of counts over location, item and day.

    Any drill-down is then a lookup. `rolled_up` is a bitmask of the aggregated dimensions
    (location = 4, item = 2, day = 1), which distinguishes subtotals from actual nulls.
    """
    return dashboard.build_drill_down_cube(DataFolder(spark, data_dir).detections())


def drill_down_slice(
    spark: SparkSession,
    data_dir: str,
    item: str = "pedestrian",
    week_from: datetime = datetime(2025, 3, 10, tzinfo=UTC),
) -> DataFrame:
    """Count one item's detections in one week by location and hour of day, with location names."""
    data = DataFolder(spark, data_dir)
    return dashboard.drill_down(
        data.detections(),
        data.locations(),
        group_by=[LOCATION, "hour_of_day"],
        items=[item],
        start=week_from,
        end=week_from + timedelta(weeks=1),
    )


def recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last hour's deduplicated detections with their location names.

    The window ends at the latest ingestion time. Late-arriving events from before it are excluded.
    """
    data = DataFolder(spark, data_dir)
    return dashboard.get_recent_events(data.feed(), data.locations())
