"""Dashboard metrics: rollups, trends, drill-downs and recent events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    grouping,
    inline,
    isnotnull,
    lit,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from camtally.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_to,
    hour_of_day,
)
from camtally.functions.detections import (
    event_date,
    event_hour,
    event_seconds,
    is_late,
    is_valid,
)
from camtally.functions.rules import all_of
from camtally.model import (
    ARRIVAL_ORDER,
    CAMERA,
    DETECTED,
    DETECTION,
    DETECTION_FIELDS,
    INGESTED,
    ITEM,
    LOCATION,
    NAME,
)
from camtally.operators.cube import cube_counts
from camtally.operators.dedup import keep_first_with_count
from camtally.operators.joins import prefilter_by_ids
from camtally.operators.ordered import upper_median_position
from camtally.operators.ranking import COUNT, count_rows, most_frequent
from camtally.plans.common import (
    get_dated_detections,
    deduplicate_valid_deliveries,
    deduplicate_detections,
    deduplicate_and_filter,
    with_location_name,
)
from camtally.sources.tables import SnapshotTable

QUALITY_LABELS = ("invalid", "duplicate", "unique", "late")


def write_hourly_rollup(detections: DataFrame, path: str) -> SnapshotTable:
    """Write hourly counts of unique detections per location and item, partitioned by date."""
    counts = count_rows(
        get_dated_detections(detections), [event_hour(), LOCATION, ITEM, event_date()]
    )
    rollup = SnapshotTable(detections.sparkSession, path, partition_by="event_date")
    rollup.overwrite(counts)
    return rollup


def build_daily_summary(detections: DataFrame) -> DataFrame:
    """Return detection, item and camera counts, top item and peak hour per location and day.

    Grouping sets count rows by item, camera and hour in one pass; the summary aggregates those.
    """
    group_keys = ["event_date", LOCATION]
    dimensions = [ITEM, CAMERA, "hour"]
    return (
        get_dated_detections(detections)
        .select(
            event_date(),
            LOCATION,
            ITEM,
            CAMERA,
            hour_of_day(col(DETECTED)).alias("hour"),
        )
        .groupingSets(
            [[*group_keys, dim] for dim in dimensions], *group_keys, *dimensions
        )
        .agg(count("*").alias("n"))
        .groupBy(*group_keys)
        .agg(
            F.sum(when(isnotnull("hour"), col("n"))).alias(COUNT),
            count(ITEM).alias("n_items"),
            count(CAMERA).alias("n_cameras"),
            most_frequent(ITEM, "n").alias("top_item"),
            most_frequent("hour", "n").alias("peak_hour"),
        )
    )


def compute_volume_trend(detections: DataFrame) -> DataFrame:
    """Return the count, 24-hour moving mean and prior-week count for each hour of days with data.

    Each hourly count is exploded to the hours it contributes to. This avoids an ordered pass
    over the series and generates no rows for the long gaps between outlier dates.
    """
    hourly = count_rows(
        get_dated_detections(detections),
        [floor_to(col(DETECTED), SECONDS_PER_HOUR).alias("at")],
    )
    source_hour = col("at")
    offset_s = col("hour") - col("at")
    target_hours = concat(
        sequence(
            floor_to(source_hour, SECONDS_PER_DAY),
            source_hour + 23 * SECONDS_PER_HOUR,
            lit(SECONDS_PER_HOUR),
        ),
        array(source_hour + 7 * SECONDS_PER_DAY),
    )

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(when(condition, col(COUNT)).otherwise(0))

    return (
        hourly.withColumn("hour", explode(target_hours))
        .groupBy("hour")
        .agg(
            sum_counts_if(offset_s == 0).alias(COUNT),
            (sum_counts_if(offset_s.between(0, 23 * SECONDS_PER_HOUR)) / 24).alias(
                "moving_mean_24h"
            ),
            sum_counts_if(offset_s == 7 * SECONDS_PER_DAY).alias("n_week_earlier"),
            F.max(
                floor_to(source_hour, SECONDS_PER_DAY)
                == floor_to(col("hour"), SECONDS_PER_DAY)
            ).alias("day_has_rows"),
        )
        .filter("day_has_rows")
        .select(
            timestamp_seconds("hour").alias("hour_start"),
            COUNT,
            "moving_mean_24h",
            "n_week_earlier",
        )
    )


def count_by_location_name(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Count unique detections by location name, combining ids that share a name."""
    dimensions = [LOCATION, CAMERA, ITEM]
    counts_by_name = (
        with_location_name(deduplicate_detections(detections), locations)
        .groupingSets([[NAME, dim] for dim in dimensions], NAME, *dimensions)
        .agg(when(grouping(LOCATION) == 0, count("*")).alias("n"))
        .groupBy(NAME)
        .agg(
            F.sum("n").alias(COUNT),
            count(LOCATION).alias("n_location_ids"),
            count(CAMERA).alias("n_cameras"),
            count(ITEM).alias("n_items"),
        )
    )
    # The unpartitioned window is safe: it holds one row per name, regardless of detection volume.
    share = col(COUNT) / F.sum(COUNT).over(Window.partitionBy())
    return counts_by_name.select(
        NAME, COUNT, share.alias("share"), "n_location_ids", "n_cameras", "n_items"
    )


def build_drill_down_cube(detections: DataFrame) -> DataFrame:
    """Cube counts by location, item and day; `rolled_up` distinguishes subtotals from nulls."""
    deduped = deduplicate_detections(detections).select(
        LOCATION, ITEM, event_date(), CAMERA
    )
    return cube_counts(
        deduped, [LOCATION, ITEM, "event_date"], CAMERA, "n_cameras", detections
    )


def drill_down(
    detections: DataFrame,
    locations: DataFrame,
    group_by: Sequence[str],
    location_ids: Sequence[int] | None = None,
    items: Sequence[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Count the unique detections that match the filters in the time range [`start`, `end`).

    `group_by` accepts detection columns, `event_date`, `hour_start` and `hour_of_day`. Grouping by
    location id also adds its name. Rows are deduplicated before filtering, so a duplicate with a
    different label or location is never counted under that value.
    """
    if end:
        # Deduplication keeps the earliest record, so this filter alone can be pushed down to the scan.
        detections = detections.filter(col(DETECTED) < ceil(lit(end.timestamp())))
    filters = []
    if start:
        filters.append(col(DETECTED) >= ceil(lit(start.timestamp())))
    if location_ids is not None:
        filters.append(col(LOCATION).isin(list(location_ids)))
    if items is not None:
        filters.append(col(ITEM).isin(list(items)))
    if filters:
        deduped = deduplicate_and_filter(detections, all_of(filters))
    else:
        deduped = deduplicate_detections(detections)
    time_columns = [
        event_date(),
        event_hour(),
        hour_of_day(event_seconds()).alias("hour_of_day"),
    ]
    counts = count_rows(deduped.select("*", *time_columns), group_by)
    if LOCATION not in group_by:
        return counts
    other_keys = [name for name in group_by if name != LOCATION]
    return with_location_name(counts, locations).select(
        LOCATION, NAME, *other_keys, COUNT
    )


def find_volume_surges(detections: DataFrame, factor: float = 3.0) -> DataFrame:
    """Find days above `factor` times a location's median daily count, with their top item."""
    daily_counts = (
        count_rows(
            get_dated_detections(detections), [LOCATION, event_date(), ITEM], "n"
        )
        .groupBy(LOCATION, "event_date")
        .agg(F.sum("n").alias(COUNT), most_frequent(ITEM, "n").alias("top_item"))
    )
    location_window = Window.partitionBy(LOCATION)
    median_position = upper_median_position(count("*").over(location_window))
    is_median = row_number().over(location_window.orderBy(COUNT)) == median_position
    return (
        daily_counts.withColumn("middle_count", when(is_median, col(COUNT)))
        .withColumn("median_count", F.max("middle_count").over(location_window))
        .filter(col(COUNT) > col("median_count") * factor)
        .select(LOCATION, "event_date", COUNT, "median_count", "top_item")
    )


def get_recent_events(
    feed: DataFrame, locations: DataFrame, window_s: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Return unique detections from the last `window_s` seconds, with location names.

    The window ends at the latest delivery. An id's first delivery may long predate the window,
    so the whole feed is searched for the window's ids before deduplicating.
    """
    now = lit(feed.agg(unix_seconds(F.max(INGESTED))).first()[0]).cast("long")
    is_recent = (col(DETECTED) > now - window_s) & (col(DETECTED) <= now)
    candidates = prefilter_by_ids(feed, feed.filter(is_recent), DETECTION)
    recent = (
        deduplicate_valid_deliveries(candidates)
        .filter(is_recent)
        .select(*DETECTION_FIELDS)
    )
    return with_location_name(recent, locations).withColumn(
        "age_seconds", now - col(DETECTED)
    )


def refresh_panels(feed: DataFrame, locations: DataFrame, path: str) -> SnapshotTable:
    """Compute all panels in one pass over the feed and publish them atomically.

    Each panel is a separate Parquet table in the partition directory `panel=<name>`.
    """
    valid_id = when(is_valid(), col(DETECTION)).alias("valid_id")
    late_flag = is_late().alias("is_late")
    deliveries = feed.select(
        valid_id, *ARRIVAL_ORDER, event_date(), ITEM, LOCATION, late_flag
    )
    # Invalid rows share a null id, so they deduplicate to one row that is used only for its count.
    counts = (
        keep_first_with_count(deliveries, ["valid_id"], ARRIVAL_ORDER)
        .groupBy(isnotnull("valid_id").alias("is_valid"), "event_date", ITEM, LOCATION)
        .agg(
            count("*").alias("n_kept"),
            F.sum("n_records").alias("n_all"),
            count_if("is_late").alias("n_late"),
        )
    )
    n_unique = col("n_kept")
    n_total = col("n_all")
    panel_entries = when(
        col("is_valid"),
        array(
            _panel_struct("day", col("event_date").cast("string"), n_unique),
            _panel_struct("item", col(ITEM), n_unique),
            _panel_struct("location", col(NAME), n_unique),
            _panel_struct("quality", lit("unique"), n_unique),
            _panel_struct("quality", lit("duplicate"), n_total - n_unique),
            _panel_struct("quality", lit("late"), col("n_late")),
        ),
    ).otherwise(array(_panel_struct("quality", lit("invalid"), n_total)))
    defaults = array(
        *(_panel_struct("quality", lit(label), lit(0)) for label in QUALITY_LABELS)
    )
    panels = SnapshotTable(feed.sparkSession, path, partition_by="panel")
    panels.overwrite(
        with_location_name(counts, locations)
        .select(inline(panel_entries))
        .unionByName(feed.sparkSession.tvf.inline(defaults))
        .groupBy("panel", "label")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return panels


def _panel_struct(panel: str, label: Column, n_rows: Column) -> Column:
    return struct(
        lit(panel).alias("panel"), label.alias("label"), n_rows.alias("n_rows")
    )
