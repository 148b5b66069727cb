"""Additional rankings over the detection archive, beyond the standard ranking job."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    equal_null,
    lag,
    least,
    lit,
    when,
)

from camtally.functions.clock import week_start
from camtally.functions.detections import event_date
from camtally.model import CAMERA, DETECTION, EVENT_ORDER, ITEM, LOCATION, NAME, TOP_X
from camtally.operators.joins import look_up
from camtally.operators.ranking import (
    COUNT,
    RANK,
    RankingConfig,
    rank_all_items,
    count_rows,
    top_items,
)
from camtally.plans.common import (
    get_dated_detections,
    deduplicate_detections,
    with_location_name,
)
from camtally.sources.workspace import materialize


def rank_items(detections: DataFrame) -> DataFrame:
    """Rank all items per location, with each item's count and share of the location total."""
    counts = materialize(
        count_rows(deduplicate_detections(detections), [LOCATION, ITEM])
    )
    totals = materialize(counts.groupBy(LOCATION).agg(F.sum(COUNT).alias("total")))
    return look_up(rank_all_items(counts, [LOCATION], ITEM), totals, [LOCATION]).select(
        LOCATION, ITEM, COUNT, (col(COUNT) / col("total")).alias("share"), RANK
    )


def get_top_items_per_camera(
    detections: DataFrame, locations: DataFrame, top_x: int = TOP_X
) -> DataFrame:
    """Return the top items per location and camera. A relocated camera is ranked at each location."""
    config = RankingConfig([LOCATION, CAMERA], ITEM, [DETECTION], EVENT_ORDER, top_x)
    ranked = top_items(detections, config)
    return with_location_name(ranked, locations).select(
        LOCATION, CAMERA, NAME, RANK, ITEM, COUNT
    )


def get_top_items_with_duplicates(
    detections: DataFrame, top_x: int = TOP_X
) -> DataFrame:
    """Return each location's top items without deduplication, for sources with no usable id."""
    config = RankingConfig([LOCATION], ITEM, dedup_columns=[], top_x=top_x)
    return top_items(detections, config).withColumnRenamed(COUNT, "n_rows")


def get_top_locations(
    detections: DataFrame, locations: DataFrame, top_x: int = TOP_X
) -> DataFrame:
    """Return the locations with the most detections of each item."""
    ranked = top_items(
        detections, RankingConfig([ITEM], LOCATION, [DETECTION], EVENT_ORDER, top_x)
    )
    return with_location_name(ranked, locations).select(
        ITEM, col(RANK).alias("location_rank"), LOCATION, NAME, COUNT
    )


def compute_weekly_rank_changes(detections: DataFrame, top_x: int = TOP_X) -> DataFrame:
    """Return each location's weekly top items with their week-over-week rank change."""
    week_column = "week_start"
    counts = count_rows(
        get_dated_detections(detections),
        [week_start(event_date()).alias(week_column), LOCATION, ITEM],
    )
    item_window = Window.partitionBy(LOCATION, ITEM).orderBy(week_column)
    seen_last_week = datediff(week_column, lag(week_column).over(item_window)) == 7
    previous_rank = when(seen_last_week, lag(RANK).over(item_window))
    return (
        rank_all_items(counts, [week_column, LOCATION], ITEM)
        .select(
            week_column,
            LOCATION,
            RANK,
            ITEM,
            COUNT,
            previous_rank.alias("previous_rank"),
        )
        .filter(col(RANK) <= top_x)
        .withColumn("rank_gain", col("previous_rank") - col(RANK))
    )


def compute_rank_distortion(detections: DataFrame, top_x: int = TOP_X) -> DataFrame:
    """Return the top items whose rank differs between raw and deduplicated counts."""
    raw = detections.select(LOCATION, ITEM, lit(False).alias("is_unique"))
    deduplicated = deduplicate_detections(detections).select(
        LOCATION, ITEM, lit(True).alias("is_unique")
    )
    counts = (
        raw.unionByName(deduplicated)
        .groupBy(LOCATION, ITEM)
        .agg(
            count_if(~col("is_unique")).alias("raw_count"),
            count_if("is_unique").alias("unique_count"),
        )
    )
    ranked = rank_all_items(counts, [LOCATION], ITEM, "raw_count", "raw_rank")
    ranked = rank_all_items(ranked, [LOCATION], ITEM, "unique_count", "unique_rank")
    unique_rank = when(col("unique_count") > 0, col("unique_rank")).alias("unique_rank")
    return (
        ranked.select(
            LOCATION, ITEM, "raw_count", "raw_rank", "unique_count", unique_rank
        )
        .filter(least("raw_rank", "unique_rank") <= top_x)
        .filter(~equal_null("raw_rank", "unique_rank"))
    )
