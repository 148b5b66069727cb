"""Deduplication and enrichment steps shared by most reports."""

from pyspark.sql import Column, DataFrame

from camtally.functions.detections import has_valid_event_time, is_valid
from camtally.model import (
    ARRIVAL_ORDER,
    DETECTION,
    ENTRY,
    EVENT_ORDER,
    LOCATION,
    NAME,
    UNKNOWN_LOCATION,
)
from camtally.operators.dedup import keep_first
from camtally.operators.joins import latest_per_key, look_up, prefilter_by_ids


def deduplicate_detections(detections: DataFrame) -> DataFrame:
    """Keep the earliest archive row per detection id by camera event time."""
    return keep_first(detections, [DETECTION], EVENT_ORDER)


def deduplicate_and_filter(detections: DataFrame, condition: Column) -> DataFrame:
    """Return deduplicated detections matching a selective `condition`, avoiding a full shuffle.

    Filtering first could keep a later duplicate when the earliest row does not match. Instead,
    all archive rows for the matching ids are deduplicated before the condition is applied.
    """
    candidates = prefilter_by_ids(detections, detections.filter(condition), DETECTION)
    return deduplicate_detections(candidates).filter(condition)


def get_dated_detections(detections: DataFrame) -> DataFrame:
    """Return deduplicated detections with a valid event time.

    Deduplication runs first, so a duplicate never replaces a row with an invalid event time.
    """
    return deduplicate_detections(detections).filter(has_valid_event_time())


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Keep the first feed row per detection id by arrival order."""
    return keep_first(feed, [DETECTION], ARRIVAL_ORDER)


def deduplicate_valid_deliveries(feed: DataFrame) -> DataFrame:
    return deduplicate_deliveries(feed.filter(is_valid()))


def get_latest_location_names(locations: DataFrame) -> DataFrame:
    """Return the name from the latest entry for each location id, even if it is null."""
    return latest_per_key(locations.select(ENTRY, LOCATION, NAME), [LOCATION], ENTRY)


def with_location_name(
    df: DataFrame, locations: DataFrame, strategy: str = "auto"
) -> DataFrame:
    """Add each row's location name, defaulting to `Unknown` for ids missing from the lookup."""
    return look_up(
        df,
        get_latest_location_names(locations),
        [LOCATION],
        {NAME: UNKNOWN_LOCATION},
        strategy,
    )
