"""Queries that enrich detections with location names and maintain the location lookup."""

from pyspark.sql import DataFrame, SparkSession

from camtally.model import LOCATION, VERSION
from camtally.operators.versions import get_version_timestamps
from camtally.plans import locations
from camtally.plans.common import get_latest_location_names, with_location_name
from camtally.sources.dataset import DataFolder
from camtally.sources.workspace import new_folder


def current_location_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest lookup entry for each location id."""
    return get_latest_location_names(DataFolder(spark, data_dir).locations())


def enrich_detections(
    spark: SparkSession, data_dir: str, strategy: str = "auto"
) -> DataFrame:
    """Add the location name to every archive row, by default broadcasting a small lookup.

    Ids missing from the lookup get the name `Unknown`. The join never drops or duplicates rows.
    """
    data = DataFolder(spark, data_dir)
    return with_location_name(data.detections(), data.locations(), strategy)


def enrich_by_sort_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich detections using a salted sort-merge join, which handles a lookup of any size."""
    return enrich_detections(spark, data_dir, "sort_merge")


def enrich_by_shuffle_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich detections using a salted shuffle hash join, avoiding a sort for mid-sized lookups."""
    return enrich_detections(spark, data_dir, "shuffle_hash")


def unknown_location_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location ids that appear in detections but are missing from the lookup.

    Counts and first and last detection times help prioritize which entries to add.
    """
    data = DataFolder(spark, data_dir)
    return locations.find_unknown_locations(data.detections(), data.locations())


def enrich_as_of_detection_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each deduplicated detection with its location name as of the detection time.

    The point-in-time join keeps historical reports stable when a location is renamed.
    """
    data = DataFolder(spark, data_dir)
    return locations.with_name_at_detection_time(
        data.detections(), data.location_versions()
    )


def location_version_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest lookup version into the SCD Type 2 history of location names.

    Each row is one validity period for an id and name; `valid_to` is null for current rows.
    """
    versions = DataFolder(spark, data_dir).location_versions()
    version_timestamps = get_version_timestamps(versions, VERSION)
    history = locations.LocationHistory(spark, new_folder(spark, "location-history"))
    history.rebuild(versions, version_timestamps[:-1])
    if version_timestamps:
        history.merge(versions, version_timestamps[-1])
    return history.table.read()


def location_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load detections with the latest names, roll back one lookup version and return the changes.

    Use this to revert a bad lookup version. Only buckets with a renamed location are rewritten.
    """
    data = DataFolder(spark, data_dir)
    versions = data.location_versions()
    version_timestamps = get_version_timestamps(versions, VERSION)
    if len(version_timestamps) < 2:
        schema = (
            f"{LOCATION} bigint, name_before string, name_after string, n_rows bigint"
        )
        return spark.createDataFrame([], schema)
    enriched_table = locations.EnrichedDetections(
        spark, new_folder(spark, "named-detections")
    )
    enriched_table.load(data.detections(), versions, version_timestamps[-1])
    return enriched_table.restore(versions, version_timestamps[-2])
