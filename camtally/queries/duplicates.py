"""Queries that remove, flag and diagnose duplicate detections."""

from pyspark.sql import DataFrame, SparkSession

from camtally.model import DETECTION, EVENT_ORDER
from camtally.operators.dedup import flag_first
from camtally.operators.repeats import build_conflict_report
from camtally.plans import common, duplicates
from camtally.sources.dataset import DataFolder


def unique_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive, keeping the earliest row for each detection id."""
    return common.deduplicate_detections(DataFolder(spark, data_dir).detections())


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archive rows, flagging the earliest for each detection id as unique.

    No rows are dropped, so duplicates remain available for auditing.
    """
    return flag_first(
        DataFolder(spark, data_dir).detections(), [DETECTION], EVENT_ORDER
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicated detection id with its duplicate count and conflicting columns.

    Exact duplicates suggest retries; conflicting ones suggest stuck ids or overlapping cameras.
    """
    return build_conflict_report(DataFolder(spark, data_dir).detections(), [DETECTION])


def composite_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sightings that a camera sent more than once, even under a new id.

    The composite key of camera, item and timestamp catches duplicates that matching by id misses.
    """
    return duplicates.find_duplicate_sightings(DataFolder(spark, data_dir).detections())


def archive_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the archive, counting missing and mismatched detections per location.

    Each id is `archive_only`, `feed_only`, `agree` (at least one row matches) or `differ`.
    """
    data = DataFolder(spark, data_dir)
    return duplicates.reconcile(data.detections(), data.feed())


def camera_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cameras with overlapping views, inferred from shared detection ids.

    Groups are connected components, each identified by its minimum camera id.
    """
    return duplicates.group_overlapping_cameras(
        DataFolder(spark, data_dir).detections()
    )
