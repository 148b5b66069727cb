"""Duplicate analysis and reconciliation between the archive and the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from camtally.model import CAMERA, DETECTED, DETECTION, DETECTION_FIELDS, ITEM, LOCATION
from camtally.operators.components import component_roots
from camtally.operators.joins import look_up, prefilter_by_ids
from camtally.operators.repeats import find_duplicate_keys
from camtally.sources.workspace import materialize


def find_duplicate_sightings(detections: DataFrame) -> DataFrame:
    """Find duplicates by camera, item and timestamp, even if their detection ids differ."""
    return find_duplicate_keys(
        detections,
        [CAMERA, ITEM, DETECTED],
        count_distinct(DETECTION).alias("n_ids"),
        F.min(DETECTION).alias("least_detection_oid"),
    )


def reconcile(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """Count the archive-only, feed-only, matching and mismatched ids per location.

    The tables are unioned and aggregated rather than joined, so duplicates cannot cause fan-out.
    """
    combined = archive.select(
        *DETECTION_FIELDS, lit(True).alias("archived")
    ).unionByName(feed.select(*DETECTION_FIELDS, lit(False).alias("archived")))
    in_archive = col("n_archive_rows") > 0
    in_feed = col("n_feed_rows") > 0
    row_totals = [F.sum(name).alias(name) for name in ("n_archive_rows", "n_feed_rows")]
    status = (
        when(~in_feed, "archive_only")
        .when(~in_archive, "feed_only")
        .when(col("has_equal_rows"), "agree")
        .otherwise("differ")
    )
    return (
        combined.filter(isnotnull(DETECTION))
        .groupBy(*DETECTION_FIELDS)
        .agg(
            count_if("archived").alias("n_archive_rows"),
            count_if(~col("archived")).alias("n_feed_rows"),
        )
        .withColumn("in_both", in_archive & in_feed)
        .groupBy(DETECTION)
        .agg(
            F.min(LOCATION).alias(LOCATION),
            F.max("in_both").alias("has_equal_rows"),
            *row_totals
        )
        .groupBy(LOCATION, status.alias("status"))
        .agg(count("*").alias("n_ids"), *row_totals)
    )


def group_overlapping_cameras(detections: DataFrame) -> DataFrame:
    """Group cameras into connected components based on shared detection ids.

    Each camera reporting a shared id gets one edge, to the lowest camera id for that detection.
    This gives the same components as linking all pairs, with a linear number of edges.
    """
    detection_cameras = detections.select(DETECTION, CAMERA).dropna()
    shared_ids = materialize(
        detection_cameras.groupBy(DETECTION)
        .agg(F.min(CAMERA).alias("least"), F.max(CAMERA).alias("greatest"))
        .filter("least < greatest")
    )
    edges = (
        prefilter_by_ids(detection_cameras, shared_ids, DETECTION)
        .distinct()
        .join(shared_ids, DETECTION)
    )
    roots = component_roots(edges.select(CAMERA, "least")).toDF(
        CAMERA, "group_camera_oid"
    )
    group_sizes = roots.groupBy("group_camera_oid").agg(
        (count("*") + 1).alias("group_size")
    )
    cameras = (
        detections.select(CAMERA)
        .dropna()
        .distinct()
        .join(roots, CAMERA, "left")
        .withColumn("group_camera_oid", coalesce("group_camera_oid", CAMERA))
    )
    return look_up(cameras, group_sizes, ["group_camera_oid"], {"group_size": 1})
