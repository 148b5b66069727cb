"""Sampling, skew detection and salting queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from camtally.config import DEFAULT_RANKING
from camtally.model import LOCATION
from camtally.operators import skew
from camtally.operators.ranking import COUNT
from camtally.plans.common import deduplicate_detections
from camtally.plans.skew import split_and_salt_skewed
from camtally.sources.dataset import DataFolder
from camtally.sources.workspace import new_folder

POLICY = skew.SkewPolicy()


def detection_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10% random sample of archive rows for profiling."""
    return (
        DataFolder(spark, data_dir)
        .detections()
        .sample(POLICY.sample_fraction, POLICY.seed)
    )


def location_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact deduplicated detection counts per location and flag skewed locations.

    A location is skewed if its count exceeds three times the upper median across all locations.
    """
    deduplicated = deduplicate_detections(DataFolder(spark, data_dir).detections())
    return skew.profile_skew(deduplicated, [LOCATION], POLICY.threshold)


def skewed_locations_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect skewed locations from a 10% sample of detections, as the skew-aware job does."""
    detections = DataFolder(spark, data_dir).detections()
    return skew.profile_sampled_skew(detections, DEFAULT_RANKING, POLICY).select(
        LOCATION, col(COUNT).alias("sampled_count"), "median_count", skew.SKEWED
    )


def salted_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique detections per location and item, using two-stage aggregation for hot keys."""
    bucket_counts = skew.count_with_salting(
        DataFolder(spark, data_dir).detections(), DEFAULT_RANKING, POLICY
    )
    return skew.merge_bucket_counts(bucket_counts, DEFAULT_RANKING.counted_columns)


def skew_split_and_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write skewed locations separately in ten balanced buckets and return the bucket sizes.

    This avoids straggler tasks in downstream jobs that group by location and bucket.
    """
    detections = DataFolder(spark, data_dir).detections()
    return split_and_salt_skewed(detections, new_folder(spark, "spread"), POLICY)
