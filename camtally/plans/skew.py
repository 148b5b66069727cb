"""Salting of deduplicated detections, so that skewed locations do not slow downstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from camtally.model import DETECTION, LOCATION
from camtally.operators.joins import look_up
from camtally.operators.ranking import COUNT, count_rows
from camtally.operators.skew import (
    BUCKET,
    SKEWED,
    SkewPolicy,
    profile_skew,
    salt_skewed_groups,
)
from camtally.plans.common import deduplicate_detections
from camtally.session import cached, run_concurrently
from camtally.sources.files import Sink


def split_and_salt_skewed(
    detections: DataFrame, output_dir: str, policy: SkewPolicy = SkewPolicy()
) -> DataFrame:
    """Write `<output_dir>/skewed`, salted into even buckets, and `<output_dir>/ordinary`.

    Skew is detected from exact counts per location. Returns the row count of each written bucket.
    """
    with cached(deduplicate_detections(detections)) as deduped:
        profile = profile_skew(deduped, [LOCATION], policy.threshold)
        salted = salt_skewed_groups(
            deduped, profile, [LOCATION], policy.salt_factor, by=[DETECTION]
        )
        skewed, non_skewed = run_concurrently(
            detections.sparkSession,
            lambda: Sink(f"{output_dir}/skewed").store(salted.filter(SKEWED)),
            lambda: Sink(f"{output_dir}/ordinary").store(salted.filter(~col(SKEWED))),
        )
    written = skewed.unionByName(non_skewed)
    bucket_counts = count_rows(written, [LOCATION, BUCKET, SKEWED], "n_rows")
    location_counts = profile.select(LOCATION, col(COUNT).alias("location_rows"))
    return look_up(bucket_counts, location_counts, [LOCATION]).select(
        LOCATION, BUCKET, SKEWED, "location_rows", "n_rows"
    )
