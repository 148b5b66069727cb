"""Data skew profiling and salting of skewed groups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftrightunsigned, when, xxhash64

from camtally.operators.dedup import keep_first
from camtally.operators.hot_keys import salt
from camtally.operators.joins import look_up
from camtally.operators.ordered import upper_median
from camtally.operators.ranking import (
    COUNT,
    RANK,
    RankingConfig,
    count_rows,
    rank_top_items,
)
from camtally.sources.workspace import materialize

SKEWED = "is_skewed"
BUCKET = "bucket_no"


@dataclass(frozen=True)
class SkewPolicy:
    """A group is skewed if its sampled count exceeds `threshold` times the upper median."""

    sample_fraction: float = 0.1
    threshold: float = 3.0
    salt_factor: int = 10
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.sample_fraction <= 1:
            raise ValueError(
                f"sample_fraction must lie in (0, 1], got {self.sample_fraction}"
            )
        if self.threshold <= 0 or self.salt_factor < 1:
            raise ValueError("The skew threshold and the salt factor must be positive")


def sample_deduplicated(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fraction: float,
    seed: int = 0,
) -> DataFrame:
    """Return a Bernoulli sample of the first row per key.

    Sampling uses a hash of the key, so duplicates are included or excluded together and only the
    sampled rows are shuffled for deduplication.
    """
    if not keys:
        return df.sample(fraction, seed)
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)
    return keep_first(df.filter(uniform_hash < fraction), keys, order_by)


def profile_skew(
    df: DataFrame, group_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Return each group's count, share and skew flag, with the upper median of all counts."""
    counts = materialize(count_rows(df, group_cols))
    return counts.select(
        "*",
        (col(COUNT) / counts.agg(F.sum(COUNT)).scalar()).alias("share"),
        upper_median(counts, COUNT).alias("median_count"),
    ).withColumn(SKEWED, col(COUNT) > col("median_count") * threshold)


def profile_sampled_skew(
    df: DataFrame, ranking: RankingConfig, policy: SkewPolicy
) -> DataFrame:
    """Profile skew on a sample of the deduplicated ranking input."""
    sample = sample_deduplicated(
        df,
        ranking.dedup_columns,
        ranking.copy_order,
        policy.sample_fraction,
        policy.seed,
    )
    return profile_skew(sample, ranking.group_columns, policy.threshold)


def salt_skewed_groups(
    df: DataFrame,
    profile: DataFrame,
    group_cols: Sequence[str],
    n_buckets: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `is_skewed` and `bucket_no`, which is salted on `by` in skewed groups and 0 otherwise."""
    skewed_groups = profile.filter(SKEWED).select(*group_cols, SKEWED)
    flagged = look_up(df, skewed_groups, group_cols, {SKEWED: False})
    return flagged.withColumn(BUCKET, _salt_if_skewed(salt(n_buckets, *by)))


def merge_bucket_counts(bucket_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the partial counts across salt buckets."""
    return bucket_counts.groupBy(*by).agg(F.sum(COUNT).alias(COUNT))


def rank_salted_counts(
    bucket_counts: DataFrame, ranking: RankingConfig, n_buckets: int
) -> DataFrame:
    """Merge salted counts, then select the top items per bucket and finally per group."""
    group_cols = ranking.group_columns
    item_col = ranking.rank_column
    counts = merge_bucket_counts(bucket_counts, [*group_cols, item_col, SKEWED])
    bucketed = counts.withColumn(
        BUCKET, _salt_if_skewed(pmod(F.hash(item_col), lit(n_buckets)))
    )
    top_per_bucket = rank_top_items(
        bucketed, [*group_cols, BUCKET], item_col, ranking.top_x
    )
    return rank_top_items(
        top_per_bucket.drop(RANK, BUCKET, SKEWED), group_cols, item_col, ranking.top_x
    )


def count_with_salting(
    df: DataFrame, ranking: RankingConfig, policy: SkewPolicy
) -> DataFrame:
    """Count deduplicated rows per group, item and bucket, salting only the skewed groups."""
    salted = salt_skewed_groups(
        keep_first(df, ranking.dedup_columns, ranking.copy_order),
        profile_sampled_skew(df, ranking, policy),
        ranking.group_columns,
        policy.salt_factor,
        ranking.dedup_columns,
    )
    return count_rows(salted, [*ranking.counted_columns, SKEWED, BUCKET])


def _salt_if_skewed(bucket: Column) -> Column:
    return when(col(SKEWED), bucket).otherwise(0)
