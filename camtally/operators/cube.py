"""Cube aggregation with an exact distinct count in bounded memory.

Spark's built-in cube expands each row once per grouping set and shuffles the expanded rows to count
distinct values. This module repartitions by the distinct column first, so the expanded rows are
aggregated locally and only additive counts are shuffled afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, isnull, lit, when

from camtally.operators.hot_keys import hot_key_test
from camtally.operators.joins import estimate_size_bytes
from camtally.operators.ranking import COUNT
from camtally.session import get_shuffle_partitions

ROLLED_UP = "rolled_up"

# Compressed input size per task. The cube takes many times this size in memory.
TASK_BYTES = 2 << 20
_MAX_TASKS = 20_000


def cube_counts(
    df: DataFrame,
    dimensions: Sequence[str],
    member: str,
    distinct_alias: str,
    source: DataFrame,
) -> DataFrame:
    """Count rows and distinct non-null `member` values for every subset of `dimensions`.

    `rolled_up` is a bitmask of the dimensions excluded from the grouping set, with the first
    dimension as the highest bit. `source` is the stored table underlying `df`. It is sampled only
    to plan execution and does not affect the result.
    """

    def sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
        return counts.groupBy(*keys, *dimensions, member).agg(F.sum(COUNT).alias(COUNT))

    counts = df.select(*dimensions, member, lit(1).alias(COUNT))
    if hot_key_test(source.filter(isnotnull(member)), [member]) is not None:
        counts = sum_counts(counts)
    # Null members do not affect the distinct count, so they can be salted across partitions.
    null_salt = when(isnull(member), F.hash(*dimensions)).otherwise(0)
    repartitioned = counts.withColumn("_spread", null_salt).repartition(
        _estimate_partition_count(source), member, "_spread"
    )

    grouping_ids = explode(lit(list(range(1 << len(dimensions)))))
    masked_dimensions = {
        dimension: when(col(ROLLED_UP).bitwiseAND(1 << bit) == 0, col(dimension))
        for bit, dimension in enumerate(reversed(dimensions))
    }
    expanded = (
        sum_counts(repartitioned, "_spread")
        .withColumn(ROLLED_UP, grouping_ids)
        .withColumns(masked_dimensions)
    )
    return (
        sum_counts(expanded, "_spread", ROLLED_UP)
        .groupBy(ROLLED_UP, *dimensions)
        .agg(F.sum(COUNT).alias(COUNT), count(member).alias(distinct_alias))
    )


def _estimate_partition_count(source: DataFrame) -> int:
    n_partitions = (
        estimate_size_bytes(source) // TASK_BYTES if source.inputFiles() else 0
    )
    return max(
        get_shuffle_partitions(source.sparkSession), min(n_partitions, _MAX_TASKS)
    )
