"""Joins that broadcast small inputs after a size check and handle skew otherwise."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from itertools import batched, chain, pairwise
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    explode,
    isnull,
    lit,
    sequence,
    shiftright,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from camtally.functions.rules import all_of, any_of
from camtally.operators.dedup import keep_first
from camtally.operators.hot_keys import hot_key_test, salt, salt_buckets

STRATEGIES = ("auto", "sort_merge", "shuffle_hash")

# Compressed file size, so it leaves headroom for a table many times larger in memory.
BROADCAST_BYTES = 16 << 20
BROADCAST_IDS = 2_000_000

# Ids are grouped into blocks of about a million, which are then merged into a few ranges.
_ID_BLOCK_BITS = 20
_MOST_ID_BLOCKS = 100_000
_ID_RANGES = 16


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, based on file sizes or the actual size of cached data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate a lookup to the latest row per key by `order_col`, then drop that column."""
    return keep_first(df, keys, [desc_nulls_last(order_col)]).drop(order_col)


def look_up(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, Any] | None = None,
    strategy: str = "auto",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Left join `df` to `lookup`, which must have one row per key.

    The join is null-safe. `defaults` apply only to unmatched rows; nulls stored in the lookup
    are preserved.

    `auto` broadcasts a lookup of up to `BROADCAST_BYTES` and uses a sort-merge join otherwise. The
    size is Spark's estimate unless `lookup_bytes` is given. Materialize a lookup aggregated from a
    large table first, or its size will be overestimated. Both shuffle strategies sample `df`, salt
    its hot keys, and replicate only the lookup rows for those keys.
    """
    if strategy not in STRATEGIES:
        raise ValueError(
            f"Unknown join strategy {strategy!r}; choose from {', '.join(STRATEGIES)}"
        )
    value_cols = [name for name in lookup.columns if name not in keys]
    left, right, join_keys = df, lookup, list(keys)
    size_bytes = estimate_size_bytes(lookup) if lookup_bytes is None else lookup_bytes
    if strategy == "auto" and size_bytes <= BROADCAST_BYTES:
        hint = "broadcast"
    else:
        hint = "shuffle_hash" if strategy == "shuffle_hash" else "merge"
        left, right, join_keys = _salt_hot_keys(df, lookup, keys)

    right = right.select(
        *(col(key).alias(f"_key_{key}") for key in join_keys),
        *value_cols,
        lit(True).alias("_found"),
    )
    join_condition = all_of(
        col(key).eqNullSafe(col(f"_key_{key}")) for key in join_keys
    )
    filled_cols = {
        name: when(col("_found"), col(name)).otherwise(default).alias(name)
        for name, default in (defaults or {}).items()
    }
    joined = left.join(right.hint(hint), join_condition, "left")
    return joined.select(
        *df.columns, *(filled_cols.get(name, name) for name in value_cols)
    )


def prefilter_by_ids(history: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Prefilter a large `history` without shuffling it, keeping all rows for ids in `filter_df`.

    A few range predicates covering the integer ids are pushed down to the scan. When ids increase
    over time, they prune most of the history, even if a stuck id is an outlier. Up to
    `BROADCAST_IDS` ids are also applied as a broadcast semi join. False-positive ids may remain,
    each with all of its rows. Persist `filter_df` if it is expensive, as it is read more than once.
    """
    ids = filter_df.select(col(key).alias("_id"))
    aggs = [
        F.min("_id").alias("low"),
        F.max("_id").alias("high"),
        count("*").alias("n"),
    ]
    blocks = (
        ids.groupBy(shiftright("_id", _ID_BLOCK_BITS))
        .agg(*aggs)
        .take(_MOST_ID_BLOCKS + 1)
    )
    if len(blocks) > _MOST_ID_BLOCKS:
        blocks = ids.groupBy(isnull("_id")).agg(*aggs).collect()

    ranges = sorted(
        (block.low, block.high) for block in blocks if block.low is not None
    )
    predicates = [
        col(key).between(low, high) for low, high in _merge_ranges(ranges, _ID_RANGES)
    ]
    if len(ranges) < len(blocks):
        predicates.append(isnull(key))
    in_range = history.filter(any_of(predicates))
    if sum(block.n for block in blocks) > BROADCAST_IDS:
        return in_range
    return in_range.join(
        broadcast(ids), zeroifnull(key) == zeroifnull("_id"), "left_semi"
    )


def anti_join_history(df: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return rows whose id is not in a large `history`. Requires unique, non-null numeric ids."""
    existing_ids = prefilter_by_ids(history.select(key), df, key).distinct()
    return df.join(existing_ids, key, "left_anti").select(*df.columns)


def _merge_ranges(
    ranges: Sequence[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most `max_ranges`, preserving only the widest gaps."""
    if not ranges:
        return []
    gaps = [(prev[1], curr[0]) for prev, curr in pairwise(ranges)]
    widest_gaps = sorted(
        heapq.nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    return list(
        batched([ranges[0][0], *chain.from_iterable(widest_gaps), ranges[-1][1]], 2)
    )


def _salt_hot_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    is_hot = hot_key_test(df, keys)
    if is_hot is None:
        return df, lookup, list(keys)
    n_buckets = salt_buckets(df.sparkSession)
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    salt_values = sequence(lit(0), when(is_hot, n_buckets - 1).otherwise(0))
    return (
        df.withColumn(
            "_salt", when(is_hot, salt(n_buckets, *numeric_cols)).otherwise(0)
        ),
        lookup.withColumn("_salt", explode(salt_values)),
        [*keys, "_salt"],
    )
