"""Item counts and rankings per group.

Items are ranked by count descending, then by value with nulls last. Ranks start at 1 and have no
ties. Ranking windows run over aggregated counts, never over the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from camtally.model import TOP_X
from camtally.operators.dedup import keep_first
from camtally.operators.joins import estimate_size_bytes
from camtally.operators.ordered import range_partition_id, add_running_aggregate
from camtally.session import get_shuffle_partitions
from camtally.sources.workspace import materialize

COUNT = "n_detections"
RANK = "item_rank"

# Counts up to this size fit in one task even if they all belong to one group.
ONE_TASK_BYTES = 256 << 20


@dataclass(frozen=True)
class RankingConfig:
    """Configuration for ranking the `top_x` values of `rank_column` within each group.

    Rows are deduplicated on `dedup_columns` before counting. None defaults to the group columns,
    and an empty list disables deduplication. Among duplicates, the first row by `order_columns`,
    then by group and ranked value, is kept.
    """

    group_columns: Sequence[str]
    rank_column: str
    dedup_columns: Sequence[str] | None = None
    order_columns: Sequence[str] = ()
    top_x: int = TOP_X

    def __post_init__(self):
        if not self.group_columns:
            raise ValueError("A ranking needs at least one group column")
        if not self.rank_column:
            raise ValueError("A ranking needs a rank column")
        if self.top_x < 0:
            raise ValueError(f"top_x cannot be negative, got {self.top_x}")
        if self.dedup_columns is None:
            object.__setattr__(self, "dedup_columns", self.group_columns)
        for name in ("group_columns", "dedup_columns", "order_columns"):
            columns = getattr(self, name)
            as_tuple = (columns,) if isinstance(columns, str) else tuple(columns)
            object.__setattr__(self, name, as_tuple)
        if self.rank_column in self.group_columns:
            raise ValueError(f"{self.rank_column} cannot be both ranked and grouped by")

    @property
    def counted_columns(self) -> tuple[str, ...]:
        return (*self.group_columns, self.rank_column)

    @property
    def copy_order(self) -> tuple[str, ...]:
        """Deduplication sort order, limited to relevant columns so the rest can be pruned."""
        return tuple(dict.fromkeys((*self.order_columns, *self.counted_columns)))

    @property
    def input_columns(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys((*self.dedup_columns, *self.copy_order)))


def top_items(df: DataFrame, ranking: RankingConfig) -> DataFrame:
    """Deduplicate, count, and return each group's top items as group, rank, item and count."""
    deduplicated = keep_first(df, ranking.dedup_columns, ranking.copy_order)
    counts = count_rows(deduplicated, ranking.counted_columns)
    return rank_top_items(
        counts, ranking.group_columns, ranking.rank_column, ranking.top_x
    )


def count_rows(
    df: DataFrame, by: Sequence[str | Column], count_col: str = COUNT
) -> DataFrame:
    return df.groupBy(*by).agg(count("*").alias(count_col))


def rank_top_items(
    counts: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    top_x: int = TOP_X,
    count_col: str = COUNT,
) -> DataFrame:
    """Rank items by count and keep the first `top_x` of each group.

    Spark limits each task's rows to `top_x` per group before the shuffle.
    """
    other_cols = [name for name in counts.columns if name not in group_cols]
    ranked = counts.select(
        *group_cols,
        _row_number_by_count(group_cols, item_col, count_col).alias(RANK),
        *other_cols,
    )
    return ranked.filter(col(RANK) <= top_x)


def rank_all_items(
    counts: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    count_col: str = COUNT,
    rank_col: str = RANK,
) -> DataFrame:
    """Add each item's rank by count within its group.

    There is no rank limit to push down, so large inputs are range-partitioned in rank order to
    spread a high-cardinality group across many tasks.
    """
    if estimate_size_bytes(counts) <= ONE_TASK_BYTES:
        return counts.withColumn(
            rank_col, _row_number_by_count(group_cols, item_col, count_col)
        )
    counts = materialize(counts)
    sort_key = struct(
        xxhash64(*group_cols), -col(count_col), isnull(item_col), item_col
    )
    block_id = range_partition_id(
        counts, sort_key, get_shuffle_partitions(counts.sparkSession)
    )
    ranked = add_running_aggregate(
        counts,
        rank_col,
        "sum",
        lit(1),
        block_id,
        _rank_order(item_col, count_col),
        group_cols,
    )
    return ranked.withColumn(rank_col, col(rank_col).cast("int"))


def most_frequent(value_col: str, count_col: str = COUNT) -> Column:
    """Aggregate value counts to the most frequent non-null value, taking the smallest on ties."""
    candidate = when(isnotnull(value_col), struct(-col(count_col), value_col))
    return F.min(candidate)[value_col]


def _rank_order(item_col: str, count_col: str) -> list[Column]:
    return [desc(count_col), asc_nulls_last(item_col)]


def _row_number_by_count(
    group_cols: Sequence[str], item_col: str, count_col: str
) -> Column:
    return row_number().over(
        Window.partitionBy(*group_cols).orderBy(*_rank_order(item_col, count_col))
    )
