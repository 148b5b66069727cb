"""Running aggregates and exact order statistics that never sort a whole group in one task."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    create_map,
    explode,
    from_json,
    greatest,
    inline,
    least,
    lit,
    ntile,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from camtally.functions.ordering import search_sorted
from camtally.operators.joins import look_up
from camtally.sources.workspace import materialize

_SAMPLE_PER_RANGE = 20

# Aggregate name -> (aggregate function, function that combines two partial results).
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda *partials: operator.add(*map(zeroifnull, partials))),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def range_partition_id(df: DataFrame, key: Column, n_ranges: int) -> Column:
    """Return an expression assigning each row to one of `n_ranges` similarly sized key ranges.

    The id is non-decreasing in `key`. It depends only on the row's values, so it is deterministic
    across stages and retries. Keys should be unique and consist of integers, booleans and strings.
    """
    keys = df.select(key.alias("key"))
    sample = keys.orderBy(xxhash64("key")).limit(n_ranges * _SAMPLE_PER_RANGE)
    tiles = sample.withColumn("tile", ntile(n_ranges).over(Window.orderBy("key")))
    starts = tiles.filter("tile > 1").groupBy("tile").agg(F.min("key").alias("key"))
    bounds_json, n_bounds = starts.agg(
        to_json(sort_array(collect_list("key"))), count("*")
    ).first()
    bounds = from_json(lit(bounds_json), ArrayType(keys.schema["key"].dataType))
    return search_sorted(bounds, n_bounds, key)


def add_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_name: str,
    value: Column,
    block_id: Column,
    order_by: Sequence[str | Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the running `sum`, `min` or `max` of `value` up to and including each row.

    `block_id` must be non-decreasing along `order_by`. Each block is scanned independently and
    combined with the aggregate of the preceding blocks, so the group-wide sort only handles one
    row per block.
    """
    agg_fn, combine_fn = _RUNNING_AGGREGATES[agg_name]
    keys = [*group_cols, "_block"]
    with_block = df.withColumn("_block", block_id)
    block_window = Window.partitionBy(*group_cols).orderBy("_block")
    preceding = block_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggs = (
        with_block.groupBy(*keys)
        .agg(agg_fn(value).alias("_own"))
        .select(
            struct(*keys).alias("_slice"),
            agg_fn("_own").over(preceding).alias("_before"),
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_block.withColumn("_slice", struct(*keys))
        .withColumn("_within", agg_fn(value).over(running_window))
        .join(prefix_aggs, "_slice")
        .select(
            *df.columns, combine_fn(col("_before"), col("_within")).alias(output_col)
        )
    )


def order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    bin_id: Column,
    positions: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return the exact values at the given 1-based positions in each group, sorted ascending.

    `positions` maps each output column to a function of the group size. `bin_id` is an
    order-preserving binning of the non-null `value_col`. A histogram locates the bin for each
    position, and only rows in those bins are shuffled, pre-aggregated by value.
    """
    binned = df.select(*group_cols, value_col, bin_id.alias("_band"))
    group_size = F.sum("count").over(Window.partitionBy(*group_cols))
    position_map = create_map(
        *(
            expr
            for name, fn in positions.items()
            for expr in (lit(name), fn(col("_size")))
        )
    )
    target_bins = materialize(
        binned.groupBy(*group_cols, "_band")
        .count()
        .withColumns({"_size": group_size, "_below": _count_below(group_cols, "_band")})
        .select("*", explode(position_map).alias("_statistic", "_position"))
        .withColumn("_offset", col("_position") - col("_below"))
        .filter(col("_offset").between(1, col("count")))
        .groupBy(*group_cols, "_band")
        .agg(collect_list(struct("_statistic", "_offset")).alias("_targets"))
    )
    statistics = (
        look_up(binned, target_bins, [*group_cols, "_band"])
        .select(*group_cols, value_col, inline("_targets"))
        .groupBy(*group_cols, "_statistic", "_offset", value_col)
        .count()
        .withColumn("_below", _count_below([*group_cols, "_statistic"], value_col))
        .filter((col("_offset") - col("_below")).between(1, col("count")))
    )
    return statistics.groupBy(*group_cols).agg(
        *(
            F.max(when(col("_statistic") == name, col(value_col))).alias(name)
            for name in positions
        )
    )


def upper_median_position(size: Column) -> Column:
    """Return the 1-based middle position, or the higher of the two if `size` is even."""
    return shiftright(size, 1) + 1


def upper_median(counts: DataFrame, count_col: str) -> Column:
    """Return the upper median of a column of row counts as a scalar subquery.

    It is computed from a histogram of the counts, which stays small regardless of the number of
    groups: n rows produce at most sqrt(2n) distinct counts.
    """
    position = upper_median_position(F.sum("count").over(Window.partitionBy()))
    return (
        counts.groupBy(col(count_col).alias("_value"))
        .count()
        .withColumn("_reached", _count_below([], "_value") < position)
        .agg(F.max(when(col("_reached"), col("_value"))))
        .scalar()
    )


def _count_below(group_cols: Sequence[str], value_col: str) -> Column:
    """Return the number of rows with a smaller value for each histogram entry."""
    return F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(value_col)
    ) - col("count")
