"""Deduplication by keeping or flagging the first row per key.

Null is treated as a regular key value. Rows within a key are sorted by `order_by`, ascending with
nulls last by default, so results do not depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, lit, row_number, when

from camtally.functions.ordering import nulls_last_key
from camtally.operators.hot_keys import hot_key_test, salt, salt_buckets


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key, or all rows if `keys` is empty.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles one row per task.
    """
    if not keys:
        return df
    return (
        df.withColumn("_first", _row_number(keys, order_by))
        .filter("_first = 1")
        .drop("_first")
    )


def keep_first_with_count(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_col: str = "n_records",
) -> DataFrame:
    """Deduplicate like `keep_first` and count the rows per key in the same shuffle."""
    if not keys:
        return df.withColumn(count_col, lit(1).cast("long"))
    order_by = [name for name in order_by if name not in keys]
    payload = [name for name in df.columns if name not in keys and name not in order_by]
    return (
        df.groupBy(*keys)
        .agg(
            F.min(nulls_last_key(order_by, payload)).alias("_first"),
            count("*").alias(count_col),
        )
        .select(
            *(name if name in keys else f"_first.`{name}`" for name in df.columns),
            count_col,
        )
    )


def flag_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    flag_col: str = "is_unique",
) -> DataFrame:
    """Flag exactly one row per key without dropping any. If `keys` is empty, flag all rows.

    Regular keys need one shuffle. Hot keys are first ranked within salt buckets, so only the
    first row of each bucket is sent to a single task for the final ranking.
    """
    if not keys:
        return df.withColumn(flag_col, lit(True))
    is_first = _row_number(keys, order_by) == 1
    is_hot = hot_key_test(df, keys)
    if is_hot is None:
        return df.withColumn(flag_col, is_first)

    merge_bucket = -1
    is_bucket_first = _row_number([*keys, "_bucket"], order_by) == 1
    hot_df = (
        df.filter(is_hot)
        .withColumn("_bucket", salt(salt_buckets(df.sparkSession), *order_by))
        .withColumn(
            "_bucket", when(is_bucket_first, merge_bucket).otherwise(F.col("_bucket"))
        )
        .withColumn(flag_col, is_bucket_first & (F.col("_bucket") == merge_bucket))
        .drop("_bucket")
    )
    return df.filter(~is_hot).withColumn(flag_col, is_first).unionByName(hot_df)


def _row_number(keys: Sequence[str], order_by: Sequence[str | Column]) -> Column:
    sort_cols = [
        asc_nulls_last(col) if isinstance(col, str) else col for col in order_by or keys
    ]
    return row_number().over(Window.partitionBy(*keys).orderBy(*sort_cols))
