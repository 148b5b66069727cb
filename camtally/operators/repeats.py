"""Duplicate key reports. Null is treated as a regular key value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from camtally.functions.rules import all_failed_rules
from camtally.operators.hot_keys import hot_key_test


def find_duplicate_keys(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Return each duplicate key with `n_records`, `n_duplicates` and any extra aggregates."""
    n_records = count("*")
    return (
        _filter_duplicate_candidates(df, keys)
        .groupBy(*keys)
        .agg(n_records.alias("n_records"), (n_records - 1).alias("n_duplicates"), *aggs)
        .filter("n_records > 1")
    )


def build_conflict_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its number of distinct variants and conflicting columns."""
    variants = (
        _filter_duplicate_candidates(df, keys)
        .groupBy(*df.columns)
        .agg(count("*").alias("_n"))
    )
    conflict_checks = {
        name: (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)
        for name in df.columns
        if name not in keys
    }
    return (
        variants.groupBy(*keys)
        .agg(
            F.sum("_n").alias("n_records"),
            (F.sum("_n") - 1).alias("n_duplicates"),
            count("*").alias("n_variants"),
            all_failed_rules(conflict_checks).alias("conflicting_columns"),
        )
        .filter("n_records > 1")
    )


def _filter_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep all rows with duplicate keys, plus any false positives from hash collisions.

    Most keys are unique, and one shuffle on the key hash removes them before the more expensive
    aggregations. Hot keys are known duplicates, so they bypass this shuffle.
    """
    is_hot = hot_key_test(df, keys)
    regular_df = df if is_hot is None else df.filter(~is_hot)
    hash_count = count("*").over(Window.partitionBy(xxhash64(*keys)))
    candidates = (
        regular_df.withColumn("_alike", hash_count).filter("_alike > 1").drop("_alike")
    )
    return candidates if is_hot is None else candidates.unionByName(df.filter(is_hot))
