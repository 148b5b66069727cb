"""Data quality checks and schema enforcement."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from camtally.functions.casts import cast_lossless
from camtally.functions.rules import all_failed_rules, any_of, first_failed_rule


class QualityError(RuntimeError):
    """Raised when data fails a quality rule that must pass before publishing."""


def build_rule_report(
    df: DataFrame, failure_counts: Mapping[str, Column], checked: Column | None = None
) -> DataFrame:
    """Build one row per rule in a single pass: `rule_name`, `n_checked`, `n_failed`, `passed`.

    `failure_counts` maps each rule to an aggregate that counts its failing rows. `checked`
    overrides the row count when `df` is already aggregated.
    """
    counts = create_map(
        *(
            expr
            for name, n in failure_counts.items()
            for expr in (lit(name), zeroifnull(n))
        )
    )
    n_checked = count("*") if checked is None else zeroifnull(checked)
    return (
        df.agg(n_checked.alias("n_checked"), counts.alias("_counts"))
        .select("n_checked", explode("_counts").alias("rule_name", "n_failed"))
        .select(
            "rule_name", "n_checked", "n_failed", (col("n_failed") == 0).alias("passed")
        )
    )


def to_failure_counts(rules: Mapping[str, Column]) -> dict[str, Column]:
    """Convert row-level rules to the aggregates that `build_rule_report` expects."""
    return {name: count_if(is_invalid) for name, is_invalid in rules.items()}


def count_duplicates(*keys: str) -> Column:
    """Return an aggregate of row count minus distinct keys, treating null as one value."""
    if len(keys) > 1:
        return count("*") - count_distinct(struct(*keys))
    has_null = (count("*") > count(*keys)).cast("long")
    return count("*") - count_distinct(*keys) - has_null


def build_rank_report(
    ranked: DataFrame, group_cols: Sequence[str], rank_col: str, top_x: int
) -> DataFrame:
    """Check that each group's ranks are in 1..`top_x` with no gaps or duplicates."""
    size = count("*")
    is_consecutive = (
        (F.min(rank_col) == 1)
        & (F.max(rank_col) == size)
        & (count_distinct(rank_col) == size)
    )
    group_stats = ranked.groupBy(*group_cols).agg(
        size.alias("size"),
        (size - count_if(col(rank_col).between(1, top_x))).alias("rank_range"),
        when(is_consecutive, 0).otherwise(size).alias("rank_sequence"),
    )
    failure_counts = {rule: F.sum(rule) for rule in ("rank_range", "rank_sequence")}
    return build_rule_report(group_stats, failure_counts, checked=F.sum("size"))


def quarantine(
    df: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows. Invalid rows get their first failed rule as `reason`."""
    is_invalid = any_of(rules.values()).eqNullSafe(True)
    return df.filter(~is_invalid), df.filter(is_invalid).withColumn(
        "reason", first_failed_rule(rules)
    )


def enforce_schema(df: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Split into rows cast to a non-null `schema` and rejected rows with `bad_columns`.

    A value is invalid if it is null or cannot be cast losslessly. Rejected rows keep their
    original values.
    """
    source_schema = df.schema
    cast_cols = {
        field.name: cast_lossless(
            col(field.name), source_schema[field.name].dataType, field.dataType
        )
        for field in schema
    }
    null_checks = {name: value.isNull() for name, value in cast_cols.items()}
    is_rejected = any_of(null_checks.values())
    return (
        df.filter(~is_rejected).select(
            *(value.alias(name) for name, value in cast_cols.items())
        ),
        df.filter(is_rejected).withColumn("bad_columns", all_failed_rules(null_checks)),
    )
