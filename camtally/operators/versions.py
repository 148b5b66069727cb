"""As-of version resolution and SCD Type 2 history for lookups published as full snapshots."""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    from_json,
    get,
    isnull,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from camtally.functions.ordering import search_sorted


def get_version_timestamps(snapshots: DataFrame, version_col: str) -> list[datetime]:
    """Return the publication timestamp of each lookup snapshot, oldest first."""
    rows = snapshots.select(unix_micros(version_col)).distinct().collect()
    return sorted(_from_micros(row[0]) for row in rows)


def get_time_range(df: DataFrame, time_col: str) -> tuple[datetime, datetime]:
    """Return a column's minimum and maximum timestamps, or the epoch for both if `df` is empty."""
    start, end = df.agg(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    ).first()
    return _from_micros(start or 0), _from_micros(end or 0)


def get_effective_versions(
    versions: Sequence[datetime], start: datetime, end: datetime
) -> list[datetime]:
    """Filter the ascending `versions` to those in effect at any time from `start` to `end`."""
    return list(
        versions[
            max(bisect_right(versions, start) - 1, 0) : bisect_right(versions, end)
        ]
    )


def resolve_version_as_of(versions: Sequence[datetime], as_of: Column) -> Column:
    """Return the latest of the ascending `versions` at or before `as_of`, or null if none.

    Resolving the version per row turns an as-of join into an equi-join on version and key.
    """
    version_array = _timestamp_array_literal(versions)
    return get(version_array, search_sorted(version_array, len(versions), as_of) - 1)


def build_history(
    snapshots: DataFrame,
    versions: Sequence[datetime],
    key: str,
    value_col: str,
    version_col: str,
) -> DataFrame:
    """Build SCD Type 2 history from the snapshots at `versions`, each unique by key.

    A validity period ends at the first version that changes the value or omits the key.
    `valid_to` is null for current records.
    """
    version_array = _timestamp_array_literal(versions)
    version_number = array_position(version_array, col(version_col)).cast("int")
    island_id = col("_number") - row_number().over(
        Window.partitionBy(key, value_col).orderBy(version_col)
    )
    return (
        snapshots.withColumn("_number", version_number)
        .filter("_number > 0")
        .withColumn("_run", island_id)
        .groupBy(key, value_col, "_run")
        .agg(
            F.min(version_col).alias("valid_from"),
            get(version_array, F.max("_number")).alias("valid_to"),
        )
        .select(key, "valid_from", "valid_to", value_col)
    )


def extend_history(
    history: DataFrame,
    snapshot: DataFrame,
    published_at: datetime,
    key: str,
    value_col: str,
) -> DataFrame:
    """Apply a newer snapshot: close changed or deleted records and open new ones."""
    effective_at = lit(published_at)
    key_value = struct(key, value_col).alias("_pair")
    is_current = isnull("valid_to")
    merged = (
        history.filter(is_current)
        .select(key_value, "valid_from")
        .join(snapshot.select(key_value, lit(True).alias("_listed")), "_pair", "full")
        .select(
            "_pair.*",
            coalesce("valid_from", effective_at).alias("valid_from"),
            when(isnull("_listed"), effective_at).alias("valid_to"),
        )
    )
    return history.filter(~is_current).unionByName(merged)


def _from_micros(micros: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)


def _timestamp_array_literal(timestamps: Sequence[datetime]) -> Column:
    """Build a timestamp array from one literal, avoiding the cost of an expression per element."""
    timestamps_json = json.dumps([ts.isoformat() for ts in timestamps])
    return from_json(lit(timestamps_json), "array<string>").cast("array<timestamp>")
