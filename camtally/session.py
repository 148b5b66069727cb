"""Helpers for creating a Spark session and running independent actions concurrently."""

from __future__ import annotations

import getpass
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Unlike Spark's default INT96, this type has statistics for data skipping and is fast to write.
PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

DEFAULT_SETTINGS = {
    **PARQUET_TIMESTAMP_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The three-layer stream overflows the default codegen cache and would recompile every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def create_session(
    app_name: str | None = None, settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a Spark session. The default app name includes the user and start time."""
    name = app_name or f"camtally-{getpass.getuser()}-{datetime.now(UTC):%Y%m%dT%H%M%S}"
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which serves as a proxy for cluster size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_small_shuffle_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for small shuffles, capping partitions at the default parallelism."""
    num_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the context. Blocks are recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> None:
    """Force evaluation with a no-op write, to populate a cache or advance streaming state."""
    rows.write.format("noop").mode("append").save()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently; wait for all before raising the first error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
