"""Detection and salting of hot keys that would overload a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, pmod, spark_partition_id, xxhash64

from camtally.session import get_shuffle_partitions

# Keys with fewer rows than this are not worth salting.
HOT_KEY_ROWS = 10_000
_SAMPLE_FRACTION = 0.01


def hot_key_test(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys of `df`, or None if there are none.

    A key is hot if, in a sample, it fills over half of an average shuffle partition. There are
    therefore fewer than two per partition, regardless of input size. Callers use the predicate
    only to choose how rows are processed, so a missed key affects performance, not correctness.
    """
    # Hashes depend on the type, and the predicate may be applied to the other side of a join.
    schema = df.schema
    key_hash = xxhash64(*(col(key).try_cast(schema[key].dataType) for key in keys))
    top_n = 2 * get_shuffle_partitions(df.sparkSession)
    sample = df.select(key_hash.alias("key_hash")).sample(_SAMPLE_FRACTION, seed=0)
    # The rollup's grand total has a null hash and sorts first.
    counts = dict(
        sample.rollup("key_hash").count().orderBy(desc("count"), "key_hash").take(top_n)
    )
    threshold = max(counts.pop(None, 0) / top_n, HOT_KEY_ROWS * _SAMPLE_FRACTION)
    hot_hashes = [value for value, count in counts.items() if count > threshold]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def salt_buckets(spark: SparkSession) -> int:
    """Return a bucket count that spreads a salted key roughly evenly across shuffle partitions."""
    return 8 * get_shuffle_partitions(spark)


def salt(n_buckets: int, *columns: str) -> Column:
    """Compute a salt bucket from the row's values and its input partition id.

    The partition id spreads even identical rows, and unlike a random salt it stays the same
    when a task is retried.
    """
    return pmod(xxhash64(spark_partition_id(), *columns), lit(n_buckets)).cast("int")
