"""Shuffle per-word data as compressed blocks, one per bucket, instead of as individual rows.

One row per word would make the shuffle many times larger than the corpus. Instead, each task packs
all of its data for a bucket into a single value, and each bucket reads its blocks as a stream.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length

from camtally.llm.tasks import Batches, map_partitions, map_slices
from camtally.session import get_shuffle_partitions

# Lets Spark remove an action's shuffle files when it ends, not at a later garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MAX_HOT_KEYS = 1_000_000
_SAMPLE_BYTES_PER_BUCKET = 64 << 10


def compress_array(values: np.ndarray) -> bytes:
    """Compress an array with zstd, byte-shuffling it first so numeric data compresses better."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def decompress_array(compressed: bytes, dtype) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.ravel().view(dtype)


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Batch consecutive items, emitting each batch once its total size reaches `limit`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def plan_buckets(
    texts: DataFrame, bytes_per_bucket: int, key_fn: Callable[[pa.Array], np.ndarray]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the bucket count, the sorted hot keys, and each hot key's estimated load in buckets.

    A key is hot if a sample shows it filling at least an eighth of a bucket. The plan only affects
    partitioning: an undetected hot key slows the job down but does not change the result.
    """
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    n_buckets = max(
        -(-total_bytes // bytes_per_bucket), get_shuffle_partitions(texts.sparkSession)
    )

    def count_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, counts = pc.value_counts(key_fn(batch["text"]).view(np.int64)).flatten()
        return pa.record_batch({"key": keys, "n": counts})

    sample = texts.sample(
        min(n_buckets * _SAMPLE_BYTES_PER_BUCKET / total_bytes, 1.0), seed=0
    )
    counts = map_slices(sample.select("text"), count_keys, "key long, n long")
    # The rollup's grand total row has a null key and sorts first.
    ranked = counts.rollup("key").agg(F.sum("n").alias("n")).orderBy(desc("n"), "key")
    top_keys = ranked.limit(min(8 * n_buckets, _MAX_HOT_KEYS) + 1).toArrow()
    keys = top_keys["key"][1:].to_numpy().view(np.uint64)
    key_counts = top_keys["n"].to_numpy()
    loads = key_counts[1:] * n_buckets / key_counts[:1].sum()
    hot_idx = np.flatnonzero(loads >= 1 / 8)
    hot_idx = hot_idx[np.argsort(keys[hot_idx])]
    return n_buckets, keys[hot_idx], loads[hot_idx]


def map_buckets(
    blocks: DataFrame,
    n_buckets: int,
    bucket_fn: Callable[[int, Iterator[dict]], Batches],
    schema: str,
    buckets_per_task: int = 8,
) -> DataFrame:
    """Call `bucket_fn` with each `bucket` id and an iterator over that bucket's rows."""
    n_partitions = max(
        get_shuffle_partitions(blocks.sparkSession), -(-n_buckets // buckets_per_task)
    )

    def process_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), 64)
            for row in batch.slice(start, 64).to_pylist()
        )
        for bucket, bucket_rows in groupby(rows, itemgetter("bucket")):
            yield from bucket_fn(bucket, bucket_rows)

    partitioned = blocks.repartitionById(min(n_partitions, n_buckets), col("bucket"))
    return map_partitions(
        partitioned.sortWithinPartitions("bucket"), process_partition, schema
    )
