"""Helpers for running NumPy and Arrow code in Spark tasks on size-limited batches of text."""

import ctypes
import io
import platform
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from camtally.sources.storage import Storage
from camtally.sources.workspace import new_folder

SLICE_BYTES = 2 << 20
_LIBRARY_ARCHIVE = "camtally.zip"

Batches = Iterable[pa.RecordBatch]


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions. Null text becomes empty."""
    text = coalesce(col("text").cast("string"), lit(""))
    return documents.select(col("doc_id").cast("long"), text.alias("text"))


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""
    ship_library(df.sparkSession)

    def run(batches: Batches) -> Batches:
        _share_allocator()
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(run, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema,
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to batches containing about `max_bytes` of `column`."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, column, max_bytes)), schema
    )


def make_sliced_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of its arguments.

    The first argument must be text. Columns not passed to the UDF stay in the JVM.
    """
    ship_library(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        _share_allocator()
        batch = pa.record_batch(list(columns), [str(i) for i in range(len(columns))])
        return pa.concat_arrays(
            [func(*chunk.columns) for chunk in slice_batches([batch], "0")]
        )

    return arrow_udf(apply, return_type)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], pa.Table], schema
) -> DataFrame:
    """Apply `func` to each group as one Arrow table. The caller must bound the group size."""
    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def slice_batches(
    batches: Batches, column: str = "text", max_bytes: int = SLICE_BYTES
) -> Batches:
    """Slice batches evenly on row boundaries, to at most `max_bytes` of `column` plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in split_balanced_ranges(sizes, max_bytes):
            yield batch.slice(start, stop - start)


def split_balanced_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return index ranges of similar total size, each exceeding `limit` by at most one entry."""
    cumulative_sizes = np.cumsum(sizes + 1, dtype=np.int64)
    total = int(cumulative_sizes[-1]) if len(cumulative_sizes) else 0
    split_points = np.linspace(0, total, -(-total // limit) + 1)
    return pairwise(
        np.unique(
            np.searchsorted(cumulative_sizes, split_points, side="right")
        ).tolist()
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Both sides buffer a whole batch off-heap, although only one slice is processed at a time.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(conf_key, spark.conf.get(conf_key, None) or str(SLICE_BYTES))


def _share_allocator() -> None:
    """Let Arrow and NumPy reuse each other's freed buffers. With two pools, peak usage adds up."""
    pa.set_memory_pool(pa.system_memory_pool())


def _release_memory() -> None:
    """Return freed memory to the OS, since the Python worker is reused by other operators."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed."""
    package_dir = Path(__file__).parents[1]
    is_shipped = any(
        url.endswith(_LIBRARY_ARCHIVE) for url in spark.sparkContext.listFiles
    )
    if is_shipped or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    storage = Storage(spark, new_folder(spark, "library"))
    storage.create(_LIBRARY_ARCHIVE, buffer.getvalue())
    spark.sparkContext.addPyFile(storage.url(_LIBRARY_ARCHIVE))
