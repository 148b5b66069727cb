"""Working space that every executor can reach, under `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from camtally.sources.storage import Storage


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which must be configured unless running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="camtally-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows` by writing them to the shared folder and reading them back.

    The copy survives executor loss, and Spark plans downstream queries using its actual size.
    """
    return _write_and_reload(rows, new_folder(rows.sparkSession, "step"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` whose output files are deleted on exit."""
    storage = Storage(spark, new_folder(spark, "scratch"))
    try:
        yield lambda rows: _write_and_reload(rows, storage.url(uuid.uuid4().hex))
    finally:
        storage.delete("")


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
