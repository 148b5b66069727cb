"""Reporting commands that write their result to OUTPUT or show its first rows."""

import inspect
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from camtally.plans import dashboard
from camtally.queries.catalog import get_queries
from camtally.sources.dataset import DataFolder
from camtally.sources.files import Sink
from camtally.sources.tables import SnapshotTable


def list_queries():
    """List the built-in queries and their descriptions."""
    for name, query_fn in get_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    format: str = "parquet",
):
    """Run a built-in query on a data folder."""
    queries = get_queries()
    if name not in queries:
        raise SystemExit(f"Unknown query {name!r}; `list-queries` names them all")
    _write_or_show(queries[name](spark, data), output, format)


def drill_down(
    spark: SparkSession,
    data: str,
    group_by: list[str],
    location_ids: list[int] | None = None,
    items: list[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    output: str | None = None,
    format: str = "parquet",
):
    """Count unique detections per group, optionally filtered by location, item and time range."""
    tables = DataFolder(spark, data)
    counts_df = dashboard.drill_down(
        tables.detections(),
        tables.locations(),
        group_by,
        location_ids,
        items,
        start,
        end,
    )
    _write_or_show(counts_df, output, format)


def read_table(
    spark: SparkSession, table: str, output: str | None = None, format: str = "parquet"
):
    """Read the current snapshot of a table maintained by one of the jobs."""
    _write_or_show(SnapshotTable(spark, table).read(), output, format)


def _write_or_show(df: DataFrame, output: str | None, file_format: str) -> None:
    if output:
        Sink(output, file_format, mode="error").write(df)
    else:
        df.show(truncate=False)
