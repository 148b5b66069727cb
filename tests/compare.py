"""Test helpers for comparing Spark and DuckDB results, inspecting plans and injecting failures."""

import io
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest

from camtally.sources import tables


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _to_sorted_rows(_normalize_schema(run_sql(sql, data_dir)))


def collect_multiset(df, *columns) -> Counter:
    """Collect a DataFrame, or the given columns, as a multiset of row tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def stop_at(owner, method: str):
    """Simulate a killed job by patching a method to raise, and assert that the block fails."""
    with mock.patch.object(
        owner, method, side_effect=RuntimeError("stopped by the test")
    ):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def reset_written_files() -> None:
    """Clear this process's record of written files to simulate the next scheduled run."""
    tables._WRITTEN.clear()
    tables._REPLACED_AT.clear()


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    actual = _normalize_schema(df.toArrow())
    expected = _normalize_schema(run_sql(sql, data_dir))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _normalize_schema(table: pa.Table) -> pa.Table:
    """Drop nullability constraints and time zones from the schema. All timestamps are UTC."""
    naive_timestamp = pa.timestamp("us")
    types = [
        naive_timestamp if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return row tuples sorted by the non-float columns, which can be compared exactly."""
    sort_indices = [
        i
        for i, dtype in enumerate(table.schema.types)
        if not pa.types.is_floating(dtype)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return found == wanted
