from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from camtally.operators.compaction import compact
from camtally.operators.totals import upsert_totals
from camtally.session import configured
from camtally.sources.tables import SnapshotTable, WriteConflictError
from camtally.streaming import job
from tests.compare import collect_multiset, reset_written_files, stop_at


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "day int, n long")


@pytest.fixture
def reopen(spark, folder):
    return lambda: SnapshotTable(spark, folder, partition_by="day")


def test_table_exists_after_first_commit_even_if_empty(rows, reopen):
    with pytest.raises(FileNotFoundError):
        reopen().read()
    reopen().append(rows())
    assert reopen().read().dtypes == rows().dtypes and reopen().read().isEmpty()


def test_writes_modify_only_affected_partitions(rows, reopen):
    table = reopen()
    table.overwrite(rows((1, 10), (2, 20), (3, 30)))
    unchanged_folders = table.folders([1])
    table.overwrite(rows((2, 21)), partitions=[2])
    table.append(rows((2, 22), (4, 40)))
    table.drop([3])
    assert set(collect_multiset(reopen().read())) == {
        (1, 10),
        (2, 21),
        (2, 22),
        (4, 40),
    }
    assert reopen().folders([1]) == unchanged_folders


def test_skewed_partition_is_written_by_multiple_tasks(spark, reopen, folder):
    skewed_df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "int(IF(id % 3 = 0, 0, id % 100)) AS day", "xxhash64(id) AS n"
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        reopen().overwrite(skewed_df)
    assert len(list(Path(folder).glob("*/day=0/*.parquet"))) >= 4
    assert reopen().read().count() == 300_000


def test_reader_has_snapshot_isolation(rows, reopen):
    writer = reopen()
    writer.overwrite(rows((1, 10)))
    snapshot_df = reopen().read()
    writer.overwrite(rows((2, 20)))
    assert collect_multiset(snapshot_df) == {(1, 10): 1}


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, rows, reopen):
    table = reopen()
    table.overwrite(rows((1, 10)), notes={"mark": 1})
    table.draft(rows((2, 20)))
    error_col = raise_error("lost").cast("long")
    failing_df = spark.range(4).select(lit(3).alias("day"), error_col.alias("n"))
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df, notes={"mark": 2})
    assert collect_multiset(reopen().read()) == {(1, 10): 1} and reopen().notes == {
        "mark": 1
    }


def test_concurrent_writes_to_disjoint_partitions_are_preserved(rows, reopen):
    reopen().overwrite(rows((1, 10)))
    appender, purger = reopen(), reopen()
    appender.append(rows((2, 20)), notes={"batch": 1})
    purger.drop([1])
    appender.append(rows((3, 30)), notes={"batch": 2})
    assert set(collect_multiset(reopen().read())) == {(2, 20), (3, 30)}


def test_overlapping_concurrent_writes_raise_conflict(rows, reopen):
    reopen().overwrite(rows((1, 10)))
    first_writer, second_writer = reopen(), reopen()
    first_writer.overwrite(rows((1, 11)), notes={"batch": 1})
    with pytest.raises(WriteConflictError):
        second_writer.overwrite(rows((1, 12)))
    with pytest.raises(WriteConflictError):
        second_writer.append(rows((1, 11)), notes={"batch": 1})


def test_vacuum_deletes_only_files_from_current_run(rows, reopen, folder):
    reopen().overwrite(rows((1, 10)))
    reset_written_files()
    table = reopen()
    table.append(rows((2, 20)))
    (previous_run_folder,), (current_run_folder,) = table.folders([1]), table.folders(
        [2]
    )
    table.drop([1, 2])
    assert Path(folder, current_run_folder).exists()
    table.vacuum()
    assert (
        Path(folder, previous_run_folder).exists()
        and not Path(folder, current_run_folder).exists()
    )
    assert table.unused_folders() == [f"{folder}/{previous_run_folder}"]


def test_compaction_preserves_rows_and_metadata(rows, reopen):
    table = reopen()
    for batch_id in range(3):
        table.append(rows((1, batch_id), (10 + batch_id, 0)), notes={"batch": batch_id})
    expected_rows = collect_multiset(table.read())
    assert compact(reopen()) == ["1"]
    assert len(reopen().folders([1])) == 1
    assert collect_multiset(reopen().read()) == expected_rows and reopen().notes == {
        "batch": 2
    }


def test_compaction_merges_unpartitioned_table(spark, rows, folder):
    table = SnapshotTable(spark, folder)
    for day in range(3):
        table.append(rows((day, 0)))
    compact(table)
    (compacted_folder,) = table.folders()
    assert len(list(Path(folder, compacted_folder).glob("*.parquet"))) == 1
    assert collect_multiset(table.read()) == {(day, 0): 1 for day in range(3)}


def test_compaction_skips_large_files_and_writes_disjoint_ranges(spark, folder):
    def create_hashed_df(start, n_rows):
        ids_df = spark.range(start, start + n_rows, numPartitions=1)
        return ids_df.selectExpr("1 AS day", "xxhash64(id) AS n")

    table = SnapshotTable(spark, folder, "day", cluster_by=["n"])
    table.append(
        create_hashed_df(0, 20_000).union(create_hashed_df(20_000, 10).repartition(2)),
        regroup=False,
    )
    table.append(create_hashed_df(30_000, 45_000).repartition(15), regroup=False)
    largest_file = max(table.files(), key=table.files().get)
    snapshot_df = table.read()
    with stop_at(table, "publish"):
        compact(table, 100_000)

    assert compact(table, 100_000) == ["1"] and compact(table, 100_000) == []
    assert collect_multiset(table.read()) == collect_multiset(snapshot_df)
    table.vacuum()
    compacted_files = table.files().keys() - {largest_file}
    values_per_file = [
        pq.read_table(f"{folder}/{name}")["n"].to_pylist() for name in compacted_files
    ]
    assert len(values_per_file) == 3 and all(
        a[-1] < b[0] for a, b in pairwise(sorted(values_per_file))
    )
    assert Path(folder, largest_file).exists() and len(table.unused_folders()) == 1


@pytest.mark.parametrize("cluster_by", [[], ["n"]])
def test_compaction_uses_one_task_per_date_partition(spark, folder, cluster_by):
    table = SnapshotTable(spark, folder, "day", cluster_by)
    ids_df = spark.range(90, numPartitions=2)
    input_df = ids_df.selectExpr(
        "date_add(DATE'2025-04-01', int(id % 9)) AS day", "id AS n"
    )
    table.append(input_df, regroup=False)
    compact(table)
    task_ids = sorted(int(Path(file).name.split("-")[1]) for file in table.files())
    assert task_ids == list(range(9)) and collect_multiset(
        table.read()
    ) == collect_multiset(input_df)


def test_small_batches_are_compacted_periodically(rows, reopen, monkeypatch):
    monkeypatch.setattr(job, "MERGE_EVERY", 4)
    folder_counts = []
    for batch_id in range(11):
        job.Batch("stream", batch_id).append(reopen(), rows((1, batch_id)).coalesce(1))
        folder_counts.append(len(reopen().folders()))
    assert max(folder_counts) == 3 and collect_multiset(reopen().read()) == {
        (1, n): 1 for n in range(11)
    }


def test_totals_are_upserted_by_partition(rows, reopen):
    table = reopen()
    upsert_totals(table, rows((1, 10), (2, 20)), ["day"])
    unchanged_folders = table.folders([1])
    upsert_totals(table, rows((2, 1), (3, 3)), ["day"])
    assert set(collect_multiset(table.read())) == {(1, 10), (2, 21), (3, 3)}
    assert table.folders([1]) == unchanged_folders
