"""Incremental updates to stored aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from camtally.operators.joins import anti_join_history
from camtally.session import cached
from camtally.sources.tables import SnapshotMetadata, SnapshotTable


def upsert_totals(
    table: SnapshotTable,
    updates: DataFrame,
    keys: Sequence[str],
    max_cols: Sequence[str] = (),
    notes: SnapshotMetadata | None = None,
) -> None:
    """Upsert `updates` by `keys`, taking the maximum of `max_cols` and summing other columns.

    In a partitioned table, only the affected partitions are read and rewritten.
    """
    aggs = [
        (F.max if name in max_cols else F.sum)(name).alias(name)
        for name in updates.columns
        if name not in keys
    ]
    affected_partitions = None
    if table.exists:
        if table.partition_by:
            affected_partitions = table.partitions_of(updates)
        updates = updates.unionByName(table.read(affected_partitions))
    table.overwrite(updates.groupBy(*keys).agg(*aggs), affected_partitions, notes=notes)


def add_new_rows_to_totals(
    totals: SnapshotTable,
    ledger: SnapshotTable,
    candidates: DataFrame,
    counted_elsewhere: Sequence[DataFrame],
    id_column: str,
    keys: Sequence[str],
    as_change: Callable[[DataFrame], DataFrame],
) -> None:
    """Add the `candidates` (one row per id) that have not yet been counted to `totals`.

    New rows are appended to `ledger`, which is partitioned by batch id, and `totals` records the
    last applied batch in its metadata. Reruns are therefore idempotent, and if a run fails between
    the two writes, the next run completes it.
    """
    batch_col = ledger.partition_by
    batch_id = ledger.notes.get(batch_col, 0) + 1
    checkpoint = {batch_col: batch_id}

    def append_to_ledger(df: DataFrame) -> None:
        ledger.append(
            df.withColumn(batch_col, lit(batch_id)), notes=checkpoint, regroup=False
        )

    counted_dfs = (
        [*counted_elsewhere, ledger.read()] if ledger.exists else counted_elsewhere
    )
    if counted_dfs:
        counted_ids = reduce(
            DataFrame.union, (df.select(id_column) for df in counted_dfs)
        )
        with cached(candidates):
            append_to_ledger(anti_join_history(candidates, counted_ids, id_column))
    else:
        append_to_ledger(candidates)

    pending_batches = range(totals.notes.get(batch_col, 0) + 1, batch_id + 1)
    if ledger.folders(pending_batches) or not totals.exists:
        upsert_totals(
            totals, as_change(ledger.read(pending_batches)), keys, notes=checkpoint
        )
