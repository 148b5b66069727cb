"""Backfill the live processed and enriched tables from the raw table after a logic change."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, lit, timestamp_seconds

from camtally.functions.clock import SECONDS_PER_DAY, day_start_epoch
from camtally.functions.detections import is_valid
from camtally.model import DELIVERY, DETECTION, INGESTED
from camtally.operators.joins import prefilter_by_ids
from camtally.plans.common import with_location_name
from camtally.plans.layers import (
    DUPLICATE,
    Layers,
    select_enriched_columns,
    flag_redeliveries,
    normalize_labels,
    select_processed_columns,
)
from camtally.plans.retention import TieredTable
from camtally.session import run_concurrently
from camtally.sources.tables import SnapshotTable
from camtally.sources.workspace import scratch_tables

_PREVIOUS_FLAG = "flag_before"


def accept_late_and_normalize(raw: DataFrame) -> DataFrame:
    """Keep all valid rows regardless of lateness and normalize their labels, for use in a replay."""
    return normalize_labels(raw.filter(is_valid()))


def replay_layers(
    layers: Layers,
    locations: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    start_date: date = date.min,
    end_date: date = date.max,
) -> None:
    """Reprocess raw rows ingested from `start_date` through `end_date`, replacing their output.

    `transform` maps raw rows to the rows to store in the processed table. Their location names and
    duplicate flags are recomputed, and they are removed from the late and dead-letter tables. Only
    event-date partitions with a replayed row or a changed flag are rewritten. Dates purged from the
    raw table are skipped, and rows in cold storage are left unchanged.

    Each table commits atomically, the processed table last, so an interrupted replay is safe to rerun.
    """
    ingest_dates = [day for day in layers.raw.dates() if start_date <= day <= end_date]
    if not ingest_dates:
        return
    start_ts = timestamp_seconds(lit(day_start_epoch(ingest_dates[0])))
    end_ts = timestamp_seconds(lit(day_start_epoch(ingest_dates[-1]) + SECONDS_PER_DAY))
    is_replayed = (col(INGESTED) >= start_ts) & (col(INGESTED) < end_ts)
    tiers = TieredTable(layers.processed)
    stale = layers.processed.read().filter(is_replayed)

    with scratch_tables(layers.raw.spark) as write_scratch:
        accepted = transform(layers.raw.read(ingest_dates))
        if tiers.cold.exists:
            accepted = accepted.join(
                tiers.cold.read().filter(is_replayed), DELIVERY, "left_anti"
            )
        accepted = write_scratch(
            select_processed_columns(with_location_name(accepted, locations))
        )
        affected_ids = accepted.select(DETECTION).union(stale.select(DETECTION))
        related = prefilter_by_ids(
            tiers.read().filter(~is_replayed), affected_ids, DETECTION
        )
        changed = _recompute_duplicate_flags(accepted, related)
        if tiers.cold.exists:
            changed = changed.join(tiers.cold.read(), DELIVERY, "left_anti")
        changed = write_scratch(changed)

        event_dates = layers.processed.partitions_of(changed.unionByName(stale))
        replay_metadata = layers.next_replay()

        def rewrite_partitions(table: SnapshotTable, updates: DataFrame) -> None:
            not_replayed = table.read(event_dates).filter(~is_replayed)
            unchanged = not_replayed.join(changed, DELIVERY, "left_anti").select(
                *not_replayed.columns
            )
            table.overwrite(
                unchanged.unionByName(updates), event_dates, notes=replay_metadata
            )

        def remove_accepted_rows(table: SnapshotTable) -> None:
            quarantined = table.read(ingest_dates)
            remaining = quarantined.join(accepted, DELIVERY, "left_anti")
            table.overwrite(remaining.select(*quarantined.columns), ingest_dates)

        deduplicated = select_enriched_columns(
            changed.filter(~col(DUPLICATE)), refresh_no=None
        )
        quarantine_tables = [
            table
            for table in (layers.late, layers.dead_letters)
            if table.folders(ingest_dates)
        ]
        run_concurrently(
            layers.raw.spark,
            partial(rewrite_partitions, layers.enriched, deduplicated),
            *(partial(remove_accepted_rows, table) for table in quarantine_tables),
        )
        rewrite_partitions(layers.processed, changed)


def _recompute_duplicate_flags(accepted: DataFrame, related: DataFrame) -> DataFrame:
    """Return the accepted rows with duplicate flags, plus any related rows whose flag changed."""
    related = related.withColumn(_PREVIOUS_FLAG, col(DUPLICATE))
    flagged = flag_redeliveries(related.unionByName(accepted, allowMissingColumns=True))
    return flagged.filter(~equal_null(_PREVIOUS_FLAG, DUPLICATE)).drop(_PREVIOUS_FLAG)
