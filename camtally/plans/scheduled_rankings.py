"""Rankings maintained incrementally by scheduled runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from camtally.functions.clock import day_start_epoch
from camtally.functions.detections import event_date, has_valid_event_time
from camtally.model import DETECTED, DETECTION, ITEM, LOCATION, TOP_X
from camtally.operators.ranking import COUNT, count_rows, rank_top_items
from camtally.operators.totals import add_new_rows_to_totals
from camtally.plans.common import (
    deduplicate_deliveries,
    deduplicate_detections,
    deduplicate_and_filter,
)
from camtally.session import cached
from camtally.sources.files import validate_choice
from camtally.sources.tables import SnapshotTable


def write_daily_rankings(
    detections: DataFrame,
    path: str,
    start: date | None = None,
    end: date | None = None,
    mode: str = "append",
    top_x: int = TOP_X,
) -> SnapshotTable:
    """Write the daily top items per location from `start` (inclusive) to `end` (exclusive).

    `overwrite` replaces the whole history. `append` is idempotent: it skips unchanged date
    partitions, so an interrupted run can be retried. Partitions that changed because they were
    computed from incomplete data are replaced in the same write. This requires `start`, which
    declares the dates that `detections` fully covers; without it, a change raises `ValueError`.
    """
    mode = validate_choice(mode, ("overwrite", "append"), "save mode")
    history = SnapshotTable(detections.sparkSession, path, partition_by="event_date")
    if end:
        # Safe to filter first: deduplication keeps the earliest row, so later rows have no effect.
        detections = detections.filter(col(DETECTED) < day_start_epoch(end))
    if start:
        deduped = deduplicate_and_filter(
            detections,
            has_valid_event_time() & (col(DETECTED) >= day_start_epoch(start)),
        )
    else:
        deduped = deduplicate_detections(detections)
    rows = deduped.filter(has_valid_event_time()).select(event_date(), LOCATION, ITEM)
    counts = count_rows(rows, ["event_date", LOCATION, ITEM])
    ranked = rank_top_items(counts, ["event_date", LOCATION], ITEM, top_x)
    existing_dates = [
        day
        for day in history.dates()
        if (start or day) <= day and (not end or day < end)
    ]
    if mode == "overwrite":
        history.overwrite(ranked)
    elif not existing_dates:
        history.append(ranked)
    else:
        with cached(ranked):
            ranked_dates = history.partitions_of(ranked)
            existing = history.read(ranked_dates)
            diff = ranked.exceptAll(existing).union(existing.exceptAll(ranked))
            changed_dates = history.partitions_of(diff)
            if not start and (
                conflicting_dates := set(changed_dates) & set(existing_dates)
            ):
                raise ValueError(
                    f"The stored {min(conflicting_dates)} differs; give a start to replace it"
                )
            history.overwrite(
                ranked.filter(col("event_date").isin(changed_dates)), changed_dates
            )
    return history


class IncrementalRanking:
    """All-time item counts per location, updated incrementally from new deliveries."""

    def __init__(self, spark: SparkSession, folder: str, top_x: int = TOP_X):
        self.top_x = top_x
        self.counts = SnapshotTable(spark, f"{folder}/counts")
        self.added = SnapshotTable(spark, f"{folder}/added", partition_by="update_no")
        self.ranking = SnapshotTable(spark, f"{folder}/ranking")

    def start_from(self, archive: DataFrame) -> None:
        """Initialize the counts from the deduplicated archive, unless they already exist."""
        if not self.counts.exists:
            counts = count_rows(deduplicate_detections(archive), [LOCATION, ITEM])
            self.counts.overwrite(counts.withColumn("n_new", lit(0).cast("long")))

    def update(self, feed: DataFrame, archive: DataFrame) -> None:
        """Count deliveries whose id is not in the archive or a previous update, then rerank."""
        deliveries = deduplicate_deliveries(feed.filter(isnotnull(DETECTION)))
        add_new_rows_to_totals(
            totals=self.counts,
            ledger=self.added,
            candidates=deliveries.select(DETECTION, LOCATION, ITEM),
            counted_elsewhere=[archive],
            id_column=DETECTION,
            keys=[LOCATION, ITEM],
            as_change=_count_new_detections,
        )
        self.ranking.overwrite(
            rank_top_items(self.counts.read(), [LOCATION], ITEM, self.top_x)
        )


def _count_new_detections(rows: DataFrame) -> DataFrame:
    return count_rows(rows, [LOCATION, ITEM]).withColumn("n_new", col(COUNT))
