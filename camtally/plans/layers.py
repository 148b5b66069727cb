"""The raw, processed and enriched tables, and the batch jobs that load and backfill them.

raw        all deliveries as received, duplicates flagged; partitioned by ingestion date
processed  valid deliveries with location names, duplicates flagged; partitioned by event date
           and clustered by location
enriched   valid, unique detections with location names for the dashboard; partitioned by event date
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, xxhash64

from camtally.functions.detections import (
    event_date,
    ingest_date,
    invalid_reason,
    is_late,
    is_on_time,
    is_valid,
    normalize_label,
)
from camtally.model import (
    ALLOWED_LATENESS_S,
    ARRIVAL_ORDER,
    BATCH_MARKER_PREFIX,
    DELIVERY,
    DETECTION,
    DETECTION_FIELDS,
    FEED_SCHEMA,
    INGESTED,
    ITEM,
    LOCATION,
    NAME,
)
from camtally.operators.dedup import flag_first
from camtally.operators.joins import prefilter_by_ids, anti_join_history
from camtally.plans.common import deduplicate_valid_deliveries, with_location_name
from camtally.session import cached, run_concurrently
from camtally.sources.decoding import REASON
from camtally.sources.tables import SnapshotMetadata, SnapshotTable

DUPLICATE = "is_duplicate"
REFRESH = "refresh_no"

_REPLAY = "replay_no"
_FILE = "_file"


class Layers:
    """The layered tables under one folder. Batch and streaming jobs write the same columns."""

    def __init__(self, spark: SparkSession, folder: str):
        self.raw = SnapshotTable(spark, f"{folder}/raw", "ingest_date")
        self.processed = SnapshotTable(
            spark, f"{folder}/processed", "event_date", cluster_by=[LOCATION, DELIVERY]
        )
        self.enriched = SnapshotTable(spark, f"{folder}/enriched", "event_date")
        self.dead_letters = SnapshotTable(
            spark, f"{folder}/dead_letters", "ingest_date"
        )
        self.late = SnapshotTable(spark, f"{folder}/late", "ingest_date")

    def tables(self) -> dict[str, SnapshotTable]:
        return {
            "raw": self.raw,
            "processed": self.processed,
            "enriched": self.enriched,
            "dead_letter": self.dead_letters,
            "late": self.late,
        }

    def align(self) -> None:
        """Pin the three layers to the snapshots of their latest common batch and replay."""
        layers = [
            table.refresh() for table in (self.raw, self.processed, self.enriched)
        ]
        batch_keys = {
            key
            for table in layers
            for key in table.notes
            if key.startswith(BATCH_MARKER_PREFIX)
        }
        for key, tables in (
            *((key, layers) for key in batch_keys),
            (_REPLAY, layers[1:]),
        ):
            latest_common = min(table.notes.get(key, -1) for table in tables)
            for table in tables:
                while table.notes.get(key, -1) > latest_common:
                    table.step_back()

    def next_replay(self) -> SnapshotMetadata:
        """Return the metadata `align` uses to check whether a table committed the next replay."""
        return {_REPLAY: self.processed.notes.get(_REPLAY, 0) + 1}

    def set_aside(
        self,
        deliveries: DataFrame,
        allowed_lateness_s: int,
        extra_columns: Sequence[str] = (),
    ) -> dict[SnapshotTable, DataFrame]:
        """Return late deliveries and invalid deliveries (with a reason), keyed by target table."""
        rows = deliveries.select(*FEED_SCHEMA.names, *extra_columns, ingest_date())
        reason = (
            coalesce(REASON, invalid_reason())
            if REASON in extra_columns
            else invalid_reason()
        )
        return {
            self.late: rows.filter(is_late(allowed_lateness_s)).drop(*extra_columns),
            self.dead_letters: rows.filter(~is_valid()).withColumn(REASON, reason),
        }

    def load(
        self,
        feed: DataFrame,
        locations: DataFrame,
        allowed_lateness_s: int = ALLOWED_LATENESS_S,
    ) -> Layers:
        """Rebuild all five tables in one batch, matching the output of the streaming job."""

        def build_derived_layers() -> None:
            self.backfill_processed(
                feed.filter(is_on_time(allowed_lateness_s)), locations
            )
            deduped = self.processed.read().filter(~col(DUPLICATE))
            self.enriched.overwrite(
                select_enriched_columns(deduped, refresh_no=1), regroup=False
            )

        side_output_writes = (
            partial(t.overwrite, rows)
            for t, rows in self.set_aside(feed, allowed_lateness_s).items()
        )
        run_concurrently(
            feed.sparkSession,
            build_derived_layers,
            partial(self.backfill_raw, feed),
            *side_output_writes,
        )
        return self

    def backfill_raw(self, feed: DataFrame) -> SnapshotTable:
        """Rebuild the raw table from all deliveries."""
        self.raw.overwrite(select_raw_columns(flag_redeliveries(feed)))
        return self.raw

    def backfill_processed(
        self, feed: DataFrame, locations: DataFrame
    ) -> SnapshotTable:
        """Rebuild the processed table from all valid deliveries, including late ones."""
        with_names = with_location_name(
            flag_redeliveries(feed.filter(is_valid())), locations
        )
        self.processed.overwrite(select_processed_columns(with_names))
        return self.processed

    def refresh_enriched(
        self, feed: DataFrame, locations: DataFrame, up_to: datetime
    ) -> None:
        """Incrementally refresh the enriched table to match a full rebuild as of `up_to`.

        Fully processed files are recorded in the table metadata and skipped on later runs. A row
        is therefore picked up even if it lands after rows with the same or a later ingestion time.
        Only date partitions that gain or lose a row are updated, in one atomic commit.
        """
        table = self.enriched
        metadata = self.enriched.notes
        processed_files = metadata.get("files_read", [])
        is_processed = expr(
            f"{_FILE} IN ({', '.join(map(str, processed_files)) or 'NULL'})"
        )
        pending = _with_file_hash(feed).filter(~is_processed.eqNullSafe(True))
        latest_by_file = (
            pending.groupBy(_FILE).agg(F.max(INGESTED).alias(INGESTED)).dropna()
        )
        newly_processed_files = [
            row[0] for row in latest_by_file.filter(col(INGESTED) <= up_to).collect()
        ]
        refresh_no = metadata.get(REFRESH, 0) + 1
        metadata = {
            "files_read": processed_files + newly_processed_files,
            "read_up_to": up_to.isoformat(),
        }
        metadata[REFRESH] = refresh_no

        deduped = deduplicate_valid_deliveries(pending.filter(col(INGESTED) <= up_to))
        rows = select_enriched_columns(
            with_location_name(deduped, locations), refresh_no
        )
        if not table.folders():
            table.append(rows, notes=metadata)
            return
        with cached(rows), cached(self._improvements(rows)) as upserts:
            superseded = upserts.filter("stored IS NOT NULL").select(
                DETECTION, "stored.event_date"
            )
            dates = table.partitions_of(superseded)
            unchanged = table.read(dates).join(superseded, DETECTION, "left_anti")
            table.overwrite(
                upserts.select(*rows.columns).unionByName(unchanged),
                dates,
                notes=metadata,
            )

    def _improvements(self, rows: DataFrame) -> DataFrame:
        """Return rows to upsert: new ids, or deliveries earlier than the enriched row (`stored`)."""
        existing = prefilter_by_ids(self.enriched.read(), rows, DETECTION)
        arrival = struct(*ARRIVAL_ORDER, "event_date")
        joined = rows.join(
            existing.select(DETECTION, arrival.alias("stored")), DETECTION, "left"
        )
        return joined.filter(isnull("stored") | (arrival < col("stored")))


def replay_raw(
    raw: SnapshotTable,
    path: str,
    logic: Callable[[DataFrame], DataFrame],
    first: date = date.min,
    last: date = date.max,
) -> SnapshotTable:
    """Recompute unique detections from the raw rows ingested from `first` through `last`.

    The derived table at `path` is partitioned like the raw table, so a replay overwrites whole
    date partitions. Ids already in other partitions are skipped. That check reads the derived
    table, and dates purged from the raw table are not touched, so replay is safe under retention.
    """
    derived = SnapshotTable(raw.spark, path, partition_by="ingest_date")
    dates = [day for day in raw.dates() if first <= day <= last]
    deduped = deduplicate_valid_deliveries(raw.read(dates)).select(
        *DETECTION_FIELDS, "ingest_date"
    )
    other_dates = [day for day in derived.dates() if day not in dates]
    if not other_dates:
        derived.overwrite(logic(deduped))
        return derived
    with cached(deduped):
        derived.overwrite(
            logic(anti_join_history(deduped, derived.read(other_dates), DETECTION)),
            dates,
        )
    return derived


def normalize_labels(rows: DataFrame) -> DataFrame:
    """Trim item labels and normalize their ASCII case, for use as a replay transform."""
    return rows.withColumn(ITEM, normalize_label(col(ITEM)))


def flag_redeliveries(feed: DataFrame) -> DataFrame:
    """Add `is_duplicate`: whether a row with the same detection id arrived earlier."""
    flagged = flag_first(feed, [DETECTION], ARRIVAL_ORDER, DUPLICATE)
    return flagged.withColumn(DUPLICATE, ~col(DUPLICATE))


def select_raw_columns(df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    return df.select(*FEED_SCHEMA.names, *extra_columns, DUPLICATE, ingest_date())


def select_processed_columns(df: DataFrame) -> DataFrame:
    return df.select(
        DELIVERY, *DETECTION_FIELDS, NAME, INGESTED, DUPLICATE, event_date()
    )


def select_enriched_columns(df: DataFrame, refresh_no: int | None) -> DataFrame:
    """Select enriched columns; `refresh_no` identifies the refresh or batch (None for a replay)."""
    refresh_column = lit(refresh_no).cast("int").alias(REFRESH)
    return df.select(
        DELIVERY, *DETECTION_FIELDS, NAME, INGESTED, event_date(), refresh_column
    )


def _with_file_hash(feed: DataFrame) -> DataFrame:
    """Add a hash of the source file's path, size and modification time; null for non-file sources.

    Spark uses filters on this column for file pruning, so excluded files are never opened.
    """
    metadata_columns = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    try:
        return feed.withColumn(_FILE, xxhash64(*metadata_columns))
    except AnalysisException:
        return feed.withColumn(_FILE, lit(None).cast("long"))
