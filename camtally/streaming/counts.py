"""Streaming jobs that incrementally update count tables with each micro-batch."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, timestamp_seconds

from camtally.functions.clock import SECONDS_PER_HOUR, floor_to
from camtally.functions.detections import event_hour, ingest_hour, is_on_time
from camtally.model import (
    ALLOWED_LATENESS_S,
    ARRIVAL_ORDER,
    DETECTED,
    DETECTION,
    DUPLICATE_LIMIT_PERCENT,
    INGESTED,
    ITEM,
    LOCATION,
    NAME,
    TOP_X,
)
from camtally.operators.joins import prefilter_by_ids
from camtally.operators.ranking import COUNT, RANK, count_rows, rank_top_items
from camtally.plans.common import with_location_name
from camtally.plans.layers import DUPLICATE
from camtally.session import cached
from camtally.sources.tables import SnapshotTable
from camtally.streaming.job import Batch, StreamJob
from camtally.streaming.state import DuplicateFlagger


class _UniqueOnTimeCounts(StreamJob):
    """Base class for jobs that count the first on-time delivery of each detection.

    Subclasses list the input columns they need in `columns`.
    """

    columns: Sequence[str]
    partition_by: str | None = None

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_s: int = ALLOWED_LATENESS_S,
        horizon_s: int | None = None,
    ):
        super().__init__(spark, folder)
        self.allowed_s = allowed_s
        self.flags = DuplicateFlagger(self, {DUPLICATE: lit(True)}, horizon_s)
        self.counts = SnapshotTable(spark, f"{folder}/counts", self.partition_by)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        on_time_df = stream_df.filter(is_on_time(self.allowed_s))
        return self.flags.add_markers(
            on_time_df.select(DETECTION, *ARRIVAL_ORDER, *self.columns)
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        with self.flags.originals(batch_df, batch, DUPLICATE) as deduped_df:
            self.count(deduped_df, batch)

    @abstractmethod
    def count(self, df: DataFrame, batch: Batch) -> None:
        """Update the job's tables with the deduplicated detections of one micro-batch."""


class LocationCounts(_UniqueOnTimeCounts):
    """Maintain a running count of unique detections per location."""

    columns = (LOCATION, DETECTED)

    def count(self, df: DataFrame, batch: Batch) -> None:
        detected_at = timestamp_seconds(DETECTED).alias("last_detected_at")
        increments_df = df.select(LOCATION, _unit_count(COUNT), detected_at)
        batch.add_to_totals(
            self.counts, increments_df, [LOCATION], greatest=["last_detected_at"]
        )

    def read(self, locations: DataFrame) -> DataFrame:
        """Return the counts joined with the current location names."""
        enriched_df = with_location_name(self.counts.read(), locations)
        return enriched_df.select(LOCATION, NAME, COUNT, "last_detected_at")


class HourlyCounts(_UniqueOnTimeCounts):
    """Count detections by event hour, location and item.

    Each batch rewrites only the affected partitions. `partition_hours=1` suits a live stream;
    24 produces fewer files for a backfill whose batches span days. An existing table keeps the
    partition granularity it was created with.
    """

    columns = (LOCATION, ITEM, DETECTED)
    partition_by = "period_start"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_s: int = ALLOWED_LATENESS_S,
        horizon_s: int | None = None,
        partition_hours: int = 1,
    ):
        super().__init__(spark, folder, allowed_s, horizon_s)
        self.partition_hours = self.counts.notes.get("partition_hours", partition_hours)

    def count(self, df: DataFrame, batch: Batch) -> None:
        period = floor_to(col(DETECTED), self.partition_hours * SECONDS_PER_HOUR).alias(
            self.partition_by
        )
        keys = ["hour_start", LOCATION, ITEM, self.partition_by]
        metadata = {"partition_hours": self.partition_hours}
        with cached(
            count_rows(df, [event_hour(), LOCATION, ITEM, period])
        ) as increments_df:
            batch.add_to_totals(self.counts, increments_df, keys, notes=metadata)

    def read(self) -> DataFrame:
        return self.counts.read().drop(self.partition_by)


class TopItems(_UniqueOnTimeCounts):
    """Maintain the top items per location since the start of the stream.

    Counts are stored for all items so that any item can enter the ranking, but each batch only
    appends its increments. Counts never decrease, so the only ranking candidates are the previous
    top items and the items in the current batch.
    """

    columns = (LOCATION, ITEM)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: Callable[[], DataFrame],
        top_x: int = TOP_X,
        allowed_s: int = ALLOWED_LATENESS_S,
        horizon_s: int | None = None,
    ):
        super().__init__(spark, folder, allowed_s, horizon_s)
        self.locations = locations
        self.top_x = top_x
        self.ranking = SnapshotTable(spark, f"{folder}/ranking")

    def count(self, df: DataFrame, batch: Batch) -> None:
        keys = [LOCATION, ITEM]
        with cached(count_rows(df, keys)) as increments_df:
            batch.add_to_log(self.counts, increments_df, keys)
            log_df = prefilter_by_ids(self.counts.read(), increments_df, LOCATION)
            totals_df = log_df.groupBy(*keys).agg(F.sum(COUNT).alias(COUNT))
            candidates_df = totals_df.join(increments_df, keys, "left_semi")
            if self.ranking.exists:
                candidates_df = candidates_df.union(
                    self.ranking.read().select(*keys, COUNT)
                )
            latest_df = candidates_df.groupBy(*keys).agg(F.max(COUNT).alias(COUNT))
            ranked_df = rank_top_items(latest_df, [LOCATION], ITEM, self.top_x)
            enriched_df = with_location_name(ranked_df, self.locations())
            self.ranking.overwrite(
                enriched_df.select(LOCATION, NAME, RANK, ITEM, COUNT)
            )


class DuplicateRate(StreamJob):
    """Count deliveries and duplicates per ingestion hour."""

    def __init__(self, spark: SparkSession, folder: str, horizon_s: int | None = None):
        super().__init__(spark, folder)
        self.flags = DuplicateFlagger(self, {DUPLICATE: lit(True)}, horizon_s)
        self.metrics = SnapshotTable(spark, f"{folder}/metrics")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.flags.add_markers(stream_df.select(DETECTION, *ARRIVAL_ORDER))

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        duplicates = col(DUPLICATE).cast("long").alias("n_duplicates")
        with self.flags.resolved(batch_df, batch) as flagged_df:
            increments_df = flagged_df.select(
                ingest_hour(), _unit_count("n_deliveries"), duplicates
            )
            batch.add_to_totals(self.metrics, increments_df, ["hour_start"])

    def read(self, threshold_percent: int = DUPLICATE_LIMIT_PERCENT) -> DataFrame:
        """Return hourly duplicate rates, flagging hours at or above the threshold."""
        duplicates = col("n_duplicates")
        deliveries = col("n_deliveries")
        return self.metrics.read().select(
            "*",
            (duplicates / deliveries).alias("duplicate_rate"),
            (duplicates * 100 >= deliveries * threshold_percent).alias("over_limit"),
        )


class DeliveryTotals(StreamJob):
    """Maintain per-location audit totals over all deliveries, including late and invalid ones."""

    def __init__(self, spark: SparkSession, folder: str, horizon_s: int | None = None):
        super().__init__(spark, folder)
        self.flags = DuplicateFlagger(
            self, {DUPLICATE: isnotnull(DETECTION)}, horizon_s, [LOCATION]
        )
        self.totals = SnapshotTable(spark, f"{folder}/totals")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.flags.add_markers(
            stream_df.select(LOCATION, DETECTION, *ARRIVAL_ORDER)
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        is_first = (isnotnull(DETECTION) & ~col(DUPLICATE)).cast("long").alias(COUNT)
        ingested_at = col(INGESTED).alias("last_ingested_at")
        with self.flags.resolved(batch_df, batch) as flagged_df:
            increments_df = flagged_df.select(
                LOCATION, _unit_count("n_deliveries"), is_first, ingested_at
            )
            batch.add_to_totals(
                self.totals, increments_df, [LOCATION], greatest=["last_ingested_at"]
            )


def _unit_count(col_name: str) -> Column:
    return lit(1).cast("long").alias(col_name)
