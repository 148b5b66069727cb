"""Append-only streaming jobs for messages, deduplicated detections and the layered tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from camtally.functions.detections import ingest_date, is_late, is_on_time
from camtally.model import (
    ALLOWED_LATENESS_S,
    ARRIVAL_ORDER,
    DELIVERY,
    DETECTION,
    DETECTION_FIELDS,
    DETECTION_SCHEMA,
    INGESTED,
    MESSAGE,
    NAME,
    PUBLISHED,
    VERSION,
)
from camtally.operators.dedup import keep_first
from camtally.operators.joins import anti_join_history
from camtally.operators.versions import (
    get_time_range,
    get_version_timestamps,
    get_effective_versions,
)
from camtally.plans.common import with_location_name
from camtally.plans.layers import (
    DUPLICATE,
    Layers,
    select_enriched_columns,
    select_processed_columns,
    select_raw_columns,
)
from camtally.plans.locations import with_name_as_of
from camtally.plans.messages import MessageTables
from camtally.session import cached, materialize
from camtally.sources.decoding import REASON, decode_json
from camtally.sources.tables import SnapshotTable
from camtally.streaming.job import Batch, StreamJob
from camtally.streaming.state import DuplicateFlagger

_DUPLICATES_ON_TIME_ROW = "repeats_on_time_row"


class MessageIngest(StreamJob):
    """Decode bus messages and write each exactly once to the landing or dead-letter table.

    Messages are deduplicated against those tables, so the stream is stateless and IDs never expire.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.tables = MessageTables(spark, folder)

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        with (
            cached(keep_first(batch_df, [MESSAGE], ())) as deduped_df,
            cached(
                decode_json(self.tables.unseen(deduped_df), "payload", DETECTION_SCHEMA)
            ) as decoded_df,
        ):
            materialize(decoded_df)
            batch.append_all(self.tables.route(decoded_df))


class UniqueDetectionStream(StreamJob):
    """Deduplicate and append detections that arrive within the allowed lateness."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_s: int = ALLOWED_LATENESS_S,
        horizon_s: int | None = None,
    ):
        super().__init__(spark, folder)
        self._is_on_time = is_on_time(allowed_s)
        self._is_late = is_late(allowed_s)
        self.flags = DuplicateFlagger(self, {DUPLICATE: self._is_on_time}, horizon_s)
        self.detections = SnapshotTable(spark, f"{folder}/detections", "ingest_date")

    @property
    def n_dropped_late(self) -> int:
        """Cumulative number of valid rows dropped as late, persisted across restarts."""
        return self.detections.notes.get("n_dropped_late", 0)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.flags.add_markers(
            stream_df.select(*DETECTION_FIELDS, *ARRIVAL_ORDER)
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        with self.flags.resolved(batch_df, batch) as flagged_df:
            deduped_df = flagged_df.filter(self._is_on_time & ~col(DUPLICATE))
            metadata = {
                "n_dropped_late": self.n_dropped_late
                + batch_df.filter(self._is_late).count()
            }
            columns = *DETECTION_FIELDS, INGESTED, ingest_date()
            batch.append(self.detections, deduped_df.select(*columns), metadata)


class VersionedLookupEnrichment(StreamJob):
    """Enrich each delivery with its location name as of ingestion time.

    `versions` is called for every batch, so new lookup versions are picked up without a restart.
    Only versions that overlap the batch's time range are joined, regardless of how many exist.
    """

    def __init__(
        self, spark: SparkSession, folder: str, versions: Callable[[], DataFrame]
    ):
        super().__init__(spark, folder)
        self.versions = versions
        self.named = SnapshotTable(spark, f"{folder}/named", "ingest_date")

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        versions_df = self.versions()
        with cached(batch_df):
            version_times = get_effective_versions(
                get_version_timestamps(versions_df, VERSION),
                *get_time_range(batch_df, INGESTED),
            )
            enriched_df = with_name_as_of(
                batch_df, versions_df, version_times, col(INGESTED)
            )
            batch.append(self.named, enriched_df.select("*", ingest_date()))


class RawLanding(StreamJob):
    """Append every delivery to the raw table, flagging duplicates instead of dropping them."""

    def __init__(self, spark: SparkSession, folder: str, horizon_s: int | None = None):
        super().__init__(spark, folder)
        self.flags = DuplicateFlagger(self, {DUPLICATE: lit(True)}, horizon_s)
        self.raw = Layers(spark, folder).raw

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.flags.add_markers(stream_df)

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        with self.flags.resolved(batch_df, batch) as flagged_df:
            batch.append(self.raw, select_raw_columns(flagged_df))


class ThreeLayerJob(StreamJob):
    """End-to-end streaming job that populates the raw, processed and enriched tables.

    Every delivery goes to the raw table and to exactly one of processed (on time), late and dead
    letters (invalid). The first on-time delivery of each detection goes to the enriched table.
    `locations` is called for every batch, so lookup changes are picked up without a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: Callable[[], DataFrame],
        allowed_s: int = ALLOWED_LATENESS_S,
        horizon_s: int | None = None,
    ):
        super().__init__(spark, folder)
        self.locations = locations
        self.layers = Layers(spark, folder)
        self.allowed_s = allowed_s
        scopes = {DUPLICATE: lit(True), _DUPLICATES_ON_TIME_ROW: is_on_time(allowed_s)}
        self.flags = DuplicateFlagger(self, scopes, horizon_s)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.flags.add_markers(stream_df)

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        with self.flags.resolved(batch_df, batch) as flagged_df:
            batch.append_all(self._route(flagged_df, batch))

    def _route(
        self, flagged_df: DataFrame, batch: Batch, extra: Sequence[str] = ()
    ) -> dict[SnapshotTable, DataFrame]:
        on_time_df = with_location_name(
            flagged_df.filter(is_on_time(self.allowed_s)), self.locations()
        )
        on_time_df = on_time_df.withColumn(DUPLICATE, col(_DUPLICATES_ON_TIME_ROW))
        return {
            self.layers.raw: select_raw_columns(flagged_df, extra),
            self.layers.processed: select_processed_columns(on_time_df),
            self.layers.enriched: select_enriched_columns(
                on_time_df.filter(~col(DUPLICATE)), batch.number + 1
            ),
            **self.layers.set_aside(flagged_df, self.allowed_s, extra),
        }


class ThreeLayerMessageJob(ThreeLayerJob):
    """Three-layer job that decodes raw messages and stores each exactly once.

    The message ID becomes `delivery_id` and the publish time becomes the ingestion time, so
    redeliveries are classified consistently. Raw and dead-letter rows retain the payload.
    """

    @cached_property
    def seen(self) -> SnapshotTable:
        """Table of all message IDs, partitioned by date and kept when the raw table is purged."""
        return SnapshotTable(self.spark, f"{self.folder}/seen", "ingest_date")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        decoded_df = decode_json(stream_df, "payload", DETECTION_SCHEMA)
        deliveries_df = decoded_df.withColumn(INGESTED, col(PUBLISHED))
        return super().transform(deliveries_df.withColumnRenamed(MESSAGE, DELIVERY))

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        with self.flags.resolved(batch_df, batch) as flagged_df, ExitStack() as stack:
            # A message that failed to decode has no detection ID, so it cannot be a duplicate.
            flagged_df = flagged_df.withColumn(
                DUPLICATE, col(DUPLICATE) & isnotnull(DETECTION)
            )
            new_df = stack.enter_context(cached(keep_first(flagged_df, [DELIVERY], ())))
            dates = self.seen.partitions_of(new_df.select(ingest_date()))
            if self.seen.folders(dates):
                new_df = stack.enter_context(
                    cached(anti_join_history(new_df, self.seen.read(dates), DELIVERY))
                )
                materialize(new_df)
            batch.append_all(self._route(new_df, batch, extra=["payload", REASON]))
            # Record the IDs last so that a retried batch still treats its messages as new.
            batch.append(self.seen, new_df.select(DELIVERY, ingest_date()))

    def outcomes(self) -> DataFrame:
        """Return each message's outcome: `unique`, `duplicate`, `late` or `dead_letter`."""
        layers = self.layers
        message_id = col(DELIVERY).alias(MESSAGE)
        sources_by_outcome = {
            "unique": (layers.enriched.read(), [*DETECTION_FIELDS, NAME]),
            "duplicate": (
                layers.processed.read().filter(DUPLICATE),
                [*DETECTION_FIELDS, NAME],
            ),
            "late": (layers.late.read(), DETECTION_FIELDS),
            "dead_letter": (layers.dead_letters.read(), ()),
        }
        outcome_dfs = (
            df.select(message_id, lit(outcome).alias("outcome"), *columns)
            for outcome, (df, columns) in sources_by_outcome.items()
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), outcome_dfs
        )
