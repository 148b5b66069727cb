"""Landing and dead-letter tables for bus messages, with retries for decoding failures."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
)
from pyspark.sql.types import LongType

from camtally.functions.casts import parse_text, parse_utc_seconds
from camtally.functions.detections import publish_date
from camtally.model import (
    CAMERA,
    DETECTED,
    DETECTION,
    DETECTION_FIELDS,
    DETECTION_SCHEMA,
    LOCATION,
    MESSAGE,
    PUBLISHED,
)
from camtally.operators.dedup import keep_first
from camtally.operators.joins import anti_join_history
from camtally.session import cached
from camtally.sources.decoding import REASON, TextParsers, decode_json
from camtally.sources.tables import SnapshotTable
from camtally.sources.workspace import materialize

# Retries relax the declared schema to accept quoted numbers and ISO timestamp strings.
LENIENT_PARSERS: TextParsers = {
    **dict.fromkeys(
        (LOCATION, CAMERA, DETECTION), lambda text: parse_text(text, LongType())
    ),
    DETECTED: lambda text: coalesce(
        parse_text(text, LongType()), parse_utc_seconds(text)
    ),
}


class RetryResult(NamedTuple):
    """Queue depth before and after a retry, plus each message's `recovered` flag and fields."""

    depth_before: int
    depth_after: int
    outcomes: DataFrame


class MessageTables:
    """Decoded messages in `landed` and failures in `dead_letters`, partitioned by publish date."""

    def __init__(self, spark: SparkSession, folder: str):
        self.landed = SnapshotTable(spark, f"{folder}/landed", "publish_date")
        self.dead_letters = SnapshotTable(
            spark, f"{folder}/dead_letters", "publish_date"
        )
        self.retries = SnapshotTable(spark, f"{folder}/retries")

    def load(self, messages: DataFrame) -> None:
        """Rebuild both tables from stored deliveries, using only the declared schema."""
        deduplicated = keep_first(messages, [MESSAGE], ())
        with cached(decode_json(deduplicated, "payload", DETECTION_SCHEMA)) as decoded:
            for table, df in self.route(decoded).items():
                table.overwrite(df)

    def unseen(self, messages: DataFrame) -> DataFrame:
        """Return the messages absent from both tables. Expects deduplicated, cached input.

        A redelivery keeps its original publish time, so only the matching date partitions are
        scanned, regardless of their age.
        """
        dates = self.landed.partitions_of(messages.select(publish_date()))
        # Retries write to `landed` before dequeuing, so this refresh order cannot miss a message.
        tables = [table.refresh() for table in (self.dead_letters, self.landed)]
        seen_ids = [
            table.read(dates).select(MESSAGE)
            for table in tables
            if table.folders(dates)
        ]
        return (
            anti_join_history(messages, reduce(DataFrame.union, seen_ids), MESSAGE)
            if seen_ids
            else messages
        )

    def route(self, decoded: DataFrame) -> dict[SnapshotTable, DataFrame]:
        valid = decoded.filter(isnull(REASON))
        invalid = decoded.filter(isnotnull(REASON))
        return {
            self.landed: valid.select(
                MESSAGE, PUBLISHED, *DETECTION_FIELDS, publish_date()
            ),
            self.dead_letters: invalid.select(
                MESSAGE, PUBLISHED, REASON, "payload", publish_date()
            ),
        }

    def queue(self) -> DataFrame:
        """Return pending dead letters, excluding any already landed by an interrupted retry."""
        return self._not_landed(self.dead_letters.read(), self.dead_letters.dates())

    def retry(self, parsers: TextParsers = LENIENT_PARSERS) -> RetryResult:
        """Move dead letters that decode with `parsers` to `landed`, and log the queue depths.

        Only partitions with recovered messages are rewritten. An interrupted retry is safe to rerun.
        """
        pending = self.dead_letters.read().drop(REASON)
        decoded = materialize(
            decode_json(pending, "payload", DETECTION_SCHEMA, parsers)
        )
        depth_before = self.queue().count()
        dates = self.landed.partitions_of(decoded.filter(isnull(REASON)))
        if dates:
            routed = self.route(decoded.filter(col("publish_date").isin(dates)))
            self.landed.append(self._not_landed(routed[self.landed], dates))
            self.dead_letters.overwrite(routed[self.dead_letters], dates)
        depths = {
            "depth_before": depth_before,
            "depth_after": self.dead_letters.read().count(),
        }
        log_entry = self.retries.spark.range(1).select(
            current_timestamp().alias("retried_at"),
            *(lit(depth).cast("long").alias(name) for name, depth in depths.items()),
        )
        self.retries.append(log_entry.coalesce(1))
        recovered = isnull(REASON).alias("recovered")
        outcomes = decoded.select(MESSAGE, PUBLISHED, recovered, *DETECTION_FIELDS)
        return RetryResult(**depths, outcomes=outcomes)

    def _not_landed(self, messages: DataFrame, dates: Sequence[date]) -> DataFrame:
        if not self.landed.folders(dates):
            return messages
        return anti_join_history(messages, self.landed.read(dates), MESSAGE)
