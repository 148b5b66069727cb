"""Dashboard served from the stored layers, where names and duplicates are already resolved."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    format_string,
    lit,
    unix_seconds,
)

from camtally.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    hour_of_day,
    utc_date,
)
from camtally.functions.detections import lag_micros
from camtally.model import DETECTED, DETECTION_FIELDS, INGESTED, NAME
from camtally.operators.ranking import COUNT
from camtally.plans.layers import DUPLICATE, Layers
from camtally.sources.tables import SnapshotTable

REFRESH_INTERVAL_S = 60

_PANEL_COLUMNS = (
    "panel",
    "label",
    COUNT,
    "n_duplicates",
    "duplicate_rate",
    "max_lag_s",
)
_EVENTS_PANEL = "events"


class LiveDashboard:
    """Dashboard panels and recent events, stored in one table so they update atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path, partition_by="panel")

    def panels(self) -> DataFrame:
        """Return counts, duplicates and lag for `hour`, `location` and `recent` (by location)."""
        return (
            self.table.read()
            .filter(col("panel") != _EVENTS_PANEL)
            .select(*_PANEL_COLUMNS)
        )

    def events(self) -> DataFrame:
        """Return the detections in the recent window, with location names."""
        return self.table.read([_EVENTS_PANEL]).select(*DETECTION_FIELDS, NAME)

    def refresh(
        self,
        layers: Layers,
        first: date = date.min,
        last: date = date.max,
        window_s: int = SECONDS_PER_HOUR,
    ) -> None:
        """Rebuild the whole dashboard, reading only the event dates `first` through `last`.

        The recent window ends at the latest delivery. Only counts are shuffled, never detections.
        """
        layers.align()
        enriched, processed = (
            table.read(day for day in table.dates() if first <= day <= last)
            for table in (layers.enriched, layers.processed)
        )
        max_ingested = layers.raw.read(layers.raw.dates()[-1:]).agg(
            unix_seconds(F.max(INGESTED))
        )
        now = lit(max_ingested.first()[0]).cast("long")
        is_recent = col(DETECTED).between(now - window_s + 1, now)
        is_recent &= col("event_date").between(utc_date(now - window_s), utc_date(now))

        hour = hour_of_day(col(DETECTED)).alias("hour")
        group_keys = ["event_date", hour, NAME, is_recent.alias("recent")]
        lag = lag_micros().alias("lag")
        counts = (
            enriched.select(*group_keys, lag, lit(False).alias(DUPLICATE))
            .union(processed.filter(DUPLICATE).select(*group_keys, lag, DUPLICATE))
            .groupBy("event_date", "hour", NAME, "recent")
            .agg(
                count("*").alias("n"),
                count_if(DUPLICATE).alias("copies"),
                F.max("lag").alias("lag"),
            )
        )
        events = enriched.filter(is_recent).select(
            lit(_EVENTS_PANEL).alias("panel"), *DETECTION_FIELDS, NAME
        )
        self.table.overwrite(
            _aggregate_panels(counts).unionByName(events, allowMissingColumns=True)
        )


def _aggregate_panels(counts: DataFrame) -> DataFrame:
    hour = format_string("%s %02d", col("event_date").cast("string"), "hour")
    labels = create_map(lit("hour"), hour, lit("location"), NAME, lit("recent"), NAME)
    n_total = F.sum("n")
    n_duplicates = F.sum("copies")
    return (
        counts.select("*", explode(labels).alias("panel", "label"))
        .filter("recent OR panel != 'recent'")
        .groupBy("panel", "label")
        .agg(
            n_total - n_duplicates,
            n_duplicates,
            n_duplicates / n_total,
            F.max("lag") / MICROS_PER_SECOND,
        )
        .toDF(*_PANEL_COLUMNS)
    )
