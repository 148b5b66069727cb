"""Table retention, tiering and compaction. Decisions are made per partition, without row scans."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    from_json,
    lit,
    when,
    zeroifnull,
)

from camtally.functions.detections import (
    event_date,
    event_seconds,
    has_valid_event_time,
)
from camtally.model import DETECTION, INGESTED
from camtally.operators.compaction import TARGET_FILE_BYTES, compact
from camtally.operators.ranking import count_rows
from camtally.plans.layers import Layers
from camtally.session import run_concurrently
from camtally.sources.storage import Storage
from camtally.sources.tables import SnapshotTable
from camtally.sources.workspace import materialize

RAW_DAYS = 7
HOT_DAYS = 30
COLD_DAYS = 365


def purge_raw(raw: SnapshotTable, retention_days: int = RAW_DAYS) -> DataFrame:
    """Keep only the latest `retention_days` days; report partition row counts before and after."""
    dates = raw.dates()
    latest_date = max(dates, default=None)
    counts_before = materialize(count_rows(raw.read(), ["ingest_date"], "n_before"))
    raw.drop(day for day in dates if (latest_date - day).days >= retention_days)
    raw.vacuum()
    counts_after = count_rows(raw.read(), ["ingest_date"], "n_after")
    age = datediff(lit(latest_date), "ingest_date")
    return counts_before.join(counts_after, "ingest_date", "left").select(
        "ingest_date",
        age.alias("age_days"),
        (age >= retention_days).alias("is_purged"),
        "n_before",
        zeroifnull("n_after").alias("n_after"),
    )


def compact_layers(layers: Layers, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact the three layers; report final row counts and before/after file counts per partition."""

    def compact_layer(name: str) -> DataFrame:
        table = layers.tables()[name]
        TieredTable(table).finish_move()
        files_before = {day: len(table.files([day])) for day in table.partitions()}
        compact(table, target_bytes)
        counts_by_date = {
            day: [n, len(table.files([day]))] for day, n in files_before.items()
        }
        day = col("partition_date").cast("string")
        file_counts = from_json(
            lit(json.dumps(counts_by_date)), "map<string, array<long>>"
        )[day]
        return (
            table.read(files_before)
            .withColumnRenamed(table.partition_by, "partition_date")
            .groupBy(lit(name).alias("table_name"), "partition_date")
            .agg(
                count("*").alias("n_rows"),
                count_distinct(DETECTION).alias("n_ids"),
                F.max(INGESTED).alias("last_ingested_at"),
            )
            .withColumns(
                {"files_before": file_counts[0], "files_after": file_counts[1]}
            )
        )

    tasks = (partial(compact_layer, name) for name in ("raw", "processed", "enriched"))
    return reduce(DataFrame.union, run_concurrently(layers.raw.spark, *tasks))


class TieredTable:
    """A date-partitioned hot table paired with a cold table that may use another storage class."""

    def __init__(self, hot: SnapshotTable, cold_path: str | None = None):
        self.hot = hot
        path = cold_path or f"{hot.path}_cold"
        self.cold = SnapshotTable(hot.spark, path, hot.partition_by, hot.cluster_by)

    def age(self, as_of: date, hot_days: int, retention_days: int) -> None:
        """Expire partitions at `retention_days`, and move the rest to the cold tier at `hot_days`."""

        def get_aged_partitions(table: SnapshotTable, min_age_days: int) -> list[date]:
            return [day for day in table.dates() if (as_of - day).days >= min_age_days]

        self.finish_move()
        for table in (self.hot, self.cold):
            table.drop(get_aged_partitions(table, retention_days))
        if dates_to_move := get_aged_partitions(self.hot, hot_days):
            move_metadata = {"taken_from_hot": self.hot.folders(dates_to_move)}
            self.cold.append(
                self.hot.read(dates_to_move), notes=move_metadata, regroup=False
            )
            self.finish_move()
        self.hot.vacuum()
        self.cold.vacuum()

    def finish_move(self) -> None:
        """Drop hot folders already copied to the cold tier, including after an interrupted move."""
        self.hot.drop_folders(self._taken_by_cold())

    def read(self) -> DataFrame:
        """Return every stored row exactly once, even while a move between tiers is incomplete."""
        hot_rows = self.hot.read_folders(
            set(self.hot.folders()) - self._taken_by_cold()
        )
        return hot_rows.unionByName(self.cold.read()) if self.cold.exists else hot_rows

    def _taken_by_cold(self) -> set[str]:
        return set(self.cold.notes.get("taken_from_hot", ())) & set(self.hot.folders())


def apply_layer_retention(
    spark: SparkSession,
    folder: str,
    as_of: date,
    raw_days: int = RAW_DAYS,
    hot_days: int = HOT_DAYS,
    cold_days: int = COLD_DAYS,
) -> DataFrame:
    """Apply retention to a streaming job's five tables; report partition row counts before and after.

    Processed and enriched partitions move to the cold tier at `hot_days` and expire at `cold_days`.
    The others expire at `raw_days`. See `report_orphaned_files` for expired data left in storage.
    """
    tables = Layers(spark, folder).tables()
    tiered_tables = {
        name: TieredTable(table) for name, table in tables.items() if table.exists
    }
    if not tiered_tables:
        raise FileNotFoundError(f"No table has been published under {folder}")
    retention_periods = {
        "event_date": (hot_days, cold_days),
        "ingest_date": (raw_days, raw_days),
    }

    def count_partition_rows(count_column: str) -> DataFrame:
        def select_partition_info(name: str, tiers: TieredTable) -> DataFrame:
            date_column = tiers.hot.partition_by
            tier_columns = _age_and_tier(
                as_of, date_column, *retention_periods[date_column]
            )
            return (
                tiers.read().select(lit(name), date_column, *tier_columns).toDF(*keys)
            )

        df = reduce(
            DataFrame.union,
            map(select_partition_info, tiered_tables, tiered_tables.values()),
        )
        return materialize(count_rows(df, keys, count_column))

    keys = ["table_name", "partition_date", "age_days", "tier"]
    counts_before = count_partition_rows("n_before")
    tasks = (
        partial(tiers.age, as_of, *retention_periods[tiers.hot.partition_by])
        for tiers in tiered_tables.values()
    )
    run_concurrently(spark, *tasks)
    report_orphaned_files(spark, folder)
    return counts_before.join(count_partition_rows("n_after"), keys, "left").select(
        lit(as_of).alias("as_of_date"),
        *keys,
        "n_before",
        zeroifnull("n_after").alias("n_after"),
    )


def report_orphaned_files(spark: SparkSession, folder: str) -> list[str]:
    """List stored folders that the layers no longer reference, and save the list under `unfreed`.

    A run deletes only the files it wrote, so files from earlier runs are left for the storage
    system to clean up.
    """
    orphaned = {
        name: [*table.unused_folders(), *TieredTable(table).cold.unused_folders()]
        for name, table in Layers(spark, folder).tables().items()
    }
    name = f"unfreed/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}.json"
    Storage(spark, folder).create_text(name, json.dumps(orphaned, indent=1))
    return [path for paths in orphaned.values() for path in paths]


class TieredDetections:
    """Tiered detection storage with `hot`, `cold` and `undated` folders."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        hot_days: int = HOT_DAYS,
        cold_days: int = COLD_DAYS,
    ):
        self.spark = spark
        self._periods = hot_days, cold_days
        self._tiers = TieredTable(
            SnapshotTable(spark, f"{folder}/hot", "event_date"), f"{folder}/cold"
        )
        self.hot, self.cold = self._tiers.hot, self._tiers.cold
        self.undated = SnapshotTable(spark, f"{folder}/undated")

    def add(self, detections: DataFrame) -> None:
        """Append rows to the hot tier, or to `undated` if they have no event date for retention."""
        df = detections.select("*", event_date())
        run_concurrently(
            self.spark,
            lambda: self.hot.append(df.filter(has_valid_event_time())),
            lambda: self.undated.append(df.filter(event_seconds().isNull())),
        )

    def age(self, as_of: date) -> DataFrame:
        """Move old partitions to the cold tier, drop expired ones, and report row counts per date."""
        counts_before = materialize(count_rows(self.read(), ["event_date"], "n_rows"))
        self._tiers.age(as_of, *self._periods)
        counts_after = count_rows(
            self.read(), [col("event_date").alias("day")], "n_stored"
        )
        return counts_before.join(
            counts_after, col("event_date").eqNullSafe(col("day")), "left"
        ).select(
            "event_date",
            *_age_and_tier(as_of, "event_date", *self._periods),
            "n_rows",
            zeroifnull("n_stored").alias("n_stored"),
        )

    def read(self) -> DataFrame:
        """Return every stored row exactly once, even while a move between tiers is incomplete."""
        dated = self._tiers.read()
        return dated.unionByName(self.undated.read()) if self.undated.exists else dated


def _age_and_tier(
    as_of: date, date_column: str, hot_days: int, retention_days: int
) -> tuple[Column, Column]:
    age = datediff(lit(as_of), date_column)
    tier = (
        when(age.isNull(), "undated")
        .when(age < hot_days, "hot")
        .when(age < retention_days, "cold")
        .otherwise("expired")
    )
    return age.alias("age_days"), tier.alias("tier")
