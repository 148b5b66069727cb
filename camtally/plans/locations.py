"""Location lookup maintenance: missing ids, versioning, history and rollback."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, equal_null, isnull, lit

from camtally.functions.clock import to_clamped_timestamp
from camtally.model import (
    CAMERA,
    DETECTED,
    DETECTION,
    ENTRY,
    LOCATION,
    NAME,
    UNKNOWN_LOCATION,
    VERSION,
)
from camtally.operators.hot_keys import salt
from camtally.operators.joins import latest_per_key, look_up
from camtally.operators.ranking import count_rows
from camtally.operators.versions import (
    build_history,
    extend_history,
    resolve_version_as_of,
    get_version_timestamps,
)
from camtally.plans.common import (
    get_latest_location_names,
    deduplicate_detections,
    with_location_name,
)
from camtally.session import get_shuffle_partitions
from camtally.sources.tables import SnapshotTable
from camtally.sources.workspace import materialize


def find_unknown_locations(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Return detection statistics for location ids that are missing from the lookup."""
    known_ids = locations.select(LOCATION).distinct().withColumn("is_listed", lit(True))
    return (
        look_up(detections, known_ids, [LOCATION])
        .filter(isnull("is_listed"))
        .groupBy(LOCATION)
        .agg(
            count("*").alias("n_rows"),
            count_distinct(DETECTION).alias("n_detections"),
            count_distinct(CAMERA).alias("n_cameras"),
            F.min(DETECTED).alias("first_detected"),
            F.max(DETECTED).alias("last_detected"),
        )
    )


def with_name_as_of(
    df: DataFrame, versions: DataFrame, version_times: Sequence[datetime], as_of: Column
) -> DataFrame:
    """Add the lookup version and location name in effect at each row's `as_of` timestamp.

    Only versions published at `version_times` are considered; the times must be sorted ascending.
    """
    earliest = min(version_times, default=None)
    latest = max(version_times, default=None)
    entries = versions.filter(col(VERSION).between(earliest, latest))
    join_keys = [VERSION, LOCATION]
    names = latest_per_key(entries.select(ENTRY, *join_keys, NAME), join_keys, ENTRY)
    versioned = df.withColumn(VERSION, resolve_version_as_of(version_times, as_of))
    return look_up(versioned, names, join_keys, {NAME: UNKNOWN_LOCATION})


def with_name_at_detection_time(
    detections: DataFrame, versions: DataFrame
) -> DataFrame:
    """Deduplicate detections and add the location name as of each detection's event time."""
    deduped = deduplicate_detections(detections).select(DETECTION, LOCATION, DETECTED)
    version_times = get_version_timestamps(versions, VERSION)
    return with_name_as_of(
        deduped, versions, version_times, to_clamped_timestamp(col(DETECTED))
    )


class LocationHistory:
    """An SCD Type 2 table of location names and their validity periods."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path)

    def rebuild(self, versions: DataFrame, version_times: Sequence[datetime]) -> None:
        """Rebuild the history from the versions published at `version_times` (sorted ascending)."""
        entries = latest_per_key(versions, [VERSION, LOCATION], ENTRY)
        history = build_history(entries, version_times, LOCATION, NAME, VERSION)
        self._store(history, version_times[-1] if version_times else None)

    def merge(self, versions: DataFrame, published_at: datetime) -> None:
        """Merge the `published_at` version if it is newer than the latest one in the history."""
        latest_version = self.table.notes.get("newest_version")
        if latest_version and published_at <= datetime.fromisoformat(latest_version):
            return
        if not self.table.exists:
            self.rebuild(versions, [])
        names = get_latest_location_names(_get_version_entries(versions, published_at))
        history = self.table.read().drop("is_current")
        self._store(
            extend_history(history, names, published_at, LOCATION, NAME), published_at
        )

    def _store(self, history: DataFrame, latest_version: datetime | None) -> None:
        rows = history.withColumn("is_current", isnull("valid_to"))
        self.table.overwrite(
            rows,
            notes={"newest_version": latest_version and latest_version.isoformat()},
        )


class EnrichedDetections:
    """Stored detections whose location names can be switched to another lookup version.

    Rows are clustered by location, so a rename rewrites only the files that contain a renamed
    location. Using more files reduces write amplification.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(
            spark, path, cluster_by=[LOCATION, DETECTION, DETECTED]
        )

    def load(
        self,
        detections: DataFrame,
        versions: DataFrame,
        published_at: datetime,
        files: int | None = None,
    ) -> None:
        """Write all detections with location names from the `published_at` version.

        `files` sets the output file count and defaults to the number of shuffle partitions.
        """
        files = files or get_shuffle_partitions(self.table.spark)
        # Salting spreads even identical rows across partitions.
        partitioned = detections.withColumn("part", salt(files)).repartitionByRange(
            files, *self.table.cluster_by, "part"
        )
        with_names = with_location_name(
            partitioned.drop("part"), _get_version_entries(versions, published_at)
        )
        self.table.overwrite(with_names, regroup=False)

    def restore(self, versions: DataFrame, published_at: datetime) -> DataFrame:
        """Update stored names to the `published_at` version and return the renamed locations."""
        entries = _get_version_entries(versions, published_at)
        group_keys = [
            col("_metadata.file_name"),
            LOCATION,
            col(NAME).alias("name_before"),
        ]
        counts = with_location_name(
            count_rows(self.table.read(), group_keys, "n"), entries
        )
        affected = materialize(counts.filter(~equal_null("name_before", NAME)))
        file_names = {
            name for (name,) in affected.select("file_name").distinct().collect()
        }
        if files := [
            file for file in self.table.files() if file.rpartition("/")[2] in file_names
        ]:
            rows = self.table.read_folders(files)
            renamed = with_location_name(rows.drop(NAME), entries).select(*rows.columns)
            self.table.replace_files(files, renamed)
        changes = affected.groupBy(LOCATION, "name_before", NAME).agg(
            F.sum("n").alias("n_rows")
        )
        return changes.select(
            LOCATION, "name_before", col(NAME).alias("name_after"), "n_rows"
        )


def _get_version_entries(versions: DataFrame, published_at: datetime) -> DataFrame:
    entries = versions.filter(col(VERSION) == published_at)
    if entries.isEmpty():
        raise ValueError(f"No version of the lookup was published at {published_at}")
    return entries
