"""Upserts that repair stored tables. Each is idempotent and safe to interrupt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from camtally.functions.detections import (
    event_date,
    event_hour,
    is_late,
    is_on_time,
    is_valid,
)
from camtally.model import (
    ALLOWED_LATENESS_S,
    DETECTED,
    DETECTION,
    DETECTION_FIELDS,
    LOCATION,
)
from camtally.operators.dedup import keep_first_with_count
from camtally.operators.joins import anti_join_history
from camtally.operators.ranking import COUNT
from camtally.operators.totals import add_new_rows_to_totals
from camtally.plans.common import (
    deduplicate_deliveries,
    deduplicate_valid_deliveries,
    deduplicate_detections,
)
from camtally.session import cached, run_concurrently
from camtally.sources.tables import SnapshotTable

ACTION = "merge_action"


class UniqueDetectionTable:
    """A table of deduplicated detections, maintained by upserts from the live feed.

    Valid rows are immutable, so they are stored in a separate partition. A merge reads only their
    ids, appends new valid rows, and rewrites the small `damaged` partition of invalid rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path, partition_by="condition")

    def load(self, archive: DataFrame) -> None:
        deduped = deduplicate_detections(archive).withColumn(ACTION, lit("unchanged"))
        self.table.overwrite(_with_validity_status(deduped), regroup=False)

    def merge(self, feed: DataFrame) -> None:
        """Insert the feed's new ids and replace invalid rows with their first valid delivery."""
        invalid_rows = self.table.read(["damaged"]).drop("condition")
        with cached(
            deduplicate_valid_deliveries(feed).select(*DETECTION_FIELDS)
        ) as source:
            upserts = anti_join_history(source, self.table.read(["valid"]), DETECTION)
            incoming = upserts.withColumns(
                {ACTION: lit("inserted"), "is_stored": lit(False)}
            )
            candidates = incoming.unionByName(
                invalid_rows.withColumn("is_stored", lit(True))
            )
            deduped = keep_first_with_count(candidates, [DETECTION], ["is_stored"])
            action = when(col("n_records") > 1, "updated").otherwise(col(ACTION))
            merged = deduped.select(*DETECTION_FIELDS, action.alias(ACTION))
            self.table.overwrite(
                _with_validity_status(merged), ["damaged"], regroup=False
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("condition")


class CorrectedHourlyCounts:
    """Hourly counts per location as computed by the stream, with corrections for late data.

    Counted detections are tracked in two ledgers, `on_time` and `recovered`. Each id is recorded
    in only one, so both steps can be rerun on a growing feed without double counting.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.counts = SnapshotTable(
            spark, f"{folder}/counts", partition_by="event_date"
        )
        self.late = SnapshotTable(spark, f"{folder}/late")
        self.on_time = SnapshotTable(spark, f"{folder}/on_time", partition_by="load_no")
        self.recovered = SnapshotTable(
            spark, f"{folder}/recovered", partition_by="merge_no"
        )

    def load(
        self, feed: DataFrame, allowed_lateness_s: int = ALLOWED_LATENESS_S
    ) -> None:
        """Count the feed's on-time detections, and store its late rows for the next merge."""
        on_time = feed.filter(is_on_time(allowed_lateness_s))
        run_concurrently(
            self.spark,
            lambda: self._count(
                on_time, "n_on_time", self.on_time, other_ledger=self.recovered
            ),
            lambda: self.late.overwrite(feed.filter(is_late(allowed_lateness_s))),
        )

    def merge_late_rows(self) -> None:
        """Count ids that have only late deliveries, rewriting just the affected date partitions."""
        self._count(
            self.late.read(), "n_recovered", self.recovered, other_ledger=self.on_time
        )

    def read(self) -> DataFrame:
        n_on_time = col("n_on_time")
        n_recovered = col("n_recovered")
        action = when(n_on_time == 0, "inserted").when(n_recovered == 0, "unchanged")
        return self.counts.read().select(
            "hour_start",
            LOCATION,
            n_on_time,
            n_recovered,
            (n_on_time + n_recovered).alias(COUNT),
            action.otherwise("updated").alias(ACTION),
        )

    def _count(
        self,
        df: DataFrame,
        count_column: str,
        ledger: SnapshotTable,
        other_ledger: SnapshotTable,
    ) -> None:
        increments = [
            lit(int(name == count_column)).cast("long").alias(name)
            for name in ("n_on_time", "n_recovered")
        ]
        add_new_rows_to_totals(
            totals=self.counts,
            ledger=ledger,
            candidates=deduplicate_deliveries(df).select(DETECTION, LOCATION, DETECTED),
            counted_elsewhere=[other_ledger.read()] if other_ledger.exists else [],
            id_column=DETECTION,
            keys=["hour_start", LOCATION, "event_date"],
            as_change=lambda new_rows: new_rows.select(
                event_hour(), LOCATION, event_date(), *increments
            ),
        )


def _with_validity_status(df: DataFrame) -> DataFrame:
    return df.withColumn("condition", when(is_valid(), "valid").otherwise("damaged"))
