"""Data quality checks on ranking inputs and outputs, and a write-audit-publish ranking job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, trim
from pyspark.sql.types import StructType

from camtally.config import DEFAULT_RANKING
from camtally.functions.detections import validity_rules
from camtally.model import (
    DETECTION,
    DETECTION_SCHEMA,
    ITEM,
    LOCATION,
    LOCATION_SCHEMA,
    NAME,
    UNKNOWN_LOCATION,
)
from camtally.operators.joins import look_up
from camtally.operators.quality import (
    QualityError,
    enforce_schema,
    to_failure_counts,
    quarantine,
    build_rank_report,
    count_duplicates,
    build_rule_report,
)
from camtally.operators.ranking import COUNT, RANK, RankingConfig, top_items
from camtally.plans.common import get_latest_location_names
from camtally.session import run_concurrently
from camtally.sources.files import Sink
from camtally.sources.schemas import require_columns
from camtally.sources.tables import SnapshotTable

# Output rules that block publishing. Unknown locations and ambiguous names are only reported.
BLOCKING_RULES = ("null_name", "null_item", "rank_range", "rank_sequence")

_KNOWN = "is_known_location"


def build_input_quality_report(
    detections: DataFrame, locations: DataFrame, invalid: DataFrame | None = None
) -> DataFrame:
    """Count violations of each rule in both inputs. Raises on a schema mismatch.

    If the `invalid` detections have been stored already, passing them saves a scan of the archive.
    """
    _validate_input_schemas(detections, locations)
    location_rules = {**_location_rules(), "blank_name": trim(NAME) == ""}
    n_unknown = count_if(~col(_KNOWN))
    integrity_checks = {
        "unknown_location": n_unknown,
        "repeated_key": count_duplicates(DETECTION),
    }
    checks = [
        (
            "detections",
            detections if invalid is None else invalid,
            to_failure_counts(validity_rules()),
        ),
        ("detections", _join_location_names(detections, locations), integrity_checks),
        (
            "locations",
            locations,
            {
                **to_failure_counts(location_rules),
                "repeated_key": count_duplicates(LOCATION),
            },
        ),
    ]
    reports = (
        build_rule_report(df, failure_counts).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name, df, failure_counts in checks
    )
    n_rows = F.max("n_checked").over(Window.partitionBy("table_name"))
    return reduce(DataFrame.unionByName, reports).withColumn("n_checked", n_rows)


def build_output_quality_report(ranked: DataFrame, top_x: int) -> DataFrame:
    """Count the ranked rows that violate each rule."""
    rules = {
        "null_name": isnull(NAME),
        "null_item": isnull(ITEM),
        "unknown_location": ~col(_KNOWN),
    }
    rule_report = build_rule_report(
        ranked,
        {**to_failure_counts(rules), "ambiguous_name": count_duplicates(NAME, RANK)},
    )
    return rule_report.unionByName(build_rank_report(ranked, [LOCATION], RANK, top_x))


class QualityGate:
    """Validate and rank the inputs, then stage, validate and publish the output under `folder`."""

    def __init__(
        self, spark: SparkSession, folder: str, ranking: RankingConfig = DEFAULT_RANKING
    ):
        self.spark = spark
        self.folder = folder
        self.ranking = ranking
        self.published = SnapshotTable(spark, f"{folder}/ranking")

    def run(self, detections: DataFrame, locations: DataFrame) -> DataFrame:
        """Quarantine invalid input rows, rank the rest and publish. Raises if a blocking rule fails."""
        _validate_input_schemas(detections, locations)
        valid_detections, invalid_detections = quarantine(detections, validity_rules())
        valid_locations, invalid_locations = quarantine(locations, _location_rules())
        quarantined, _ = run_concurrently(
            self.spark,
            lambda: self._store("quarantine/detections", invalid_detections),
            lambda: self._store("quarantine/locations", invalid_locations),
        )
        self._store(
            "reports/input",
            build_input_quality_report(detections, locations, quarantined),
        )
        _, failed_rules = self.check_and_publish(
            self.rank(valid_detections, valid_locations)
        )
        if failed_rules:
            raise QualityError(
                f"The ranking was not published; it breaks {', '.join(failed_rules)}"
            )
        return self.published.read().drop(_KNOWN)

    def check_inputs(self, detections: DataFrame, locations: DataFrame) -> DataFrame:
        """Write and return the input quality report."""
        return self._store(
            "reports/input", build_input_quality_report(detections, locations)
        )

    def rank(self, detections: DataFrame, locations: DataFrame) -> DataFrame:
        """Rank items and join location names, keeping the location id for the output checks."""
        ranked = _join_location_names(top_items(detections, self.ranking), locations)
        return ranked.select(LOCATION, NAME, RANK, ITEM, COUNT, _KNOWN)

    def check_and_publish(self, ranked: DataFrame) -> tuple[DataFrame, list[str]]:
        """Stage the ranking, validate the written data, and publish unless a blocking rule fails.

        Returns the written report and the blocking rules that failed. After a failure, readers
        still see the previously published ranking.
        """
        staged = self.published.draft(ranked)
        checks = build_output_quality_report(
            self.published.read_draft(staged), self.ranking.top_x
        )
        report = self._store("reports/output", checks)
        blocking_failures = report.filter(
            ~col("passed") & col("rule_name").isin(*BLOCKING_RULES)
        )
        failed_rules = sorted(row.rule_name for row in blocking_failures.collect())
        if not failed_rules:
            self.published.publish(staged, replacing=self.published.folders())
        return report, failed_rules

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        return Sink(f"{self.folder}/{name}").store(df)


def write_with_schema_enforcement(
    df: DataFrame,
    schema: StructType,
    output_sink: Sink,
    reject_sink: Sink,
    strict: bool = False,
) -> DataFrame:
    """Write rows matching a non-null schema to `output_sink` and the rest to `reject_sink`.

    Returns the rejected rows. In strict mode, any rejected row raises before the output is written.
    """
    accepted, rejected = enforce_schema(df, schema)
    stored_rejects = reject_sink.store(rejected)
    if strict and not rejected.isEmpty():
        raise QualityError(f"Some rows do not fit the schema; see {reject_sink.path}")
    output_sink.write(accepted)
    return stored_rejects


def _validate_input_schemas(detections: DataFrame, locations: DataFrame) -> None:
    require_columns(detections.schema, DETECTION_SCHEMA, "detections")
    require_columns(locations.schema, LOCATION_SCHEMA, "locations")


def _location_rules():
    return {f"null_{column}": isnull(column) for column in (LOCATION, NAME)}


def _join_location_names(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the name and a flag that distinguishes an unmatched id from a location named Unknown."""
    names = get_latest_location_names(locations).withColumn(_KNOWN, lit(True))
    return look_up(df, names, [LOCATION], {NAME: UNKNOWN_LOCATION, _KNOWN: False})
