"""End-to-end top-items jobs and other ranking queries."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from camtally.config import JobConfig, LookupConfig
from camtally.model import ENTRY, LOCATION_SCHEMA
from camtally.operators.skew import SkewPolicy
from camtally.plans import rankings
from camtally.plans.quality import QualityGate
from camtally.plans.scheduled_rankings import IncrementalRanking, write_daily_rankings
from camtally.plans.top_items_job import run_top_items
from camtally.sources.captures import restore_csv_files, restore_json_files
from camtally.sources.dataset import DataFolder
from camtally.sources.files import Sink, Source
from camtally.sources.workspace import new_folder


def top_items_by_location_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items per location by deduplicated detection count, with location names.

    This is the standard job, with Parquet input and output. Duplicate ids and ranked rows with a
    null location name or item are written to separate outputs alongside the ranking.
    """
    return run_top_items(spark, _build_default_config(DataFolder(spark, data_dir)))


def top_items_skew_aware_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard job with sample-based skew detection and salting.

    A location is skewed if its count in a 10% sample of detections exceeds three times the median.
    Only skewed locations are split into ten salted buckets for counting and ranking.
    """
    config = _build_default_config(DataFolder(spark, data_dir))
    return run_top_items(spark, replace(config, skew=SkewPolicy()))


def top_items_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard job with CSV input and output.

    Each line must have five non-empty fields, with valid integers in the numeric ones. Other lines
    are quarantined with a rejection reason.
    """
    data = DataFolder(spark, data_dir)
    csv_source = restore_csv_files(data.csv_lines(), new_folder(spark, "csv-exports"))
    return run_top_items(spark, _build_default_config(data, csv_source))


def top_items_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard job with JSON Lines input and output.

    Each payload must be a single object with the five schema fields. Other payloads are quarantined
    with a rejection reason.
    """
    data = DataFolder(spark, data_dir)
    json_source = restore_json_files(data.messages(), new_folder(spark, "json-lines"))
    return run_top_items(spark, _build_default_config(data, json_source))


def top_items_quality_gated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid input rows, rank the rest, and publish only if the quality checks pass.

    Use this when a stale ranking is preferable to an incorrect one: if a check fails, readers still
    see the previous ranking. Both quality reports and the quarantined rows are stored.
    """
    data = DataFolder(spark, data_dir)
    quality_gate = QualityGate(spark, new_folder(spark, "gated-ranking"))
    return quality_gate.run(data.as_stored("detections"), data.as_stored("locations"))


def top_items_daily_append_job(
    spark: SparkSession, data_dir: str, second_run_from: date = date(2025, 3, 31)
) -> DataFrame:
    """Build a history of daily rankings with an initial load followed by an append.

    The full archive is deduplicated first, so each detection is counted on only one day.
    """
    detections = DataFolder(spark, data_dir).detections()
    path = new_folder(spark, "daily-rankings")
    write_daily_rankings(detections, path, end=second_run_from, mode="overwrite")
    return write_daily_rankings(
        detections, path, start=second_run_from, mode="append"
    ).read()


def top_items_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the archive's stored counts and ranking from the feed.

    Only ids missing from the archive are added, and `n_new` counts them. Counts are stored for all
    items, so an item can enter the top ten without re-aggregating the archive.
    """
    data = DataFolder(spark, data_dir)
    job = IncrementalRanking(spark, new_folder(spark, "incremental-ranking"))
    job.start_from(data.detections())
    job.update(data.feed(), data.detections())
    return job.ranking.read()


def location_item_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and rank of every item at every location.

    Unlike the top ten, this shows the long tail, such as misspelt labels.
    """
    return rankings.rank_items(DataFolder(spark, data_dir).detections())


def top_items_by_location_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items per location and camera, with location names.

    A camera that has moved gets a separate ranking for each of its locations.
    """
    data = DataFolder(spark, data_dir)
    return rankings.get_top_items_per_camera(data.detections(), data.locations())


def top_items_without_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items per location without deduplication.

    Use this for sources that are trusted or have no usable id. Only aggregated counts are shuffled.
    """
    return rankings.get_top_items_with_duplicates(
        DataFolder(spark, data_dir).detections()
    )


def top_locations_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten locations per item by detection count."""
    data = DataFolder(spark, data_dir)
    return rankings.get_top_locations(data.detections(), data.locations())


def weekly_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week rank changes for each location's top ten items.

    `previous_rank` can exceed ten, and is null if the item was not detected the previous week.
    """
    return rankings.compute_weekly_rank_changes(
        DataFolder(spark, data_dir).detections()
    )


def dedup_rank_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences in each location's top ten with and without deduplication.

    This shows the impact of deduplication and where faulty cameras distort the rankings most.
    """
    return rankings.compute_rank_distortion(DataFolder(spark, data_dir).detections())


def _build_default_config(
    data: DataFolder, detections: Source | None = None
) -> JobConfig:
    detections = detections or Source(data.path("detections"))
    return JobConfig(
        detections=detections,
        locations=Source(data.path("locations")),
        output=Sink(
            f"{new_folder(data.spark, 'top-items')}/ranking", detections.format
        ),
        lookup=LookupConfig(order_column=ENTRY),
        schemas={"location_data": LOCATION_SCHEMA},
    )
