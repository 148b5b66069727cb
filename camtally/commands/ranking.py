"""Commands that rank items."""

from datetime import date

from pyspark.sql import SparkSession

from camtally.config import JobConfig
from camtally.plans.quality import QualityGate
from camtally.plans.scheduled_rankings import IncrementalRanking, write_daily_rankings
from camtally.plans.top_items_job import run_top_items
from camtally.session import create_session
from camtally.sources.dataset import DataFolder


def top_items(config: str):
    """Run the top-items job from a JSON configuration file."""
    job_config = JobConfig.from_file(config)
    run_top_items(
        create_session(job_config.app_name, job_config.spark_settings), job_config
    )


def gated_top_items(spark: SparkSession, data: str, folder: str):
    """Rank items in the archive and publish the result only if data quality checks pass."""
    tables = DataFolder(spark, data)
    QualityGate(spark, folder).run(
        tables.as_stored("detections"), tables.as_stored("locations")
    )


def daily_rankings(
    spark: SparkSession,
    data: str,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    mode: str = "append",
):
    """Write daily rankings from START up to END to the ranking history."""
    write_daily_rankings(DataFolder(spark, data).detections(), folder, start, end, mode)


def update_ranking(spark: SparkSession, data: str, folder: str):
    """Incrementally update the stored all-time ranking from the feed."""
    tables = DataFolder(spark, data)
    job = IncrementalRanking(spark, folder)
    job.start_from(tables.detections())
    job.update(tables.feed(), tables.detections())
