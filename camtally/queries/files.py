"""Queries for file ingestion, validation and export."""

from pyspark.sql import DataFrame, SparkSession

from camtally.config import DEFAULT_SCHEMAS
from camtally.model import DETECTED
from camtally.plans import ingest
from camtally.plans.messages import MessageTables
from camtally.plans.quality import QualityGate, write_with_schema_enforcement
from camtally.sources.captures import restore_csv_files, restore_json_files
from camtally.sources.dataset import DataFolder
from camtally.sources.files import Sink
from camtally.sources.schemas import build_schema
from camtally.sources.workspace import new_folder


def csv_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports without a schema, as string columns named from the header.

    Useful for inspecting an export before any value is cast or rejected.
    """
    lines = DataFolder(spark, data_dir).csv_lines()
    return restore_csv_files(lines, new_folder(spark, "csv-exports")).read(spark)


def csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a typed table, with a parse status for each line.

    `status` is `ok`, `blank`, `field_count`, `null_field` or `bad_number`. Rejected lines are
    quarantined with their file and line number, so that they can be traced.
    """
    lines = DataFolder(spark, data_dir).csv_lines()
    schema = build_schema(DEFAULT_SCHEMAS["detection_data"])
    return ingest.load_csv_lines(lines, schema, new_folder(spark, "csv-load"))


def json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and value type found in the JSON messages.

    A new field or a changed type indicates schema drift in the camera firmware.
    The objects are also written as Parquet with all discovered fields.
    """
    messages = DataFolder(spark, data_dir).messages()
    payloads = restore_json_files(messages, new_folder(spark, "json-lines"))
    return ingest.discover_json_fields(
        spark, payloads.path, new_folder(spark, "json-discovery")
    )


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that cannot be decoded, with the failure reason.

    Each is stored once with its original payload, so that it can be fixed and replayed. The
    dead-letter queue depth is recorded per reason.
    """
    messages = DataFolder(spark, data_dir).messages()
    return ingest.collect_dead_letters(messages, new_folder(spark, "dead-letters"))


def dead_letter_retry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry dead letters, also accepting quoted numbers and ISO timestamps; return the outcomes.

    Messages marked `recovered` move to the landed table; the rest remain queued unchanged.
    """
    tables = MessageTables(spark, new_folder(spark, "messages"))
    tables.load(DataFolder(spark, data_dir).messages())
    return tables.retry().outcomes


def detections_export_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as Parquet, CSV and JSON, then read back and summarize each export.

    The three summaries match if every format round-trips nulls, blanks, quotes and line breaks.
    """
    detections = DataFolder(spark, data_dir).detections()
    return ingest.export_detections(detections, new_folder(spark, "exports"))


def schema_enforced_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive with non-null columns and a typed timestamp; return the rejected rows.

    Values are never altered to fit the schema. `bad_columns` lists the columns that failed.
    """
    schema = build_schema(
        {**DEFAULT_SCHEMAS["detection_data"], DETECTED: "TimestampType"}
    )
    output_dir = new_folder(spark, "enforced")
    detections = DataFolder(spark, data_dir).detections()
    return write_with_schema_enforcement(
        detections, schema, Sink(f"{output_dir}/written"), Sink(f"{output_dir}/refused")
    )


def input_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive and lookup table rows that violate each input quality rule.

    Run it before the other jobs. Missing columns or wrong types raise instead of being counted.
    """
    data = DataFolder(spark, data_dir)
    quality_gate = QualityGate(spark, new_folder(spark, "input-check"))
    return quality_gate.check_inputs(
        data.as_stored("detections"), data.as_stored("locations")
    )


def output_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the standard ranking's rows that violate each output quality rule before publishing.

    Nulls and invalid ranks block publishing. Unknown locations and shared names are only reported.
    """
    data = DataFolder(spark, data_dir)
    quality_gate = QualityGate(spark, new_folder(spark, "output-check"))
    report, _ = quality_gate.check_and_publish(
        quality_gate.rank(data.detections(), data.locations())
    )
    return report
