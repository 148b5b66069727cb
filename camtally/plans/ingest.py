"""Load CSV exports and JSON messages, and export detections."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from camtally.model import (
    CAMERA,
    DETECTED,
    DETECTION,
    DETECTION_SCHEMA,
    ITEM,
    LOCATION,
    MESSAGE,
    PUBLISHED,
)
from camtally.operators.ranking import count_rows
from camtally.session import cached, run_concurrently
from camtally.sources.decoding import (
    REASON,
    decode_csv,
    decode_json,
    get_json_type,
    parse_json_objects,
)
from camtally.sources.files import FORMATS, Sink, Source
from camtally.sources.workspace import new_folder


def load_csv_lines(lines: DataFrame, schema: StructType, folder: str) -> DataFrame:
    """Write valid lines to `<folder>/loaded` and invalid lines to `<folder>/quarantine`.

    Returns the status of each non-header line, read from the written output: `ok` with its typed
    values, or the rejection reason.
    """
    with cached(
        decode_csv(lines.filter("line_no != 1"), "line_text", schema)
    ) as decoded:
        valid_rows = decoded.filter(isnull(REASON)).select("line_id", *schema.names)
        invalid_rows = decoded.filter(isnotnull(REASON)).select(*lines.columns, REASON)
        loaded, quarantined = run_concurrently(
            lines.sparkSession,
            lambda: Sink(f"{folder}/loaded").store(valid_rows),
            lambda: Sink(f"{folder}/quarantine").store(invalid_rows),
        )
    return loaded.select(
        "line_id", lit("ok").alias("status"), *schema.names
    ).unionByName(
        quarantined.select("line_id", col(REASON).alias("status")),
        allowMissingColumns=True,
    )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return one row per undecodable message, with the failure reason and original payload."""
    failed = decode_json(messages, "payload", DETECTION_SCHEMA).filter(
        isnotnull(REASON)
    )
    delivery_counts = count_rows(
        failed, [MESSAGE, PUBLISHED, REASON, "payload"], "n_deliveries"
    )
    return delivery_counts.select(MESSAGE, PUBLISHED, REASON, "n_deliveries", "payload")


def compute_queue_depth(failed_messages: DataFrame) -> DataFrame:
    """Return the dead-letter count and oldest publish time per failure reason."""
    return failed_messages.groupBy(REASON).agg(
        count("*").alias("n_messages"), F.min(PUBLISHED).alias("oldest_published_at")
    )


def collect_dead_letters(messages: DataFrame, folder: str) -> DataFrame:
    """Write `<folder>/dead_letters` and `<folder>/depth`; return the stored dead letters."""
    failed_messages = Sink(f"{folder}/dead_letters").store(dead_letters(messages))
    Sink(f"{folder}/depth").write(compute_queue_depth(failed_messages))
    return failed_messages


def discover_json_fields(
    spark: SparkSession, input_path: str, folder: str
) -> DataFrame:
    """Count each top-level field by JSON type to detect schema drift in JSON Lines files.

    The report is written to `<folder>/fields`; lines that are not a single object count as
    `corrupt`. Objects are written to `<folder>/objects` as Parquet, using a schema inferred from
    all of them.
    """
    # JSON keys are case-sensitive and may repeat. Use a new session to preserve the caller's config.
    json_session = spark.newSession()
    json_session.conf.set("spark.sql.caseSensitive", "true")
    json_session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    parsed = parse_json_objects(
        json_session.read.text(input_path), "value", VariantType(), "parsed"
    )
    is_object = col("value").rlike(r"\A\s*\{")
    objects = parsed.select(when(is_object, col("parsed")).alias("object"))
    fields = objects.select(
        isnull("object").alias("is_corrupt"),
        explode_outer(col("object").cast("map<string, variant>")).alias(
            "field_name", "member"
        ),
    )
    json_type = when(col("is_corrupt"), "corrupt").otherwise(
        coalesce(get_json_type(col("member")), lit("null"))
    )
    report = count_rows(
        fields.filter("is_corrupt OR field_name IS NOT NULL"),
        ["field_name", json_type.alias("json_kind")],
        "n_rows",
    )

    valid_json = Source(new_folder(spark, "json-objects"), "json")

    def infer_schema() -> StructType:
        objects.dropna().select(to_json("object")).write.text(valid_json.path)
        return valid_json.read(json_session).schema

    report_sink = Sink(f"{folder}/fields")
    stored_report, inferred_schema = run_concurrently(
        json_session, lambda: report_sink.store(report), infer_schema
    )
    # Schema inference drops fields that contain only empty objects, so add them back as strings.
    field_names = stored_report.select("field_name").dropna().distinct()
    missing_fields = field_names.filter(
        ~col("field_name").isin(inferred_schema.names)
    ).collect()
    schema = StructType(
        [
            *inferred_schema,
            *(StructField(row[0], StringType()) for row in missing_fields),
        ]
    )
    if schema.names:
        Sink(f"{folder}/objects").write(
            json_session.read.schema(schema).json(valid_json.path)
        )
    return report_sink.read_back(spark, report.schema)


def export_detections(
    detections: DataFrame,
    folder: str,
    formats: Sequence[str] = FORMATS,
    gzip_text: bool = True,
) -> DataFrame:
    """Export to `<folder>/<format>`, read each export back, and summarize it by item.

    Matching summaries across formats show that labels, nulls and numbers round-trip correctly.
    CSV and JSON are gzip-compressed unless `gzip_text` is False; uncompressed, they are roughly
    twenty times the size of the archive.
    """
    sinks = [
        Sink(f"{folder}/{name.lower()}", name, gzip_text=gzip_text) for name in formats
    ]
    writes = [partial(sink.store, detections) for sink in sinks]
    exports = run_concurrently(detections.sparkSession, *writes)
    tagged_exports = (
        df.withColumn("file_format", lit(sink.format))
        for sink, df in zip(sinks, exports)
    )
    n_nulls = sum(
        count_if(isnull(name)) for name in (LOCATION, CAMERA, DETECTION, DETECTED)
    )
    return (
        reduce(DataFrame.unionByName, tagged_exports)
        .groupBy("file_format", ITEM)
        .agg(
            count("*").alias("n_rows"),
            n_nulls.alias("n_null_values"),
            F.min(DETECTION).alias("min_detection_oid"),
            F.max(DETECTED).alias("max_timestamp_detected"),
        )
    )
