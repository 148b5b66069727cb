"""Column expressions for a detection's event time, validity and lateness."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    translate,
    trim,
    unix_micros,
    unix_seconds,
    when,
)

from camtally.functions.clock import (
    MICROS_PER_SECOND,
    hour_start,
    is_valid_epoch,
    utc_date,
)
from camtally.functions.rules import any_of, first_failed_rule
from camtally.model import (
    ALLOWED_LATENESS_S,
    DETECTED,
    DETECTION_FIELDS,
    INGESTED,
    PUBLISHED,
)


def event_seconds() -> Column:
    """Return the event time in epoch seconds, or null if out of range (e.g. -1 or milliseconds)."""
    seconds = col(DETECTED)
    return when(is_valid_epoch(seconds), seconds)


def has_valid_event_time() -> Column:
    """Return a predicate for valid event times that can be pushed down to Parquet scans."""
    return is_valid_epoch(col(DETECTED))


def event_date() -> Column:
    return utc_date(event_seconds()).alias("event_date")


def event_hour() -> Column:
    return hour_start(event_seconds()).alias("hour_start")


def ingest_date() -> Column:
    return utc_date(unix_seconds(INGESTED)).alias("ingest_date")


def publish_date() -> Column:
    return utc_date(unix_seconds(PUBLISHED)).alias("publish_date")


def ingest_hour() -> Column:
    return hour_start(unix_seconds(INGESTED)).alias("hour_start")


def validity_rules() -> dict[str, Column]:
    """Map each validation rule name to its failure condition, which never evaluates to null."""
    rules = {f"null_{field}": isnull(field) for field in DETECTION_FIELDS}
    rules["time_range"] = isnotnull(DETECTED) & ~has_valid_event_time()
    return rules


def is_valid() -> Column:
    """Check that all five detection fields are non-null and the event time is in range."""
    return ~any_of(validity_rules().values())


def invalid_reason() -> Column:
    """Return the name of the first validation rule the row fails, or null if it is valid."""
    return first_failed_rule(validity_rules())


def lag_micros() -> Column:
    """Return the ingestion lag in microseconds; it can be negative if the camera clock is ahead."""
    return unix_micros(INGESTED) - event_seconds() * MICROS_PER_SECOND


def is_late(allowed_lateness_s: int = ALLOWED_LATENESS_S) -> Column:
    """Check that a delivery is valid and its ingestion lag exceeds `allowed_lateness_s`.

    Lateness is evaluated per row rather than against a global event-time watermark, so one camera
    whose clock is years ahead cannot cause every other camera's events to be marked late.
    """
    return is_valid() & (lag_micros() > allowed_lateness_s * MICROS_PER_SECOND)


def is_on_time(allowed_lateness_s: int = ALLOWED_LATENESS_S) -> Column:
    """Check that a delivery is valid and arrived within the allowed lateness."""
    return is_valid() & (lag_micros() <= allowed_lateness_s * MICROS_PER_SECOND)


def normalize_label(label: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other characters unchanged."""
    return translate(
        trim(label), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
