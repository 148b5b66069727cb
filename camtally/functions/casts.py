"""Safe casts that return null instead of silently changing a value."""

from pyspark.sql import Column
from pyspark.sql.functions import timestamp_seconds, unix_seconds, when
from pyspark.sql.types import DataType, IntegralType, StringType, TimestampType

from camtally.functions.clock import is_valid_epoch


def parse_text(text: Column, target_type: DataType) -> Column:
    """Parse a string column as `target_type`.

    Integers must be digits with an optional sign; whitespace and exponents yield null.
    """
    if isinstance(target_type, StringType):
        return text
    if isinstance(target_type, IntegralType):
        return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(target_type))
    return text.try_cast(target_type)


def parse_utc_seconds(text: Column) -> Column:
    """The epoch seconds of a real time that is written exactly like 2025-04-10T07:00:00Z."""
    matches_format = text.rlike(r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z")
    return when(matches_format, unix_seconds(text.try_cast("timestamp")))


def cast_lossless(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast `value` to `target_type`, returning null if the cast fails or is lossy.

    Integers cast to timestamps are interpreted as epoch seconds.
    """
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType):
        return parse_text(value, target_type)
    if isinstance(source_type, IntegralType) and isinstance(target_type, TimestampType):
        return timestamp_seconds(when(is_valid_epoch(value), value))
    converted = value.try_cast(target_type)
    return when(converted.try_cast(source_type) == value, converted)
