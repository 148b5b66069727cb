"""UTC calendar arithmetic on epoch seconds, independent of the session's time zone."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    weekday,
    when,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

MAX_EPOCH_SECONDS = 253_402_300_799  # 9999-12-31 23:59:59


def day_start_epoch(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return calendar.timegm(day.timetuple())


def to_clamped_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp for comparison, clamping values that would overflow."""
    limit = (1 << 63) // MICROS_PER_SECOND
    clamped = (
        when(seconds > limit, limit).when(seconds < -limit, -limit).otherwise(seconds)
    )
    return timestamp_seconds(clamped)


def is_valid_epoch(seconds: Column) -> Column:
    """Check whether epoch seconds fall within the years 1970 to 9999."""
    return seconds.between(0, MAX_EPOCH_SECONDS)


def floor_to(value: Column, step: int) -> Column:
    """Round an integer column down to a multiple of `step`."""
    return value - pmod(value, lit(step))


def utc_date(seconds: Column) -> Column:
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))


def hour_start(seconds: Column) -> Column:
    return timestamp_seconds(floor_to(seconds, SECONDS_PER_HOUR))


def hour_of_day(seconds: Column) -> Column:
    return (pmod(seconds, lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))
