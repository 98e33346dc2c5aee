"""Periods, window bounds and timestamp formatting.

Spark's calendar functions depend on the session time zone. These use epoch microseconds instead,
so a job produces the same windows and keys wherever it runs.
"""

from datetime import UTC, datetime, timedelta
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewrank.functions.numbers import floor_div

# An origin at midnight on a Monday aligns minute, hour, day and week windows.
FIRST_MONDAY = datetime(1970, 1, 5, tzinfo=UTC)
_ORIGIN_MICROS = int(FIRST_MONDAY.timestamp()) * 1_000_000

MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


class Period(StrEnum):
    """Aggregation period for view counts. Windows are in UTC and weeks begin on Monday."""

    MINUTE = "Minute"
    HOUR = "Hour"
    DAY = "Day"
    WEEK = "Week"
    ALL_TIME = "AllTime"

    @property
    def length(self) -> timedelta:
        """The duration of one window."""
        if self is Period.ALL_TIME:
            raise ValueError("the AllTime period has no windows")
        return {"Minute": MINUTE, "Hour": HOUR, "Day": DAY, "Week": WEEK}[self]


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_window_index(timestamp: Column | str, length: timedelta) -> Column:
    """Return the index of the window containing ``timestamp``; adjacent windows differ by 1."""
    return floor_div(F.unix_micros(timestamp) - _ORIGIN_MICROS, to_micros(length))


def window_index_to_start(window_index: Column, length: timedelta) -> Column:
    """Return the start time for a window index; the inverse of :func:`to_window_index`."""
    return F.timestamp_micros(window_index * to_micros(length) + _ORIGIN_MICROS)


def floor_time(timestamp: Column | str, length: timedelta) -> Column:
    """Return the start of the UTC window of ``length`` that contains ``timestamp``."""
    epoch_micros = F.unix_micros(timestamp)
    offset_micros = F.pmod(epoch_micros - _ORIGIN_MICROS, F.lit(to_micros(length)))
    return F.timestamp_micros(epoch_micros - offset_micros)


def floor_datetime(timestamp: datetime, length: timedelta) -> datetime:
    """Floor a Python datetime to its UTC window start, like :func:`floor_time`."""
    return to_utc(timestamp) - (to_utc(timestamp) - FIRST_MONDAY) % length


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive values are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def is_between(time_col: str, since: datetime | None, until: datetime | None) -> Column:
    """Check whether a timestamp is in ``[since, until)``. ``None`` leaves that end unbounded."""
    meets_lower_bound = (
        F.lit(True) if since is None else F.col(time_col) >= to_utc(since)
    )
    return (
        meets_lower_bound
        if until is None
        else meets_lower_bound & (F.col(time_col) < to_utc(until))
    )


def shift_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed duration. Adding an interval would be affected by DST."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def window_bounds(start: Column | str, length: timedelta) -> list[Column]:
    """Return ``start_time`` and ``end_time`` columns for the half-open window from ``start``."""
    start = F.col(start) if isinstance(start, str) else start
    return [start.alias("start_time"), shift_time(start, length).alias("end_time")]


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), to_micros(DAY)).cast("int")
    )


def is_clock_hour() -> Column:
    """Check whether ``start_time`` and ``end_time`` span exactly one UTC clock hour."""
    is_hour_aligned = F.col("start_time") == floor_time("start_time", HOUR)
    return is_hour_aligned & (F.col("end_time") == shift_time("start_time", HOUR))


def floor_local_hour(timestamp: Column | str, time_zone: str) -> Column:
    """Floor a timestamp to the hour in ``time_zone`` by subtracting the local time past the hour."""
    local_micros = F.unix_micros(F.from_utc_timestamp(timestamp, time_zone))
    return F.timestamp_micros(
        F.unix_micros(timestamp) - F.pmod(local_micros, F.lit(to_micros(HOUR)))
    )


def format_local_minute(timestamp: Column | str, time_zone: str) -> Column:
    """An instant on the clock of ``zone``, like ``2025-03-09 03:00``."""
    return F.substring_index(
        _format_utc_seconds(F.from_utc_timestamp(timestamp, time_zone)), ":", 2
    )


def format_iso_millis(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC, truncated to milliseconds, e.g. ``2025-03-08T05:00:00.000Z``."""
    iso_seconds = F.replace(_format_utc_seconds(timestamp), F.lit(" "), F.lit("T"))
    millis = F.pmod(F.unix_millis(timestamp), F.lit(1000)).cast("string")
    return F.concat(iso_seconds, F.lit("."), F.lpad(millis, 3, "0"), F.lit("Z"))


def _format_utc_seconds(timestamp: Column | str) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")
