"""Strict parsers for timestamp and number strings. Invalid input returns null.

Spark's casts accept far more than these formats allow, so a regex validates the format first and
the cast only has to validate the calendar values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Components of an RFC 3339 date-time.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"

# Inclusive bounds of the years 1 to 9999, in epoch seconds.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 date, time and offset, truncating to microseconds."""
    matches_format = text.rlike(
        rf"\A{_DATE_PATTERN}[Tt]{_TIME_PATTERN}(?:[Zz]|{_OFFSET_PATTERN})\z"
    )
    uppercased = F.translate(text, "tz", "TZ")
    return F.when(
        matches_format,
        F.coalesce(text.try_cast("timestamp"), _parse_timestamp(uppercased)),
    )


def parse_utc_date(text: Column) -> Column:
    """Parse a date-only string as midnight UTC."""
    matches_format = text.rlike(rf"\A{_DATE_PATTERN}\z")
    return F.when(
        matches_format, F.concat(text, F.lit("T00:00:00Z")).try_cast("timestamp")
    )


def parse_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the years 1 to 9999."""
    return F.when(seconds.between(*_EPOCH_SECONDS_RANGE), F.timestamp_seconds(seconds))


def parse_export_timestamp(text: Column) -> Column:
    """Parse a ``T``- or space-separated timestamp, truncating to milliseconds. Defaults to UTC."""
    datetime_pattern = rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}"
    parsed_with_zone = F.when(
        text.rlike(rf"{datetime_pattern}(?:Z|{_OFFSET_PATTERN})\z"),
        _parse_timestamp(text),
    )
    parsed = parsed_with_zone.when(
        text.rlike(rf"{datetime_pattern}\z"),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )
    return F.timestamp_millis(F.unix_millis(parsed))


def parse_leading_integer(text: Column) -> Column:
    """Parse a leading 64-bit integer, skipping initial spaces; ``' 12 views'`` returns 12."""
    return F.regexp_substr(text, F.lit(r"\A *[+-]?\d+")).try_cast("bigint")


def _parse_timestamp(text: Column) -> Column:
    # The cast only supports offsets up to 18 hours, so subtract larger ones explicitly.
    local_time = F.concat(F.left(text, F.length(text) - 6), F.lit("Z")).try_cast(
        "timestamp"
    )
    offset = F.right(text, F.lit(6)).try_cast("interval hour to minute")
    return F.coalesce(text.try_cast("timestamp"), local_time - offset)
