"""String keys for windows and leaderboards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewrank.functions.times import format_iso_millis

HOURLY_BOARD_PREFIX = "hourly::"


def window_key() -> Column:
    """Format a row's window as ``<start>-<end>``."""
    return F.concat(
        format_iso_millis("start_time"), F.lit("-"), format_iso_millis("end_time")
    )


def hourly_board_key() -> Column:
    """Build the leaderboard key for a row's window: ``hourly::<start>::<end>``."""
    prefix = F.lit(HOURLY_BOARD_PREFIX)
    return F.concat(
        prefix,
        format_iso_millis("start_time"),
        F.lit("::"),
        format_iso_millis("end_time"),
    )


def is_hourly_board() -> Column:
    """Check whether ``board_key`` starts with the hourly prefix (case-sensitive)."""
    return F.col("board_key").startswith(HOURLY_BOARD_PREFIX)


def parse_board_window() -> list[Column]:
    """Parse ``start_time`` and ``end_time`` from ``board_key``; invalid parts become null."""
    parts = F.split("board_key", "::")
    return [
        F.get(parts, 1).try_cast("timestamp").alias("start_time"),
        F.get(parts, 2).try_cast("timestamp").alias("end_time"),
    ]
