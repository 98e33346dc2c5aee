"""Leaderboards as rows of ``board_key``, ``video_id`` and ``score``: one board per window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.functions import parsing, times
from viewrank.functions.keys import hourly_board_key
from viewrank.operators.checks import (
    with_rejection_reason,
    select_with_pushdown_barrier,
    missing_column_reason,
)
from viewrank.operators.ordering import top_k, collect_list_by_rank
from viewrank.operators.ranking import order_by_score_then_id
from viewrank.schemas import WINDOW, WINDOW_AND_VIDEO


def validate_export(lines: DataFrame) -> DataFrame:
    """Parse export lines into typed window counts, with a rejection ``reason`` for invalid ones.

    The ``received`` struct preserves each line's raw values.
    """
    parsed_cols = {
        bound: parsing.parse_export_timestamp(F.col(bound)) for bound in WINDOW
    }
    parsed_cols["view_count"] = parsing.parse_leading_integer(F.col("view_count"))
    with_raw = lines.withColumn("received", F.struct("*"))
    typed = select_with_pushdown_barrier(
        with_raw, ["line_id", "video_id", "received"], parsed_cols
    )
    return with_rejection_reason(
        typed, missing_column_reason([*WINDOW_AND_VIDEO, "view_count"])
    )


def entries_from_counts(counts: DataFrame) -> DataFrame:
    """Build board entries from window counts, keeping the highest score if windows share a key."""
    return _to_board_entries(counts, F.max("view_count"))


def drop_near_hour_windows(counts: DataFrame) -> DataFrame:
    """Drop windows that are off a clock hour by under a millisecond and share its board key."""
    start, end = _truncate_window_to_millis()
    hour = times.floor_time("start_time", times.HOUR)
    shares_hour_key = (start == hour) & (end == times.shift_time(hour, times.HOUR))
    return counts.filter(times.is_clock_hour() | ~shares_hour_key)


def entries_from_lines(lines: DataFrame) -> DataFrame:
    """Build board entries from parsed export lines, keeping the last score of duplicate members."""
    return _to_board_entries(lines, F.max_by("view_count", "line_id"))


def get_board_keys(counts: DataFrame) -> DataFrame:
    """Return the distinct board keys for the given window counts."""
    windows = counts.select(*_truncate_window_to_millis()).distinct()
    return windows.select(hourly_board_key().alias("board_key"))


def top_k_per_board(entries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` members of each board, breaking ties by descending ID."""
    top_entries = top_k(entries, k, order_by_score_then_id("score"), ["board_key"])
    return top_entries.select("board_key", "place", "video_id", "score")


def summarize_boards(entries: DataFrame, k: int) -> DataFrame:
    """Return one row per board with its number of ``members`` and its top ``k`` as ``top_ids``."""
    sizes = entries.groupBy("board_key").agg(F.count("*").alias("members"))
    top_ids = collect_list_by_rank(F.col("video_id")).alias("top_ids")
    return sizes.join(
        top_k_per_board(entries, k).groupBy("board_key").agg(top_ids), "board_key"
    )


def _truncate_window_to_millis() -> list[Column]:
    return [times.floor_time(bound, times.MILLISECOND).alias(bound) for bound in WINDOW]


def _to_board_entries(counts: DataFrame, score: Column) -> DataFrame:
    # Group by the window bounds, which are equivalent to the board key but far cheaper to shuffle.
    scores = counts.groupBy(*_truncate_window_to_millis(), "video_id").agg(
        score.alias("score")
    )
    return scores.select(hourly_board_key().alias("board_key"), "video_id", "score")
