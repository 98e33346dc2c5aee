"""Queries that rank, sort and assign row numbers across whole tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.operators.counts import sum_feed
from viewrank.operators.leaders import most_and_least_viewed
from viewrank.operators.ordering import skip_top_rows, top_k, with_row_number
from viewrank.operators.ranking import (
    order_by_score_then_id,
    rank_by_tie_rules,
    with_rank,
)
from viewrank.plans import sql_parts as sql
from viewrank.schemas import WINDOW
from viewrank.sources.inputs import read_input

_EXTREMES = """count(*) AS members,
       min(entry).video_id AS min_video_id, min(entry).score AS min_count,
       max(entry).video_id AS max_video_id, max(entry).score AS max_count"""


def rank_videos_in_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the rows of the hourly table by view count, partitioned by window start."""
    return with_rank(
        read_input(spark, sf_dir, "hourly_views"), "view_count", ["start_time"]
    )


RANK_VIDEOS_IN_WINDOW_SQL = f"""
WITH {sql.HOURLY}
SELECT *, rank() OVER (PARTITION BY start_time ORDER BY view_count DESC) AS rnk FROM hourly
"""


def compare_tie_rules(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Compare the feed's top k videos per window under all three tie-handling rules."""
    window_counts = sum_feed(read_input(spark, sf_dir, "count_feed").dropna())
    return rank_by_tie_rules(window_counts, k, "first_feed_id").drop("first_feed_id")


COMPARE_TIE_RULES_SQL = f"""
WITH {sql.FEED_SUMS}, placed AS (
    SELECT *, rank() OVER (PARTITION BY start_time ORDER BY view_count DESC)::INT AS tied,
           row_number() OVER (PARTITION BY start_time, end_time
                              ORDER BY view_count DESC, first_feed_id)::INT AS first_seen,
           {sql.row_number_sql("start_time, end_time")} AS board
    FROM feed_sums
)
SELECT start_time, end_time, video_id, view_count, if(tied <= 3, tied, NULL) AS tied_rank,
       if(first_seen <= 3, first_seen, NULL) AS first_seen_place,
       if(board <= 3, board, NULL) AS board_place
FROM placed WHERE least(tied, first_seen, board) <= 3
"""


def window_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count and the most and least viewed video for each stored window."""
    return most_and_least_viewed(
        read_input(spark, sf_dir, "hourly_views"), "view_count", WINDOW
    )


WINDOW_EXTREMES_SQL = f"""
WITH {sql.HOURLY}
SELECT start_time, end_time, {_EXTREMES}
FROM (SELECT *, struct_pack(score := view_count, video_id) AS entry FROM hourly)
GROUP BY start_time, end_time
"""


def totals_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row count and the most and least viewed video in the totals table."""
    return most_and_least_viewed(read_input(spark, sf_dir, "videos"), "views_count")


TOTALS_EXTREMES_SQL = f"""
SELECT {_EXTREMES}
FROM (
    SELECT if(views_count IS NULL, NULL, struct_pack(score := views_count, video_id)) AS entry
    FROM videos)
"""


def largest_hourly_rows(spark: SparkSession, sf_dir: str, k: int = 100) -> DataFrame:
    """Return the k hourly rows with the most views, breaking ties by earliest window."""
    hourly_counts = read_input(spark, sf_dir, "hourly_views")
    order_by = [
        F.desc("view_count"),
        F.asc("start_time"),
        F.asc("end_time"),
        F.desc("video_id"),
    ]
    return top_k(hourly_counts, k, order_by).select("place", *hourly_counts.columns)


LARGEST_HOURLY_ROWS_SQL = f"""
WITH {sql.HOURLY}
SELECT row_number() OVER (ORDER BY view_count DESC, start_time, end_time, video_id DESC)::INT
           AS place, *
FROM hourly QUALIFY place <= 100
"""


def drain_totals_in_order(
    spark: SparkSession, sf_dir: str, removed: int = 10
) -> DataFrame:
    """Return the full all-time ranking, skipping the first ``removed`` rows."""
    totals = read_input(spark, sf_dir, "videos")
    return skip_top_rows(totals, order_by_score_then_id("views_count"), removed).select(
        "place", *totals.columns
    )


DRAIN_TOTALS_IN_ORDER_SQL = f"""
SELECT {sql.row_number_sql(None, "views_count")}::BIGINT AS place, * FROM videos QUALIFY place > 10
"""


def replay_views_in_time_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number all archived views by event time, giving a replay order with no late events."""
    events = read_input(spark, sf_dir, "view_events")
    sort_cols = ("viewed_at", "arrived_at", "video_id", "user_id", "owner_id")
    numbered_events = with_row_number(
        events, [F.asc_nulls_last(name) for name in sort_cols]
    )
    return numbered_events.select("place", *events.columns)


REPLAY_VIEWS_IN_TIME_ORDER_SQL = """
SELECT row_number() OVER (
           ORDER BY e.viewed_at NULLS LAST, e.arrived_at, video_id NULLS LAST, user_id NULLS LAST,
                    owner_id NULLS LAST) AS place,
       user_id, video_id, owner_id,
       timezone('UTC', viewed_at) AS viewed_at, timezone('UTC', arrived_at) AS arrived_at
FROM view_events e
"""
