"""Ranking trends over time, computed from stored window counts."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrank.functions import times
from viewrank.functions.numbers import floor_log2, power_of_two
from viewrank.functions.times import DAY, HOUR
from viewrank.operators.joins import join_skewed_groups
from viewrank.operators.ordering import top_k, collect_list_by_rank
from viewrank.operators.ranking import order_by_score_then_id, top_with_ties
from viewrank.schemas import WINDOW
from viewrank.sources.scratch import materialize

# Depths evaluated per scan of the leaderboards. Starting from 3, one pass reaches 768.
_DEPTHS_PER_PASS = 9


def compute_hourly_rank_changes(hourly: DataFrame, k: int) -> DataFrame:
    """Full-join each clock hour's top ``k`` with the previous hour's, as ``previous_place``."""
    top_videos = top_k(
        hourly.filter(times.is_clock_hour()),
        k,
        order_by_score_then_id(),
        ["start_time"],
    )
    current = top_videos.select("start_time", "video_id", "place")
    previous = top_videos.select(
        times.shift_time("start_time", HOUR).alias("start_time"),
        "video_id",
        F.col("place").alias("previous_place"),
    )
    joined = current.join(previous, ["start_time", "video_id"], "full")
    return joined.join(current, "start_time", "left_semi")


def find_hourly_streaks(hourly: DataFrame, k: int) -> DataFrame:
    """Return every streak of consecutive clock hours in which a video ranked ``k`` or better."""
    top_videos = top_with_ties(
        hourly.filter(times.is_clock_hour()), k, "view_count", ["start_time"]
    )
    # Gaps and islands: with at most one row per video-hour, hour - row number is fixed per streak.
    window = Window.partitionBy("video_id").orderBy("start_time")
    streak_id = times.to_window_index("start_time", HOUR) - F.row_number().over(window)
    streaks = top_videos.withColumn("run", streak_id).groupBy("video_id", "run")
    return streaks.agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.count("*").cast("int").alias("run_hours"),
        F.sum("view_count").alias("view_count"),
    ).drop("run")


def cumulative_top_k(counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` videos by cumulative views at the end of each day that has rows.

    A video's running total is valid until its next day with data, and forward-filling it would
    produce one row per video per day. Instead, each validity interval is covered by two blocks
    whose length is a power of two. Totals in the same block apply to the same days, so only each
    block's top ``k`` are exploded into daily rows. Totals need not increase monotonically.
    """
    day = F.col("day")
    dated_counts = counts.withColumn("day", times.to_window_index("start_time", DAY))
    days = dated_counts.select("day").distinct()
    daily = dated_counts.groupBy("day", "video_id").agg(
        F.sum("view_count").alias("view_count")
    )

    window = Window.partitionBy("video_id").orderBy("day")
    intervals = daily.withColumns(
        {
            "views_count": F.sum("view_count").over(window),
            "until": F.lead(day).over(window),
        }
    ).withColumn("until", F.coalesce("until", days.agg(F.max(day) + 1).scalar()))

    block_length = F.col("reach")
    blocks = intervals.withColumn(
        "reach", power_of_two(floor_log2(F.col("until") - day))
    ).select(
        F.explode(F.array_distinct(F.array(day, F.col("until") - block_length))).alias(
            "day"
        ),
        "reach",
        "video_id",
        "views_count",
    )
    order_by = order_by_score_then_id("views_count")
    candidates = top_k(blocks, k, order_by, ["day", "reach"]).select(
        F.explode(F.sequence(day, day + block_length - 1)).alias("day"),
        "video_id",
        "views_count",
    )
    top_videos = top_k(
        candidates.join(days, "day", "left_semi").distinct(), k, order_by, ["day"]
    )
    view_day = times.utc_date(times.window_index_to_start(day, DAY)).alias("view_day")
    return top_videos.select(view_day, "place", "video_id", "views_count")


def find_depth_for_daily_top_k(
    counts: DataFrame, k: int, first_depth: int
) -> DataFrame:
    """Find the read depth at which each day's merged leaderboards give its exact top ``k``.

    The depth doubles from ``first_depth``. The result has the first ``board_depth`` that matches,
    the number of depths tried (``rounds``) and the ``rows_read`` at that depth. Every day
    converges, at worst once its leaderboards are read in full. Each pass evaluates several depths,
    and only unresolved days continue to the next pass.
    """
    dated_counts = counts.withColumn("view_day", times.utc_date("start_time"))
    expected = materialize(
        _merge_top_k_lists(dated_counts, k, ["view_day"]), "daily-lists"
    )
    pending_counts, results = dated_counts, []
    while True:
        completed_rounds = len(results) * _DEPTHS_PER_PASS
        resolved = materialize(
            _evaluate_depths(
                pending_counts, expected, k, first_depth, completed_rounds
            ),
            "depths",
        )
        results.append(resolved)
        expected = expected.join(resolved, "view_day", "left_anti")
        num_pending_days = expected.count()
        if not num_pending_days:
            return reduce(DataFrame.unionByName, results)
        pending_counts = join_skewed_groups(
            dated_counts, expected.select("view_day"), ["view_day"], num_pending_days
        )


def _merge_top_k_lists(counts: DataFrame, k: int, per: list[str]) -> DataFrame:
    totals = counts.groupBy(*per, "video_id").agg(
        F.sum("view_count").alias("view_count")
    )
    top_videos = top_k(totals, k, order_by_score_then_id(), per)
    return top_videos.groupBy(*per).agg(
        collect_list_by_rank(F.col("video_id")).alias("leaders")
    )


def _evaluate_depths(
    counts: DataFrame,
    expected: DataFrame,
    k: int,
    first_depth: int,
    completed_rounds: int,
) -> DataFrame:
    last_round = completed_rounds + _DEPTHS_PER_PASS
    ranked = top_k(
        counts, first_depth * 2 ** (last_round - 1), order_by_score_then_id(), WINDOW
    )
    ranked = materialize(
        ranked.select("view_day", "place", "video_id", "view_count"), "heads"
    )
    depth = first_depth * power_of_two(F.col("rounds") - 1)
    rounds = F.explode(F.sequence(F.lit(completed_rounds + 1), F.lit(last_round)))
    scanned = ranked.withColumn("rounds", rounds).filter(F.col("place") <= depth)

    matches = _merge_top_k_lists(scanned, k, ["view_day", "rounds"]).join(
        expected, ["view_day", "leaders"]
    )
    first_matches = matches.groupBy("view_day").agg(F.min("rounds").alias("rounds"))
    row_counts = scanned.groupBy("view_day", "rounds").agg(
        F.count("*").alias("rows_read")
    )
    resolved = first_matches.join(row_counts, ["view_day", "rounds"])
    return resolved.select(
        "view_day", depth.alias("board_depth"), "rounds", "rows_read"
    )
