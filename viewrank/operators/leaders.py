"""Top-k queries for the most viewed videos in a period."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.functions import times
from viewrank.functions.keys import window_key
from viewrank.functions.times import Period
from viewrank.operators.counts import to_unit_counts, count_all_time, count_per_period
from viewrank.operators.joins import join_skewed_groups
from viewrank.operators.ordering import compute_min_max, top_k, collect_list_by_rank
from viewrank.operators.ranking import (
    order_by_score_then_sequence,
    order_by_score_then_id,
)
from viewrank.operators.sliding import SlidingWindow, sliding_top_k
from viewrank.operators.views import filter_timestamped
from viewrank.schemas import WINDOW
from viewrank.sources.scratch import materialize

# 2^14 registers give a standard error of 0.8% for 8 KB per counted group.
_HLL_LG_CONFIG_K = 14


def get_top_k(
    views: DataFrame,
    k: int,
    period: Period | str,
    as_of: datetime | None = None,
    slide: timedelta | None = None,
) -> DataFrame:
    """Return the ``k`` most viewed videos with their ``place``; ties go to the larger id.

    ``views`` must have ``video_id`` and ``viewed_at``. Windows are tumbling, or sliding if
    ``slide`` is given. Without ``as_of``, every window is returned. With it, only one is: the
    tumbling window containing that time, or the latest sliding window that has ended by then.
    ``AllTime`` is not windowed and includes every view.
    """
    period = Period(period)
    if period is Period.ALL_TIME:
        if slide is not None:
            raise ValueError("the AllTime period cannot slide")
        return top_k_all_time(count_all_time(views), k)
    if as_of is not None:
        return _top_k_between(views, k, *window_as_of(period, as_of, slide))
    if slide is None:
        return top_k_per_window(count_per_period(views, period), k)
    return sliding_top_k(
        to_unit_counts(filter_timestamped(views)),
        k,
        SlidingWindow(period.length, slide),
    )


def window_as_of(
    period: Period, as_of: datetime, slide: timedelta | None = None
) -> tuple[datetime, datetime]:
    """Return the bounds of the current tumbling or last completed sliding window at ``as_of``."""
    if slide is None:
        start = times.floor_datetime(as_of, period.length)
    elif slide <= timedelta(0) or period.length % slide:
        raise ValueError("a sliding window must be a whole number of steps long")
    else:
        start = times.floor_datetime(as_of, slide) - period.length
    return start, start + period.length


def top_k_per_window(counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` videos by view count in each window."""
    top_videos = top_k(counts, k, order_by_score_then_id(), WINDOW)
    return top_videos.select(*WINDOW, "place", "video_id", "view_count")


def top_k_all_time(totals: DataFrame, k: int, per: tuple[str, ...] = ()) -> DataFrame:
    """Return the top ``k`` videos by total views, overall or per group, excluding null totals."""
    non_null_totals = totals.filter(F.col("views_count").isNotNull())
    top_videos = top_k(non_null_totals, k, order_by_score_then_id("views_count"), per)
    return top_videos.select(*per, "place", "video_id", "views_count")


def top_k_with_view_share(counts: DataFrame, k: int) -> DataFrame:
    """Return :func:`top_k_per_window` with each video's ``view_share`` of its window's views."""
    totals = counts.groupBy(*WINDOW).agg(F.sum("view_count").alias("all_views"))
    joined = top_k_per_window(counts, k).join(totals, list(WINDOW))
    share = F.try_divide("view_count", "all_views")
    return joined.withColumn("view_share", share).drop("all_views")


def top_k_with_unique_viewers(views: DataFrame, k: int, period: Period) -> DataFrame:
    """Return each window's top ``k`` with an estimate of distinct, non-anonymous ``viewers``.

    The top videos are selected first, so HyperLogLog sketches are built only for their views.
    """
    top_videos = materialize(get_top_k(views, k, period), "leaders")
    start = times.floor_time("viewed_at", period.length).alias("start_time")
    viewer = F.nullif("user_id", F.lit("")).alias("viewer")
    unique_viewers = F.hll_sketch_estimate(F.hll_sketch_agg("viewer", _HLL_LG_CONFIG_K))
    top_video_views = join_skewed_groups(
        views.select(start, "video_id", viewer, "viewed_at"),
        top_videos,
        ["start_time", "video_id"],
        rows_at_most=top_videos.count(),
        spread_by=["viewer", "viewed_at"],
    )
    return top_video_views.groupBy(*top_videos.columns).agg(
        unique_viewers.alias("viewers")
    )


def collect_top_k_per_window(counts: DataFrame, k: int, sequence_col: str) -> DataFrame:
    """Return one row per window with its key and a ``top_videos`` array; first seen wins ties."""
    ranked = top_k(counts, k, order_by_score_then_sequence(sequence_col), WINDOW)
    top_videos = collect_list_by_rank(F.struct("video_id", "view_count")).alias(
        "top_videos"
    )
    return ranked.groupBy(*WINDOW).agg(window_key().alias("window_key"), top_videos)


def most_and_least_viewed(
    counts: DataFrame, score_col: str, per: tuple[str, ...] = ()
) -> DataFrame:
    """Return the row count and the most and least viewed videos, overall or per group."""
    sort_key = F.when(F.col(score_col).isNotNull(), F.struct(score_col, "video_id"))
    return compute_min_max(counts, sort_key, per).select(
        *per,
        "members",
        F.col("smallest.video_id").alias("min_video_id"),
        F.col(f"smallest.{score_col}").alias("min_count"),
        F.col("largest.video_id").alias("max_video_id"),
        F.col(f"largest.{score_col}").alias("max_count"),
    )


def _top_k_between(
    views: DataFrame, k: int, start: datetime, end: datetime
) -> DataFrame:
    window_views = views.filter(times.is_between("viewed_at", start, end))
    top_videos = top_k_all_time(count_all_time(window_views), k)
    bounds = F.lit(start).alias("start_time"), F.lit(end).alias("end_time")
    return top_videos.select(
        *bounds, "place", "video_id", F.col("views_count").alias("view_count")
    )
