"""Count views per video in tumbling windows or for all time.

Every count is a plain aggregation, which Spark partially aggregates before the shuffle, so a hot
video shuffles only one row per task and window.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrank.functions import times
from viewrank.functions.times import HOUR, Period
from viewrank.operators.views import filter_timestamped
from viewrank.schemas import WINDOW_AND_VIDEO


def to_unit_counts(views: DataFrame) -> DataFrame:
    """Convert each view to a count of 1 starting at ``viewed_at``, for operators that sum counts."""
    unit_count = F.lit(1).alias("view_count")
    return views.select(F.col("viewed_at").alias("start_time"), "video_id", unit_count)


def count_per_period(views: DataFrame, period: Period) -> DataFrame:
    """Compute ``view_count`` per window and video, excluding views with a null ``viewed_at``."""
    return roll_up(to_unit_counts(filter_timestamped(views)), period)


def count_all_time(views: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute ``views_count`` by video and any ``per`` columns, regardless of event time."""
    return views.groupBy(*per, "video_id").agg(F.count("*").alias("views_count"))


def roll_up(counts: DataFrame, period: Period) -> DataFrame:
    """Sum window counts to a longer period, assigning each row entirely by its start time."""
    start = times.floor_time("start_time", period.length).alias("start_time")
    sums = counts.groupBy(start, "video_id").agg(
        F.sum("view_count").alias("view_count")
    )
    return sums.select(
        *times.window_bounds("start_time", period.length), "video_id", "view_count"
    )


def roll_up_periods(counts: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Roll up each period from the next shorter one and union them, tagged by ``period_name``."""
    rollups = []
    for period in sorted(periods, key=lambda p: p.length):
        counts = roll_up(counts, period)
        rollups.append(counts.select(F.lit(period.value).alias("period_name"), "*"))
    return reduce(DataFrame.unionByName, rollups)


def count_per_local_hour(views: DataFrame, time_zone: str) -> DataFrame:
    """Compute ``view_count`` per video and local hour in ``time_zone``, shown as ``local_start``."""
    start = times.floor_local_hour("viewed_at", time_zone).alias("start_time")
    timestamped = filter_timestamped(views)
    counts = timestamped.groupBy(start, "video_id").agg(
        F.count("*").alias("view_count")
    )
    return counts.select(
        *times.window_bounds("start_time", HOUR),
        times.format_local_minute("start_time", time_zone).alias("local_start"),
        "video_id",
        "view_count",
    )


def compute_arrival_deltas(
    views: DataFrame, batch_period: Period = Period.HOUR
) -> DataFrame:
    """Compute each video's ``delta`` per arrival batch and its running total, ``total_after``.

    The running total reads one row per batch, so its work per video is bounded by the batch count.
    """
    batch_start = times.floor_time("arrived_at", batch_period.length).alias(
        "batch_start"
    )
    deltas = views.groupBy(batch_start, "video_id").agg(F.count("*").alias("delta"))
    running_window = Window.partitionBy("video_id").orderBy("batch_start")
    return deltas.withColumn("total_after", F.sum("delta").over(running_window))


def sum_feed(feed: DataFrame) -> DataFrame:
    """Sum view counts per window and video, keeping the lowest feed ID as ``first_feed_id``."""
    return feed.groupBy(*WINDOW_AND_VIDEO).agg(
        F.sum("view_count").alias("view_count"), F.min("feed_id").alias("first_feed_id")
    )


def sum_trailing_hours(hourly: DataFrame, as_of: datetime, hours: int) -> DataFrame:
    """Sum each video's views in the last ``hours`` complete clock hours and count those with data."""
    end = times.floor_datetime(as_of, HOUR)
    start = end - hours * HOUR
    in_range = (F.col("start_time") >= start) & (F.col("start_time") < end)
    sums = (
        hourly.filter(in_range & times.is_clock_hour())
        .groupBy("video_id")
        .agg(
            F.sum("view_count").alias("view_count"),
            F.count("*").cast("int").alias("hours_present"),
        )
    )
    return sums.select(
        F.lit(start).alias("start_time"), F.lit(end).alias("end_time"), "*"
    )
