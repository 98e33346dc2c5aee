"""Audit reports that account for every view and reconcile data between stores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrank.functions import times
from viewrank.functions.keys import is_hourly_board
from viewrank.functions.times import HOUR
from viewrank.operators.boards import entries_from_counts
from viewrank.operators.records import validate_requests, extract_ids
from viewrank.operators.views import is_self_view, filter_timestamped


def request_funnel(requests: DataFrame) -> DataFrame:
    """Count ``requests`` per arrival hour, split into rejected, self-views and counted."""
    is_valid = F.col("reason").isNull()
    by_hour = validate_requests(requests).groupBy(
        times.floor_time("received_at", HOUR).alias("start_time")
    )
    return by_hour.agg(
        F.count("*").alias("requests"),
        F.count_if(~is_valid).alias("rejected"),
        F.count_if(is_valid & is_self_view()).alias("self_views"),
        F.count_if(is_valid & ~is_self_view()).alias("counted"),
    )


def find_totals_mismatches(totals: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return videos whose total is not the sum of their window counts, each with a ``finding``."""
    sums = hourly.groupBy("video_id").agg(F.sum("view_count").alias("hourly_sum"))
    total = F.col("views_count")
    hourly_sum = F.col("hourly_sum")
    finding = (
        F.when(total.isNull(), "no_total")
        .when(hourly_sum.isNull(), "no_hours")
        .when(total > hourly_sum, "total_ahead")
        .when(total < hourly_sum, "total_behind")
    )
    joined = totals.join(sums, "video_id", "full")
    findings = joined.withColumns(
        {"difference": total - hourly_sum, "finding": finding}
    )
    return findings.filter(F.col("finding").isNotNull())


def find_board_mismatches(entries: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return the hourly leaderboard entries that are ``missing``, ``extra`` or ``stale``."""
    expected = entries_from_counts(hourly).withColumnRenamed("score", "view_count")
    score = F.col("score")
    view_count = F.col("view_count")
    finding = (
        F.when(score.isNull(), "missing")
        .when(view_count.isNull(), "extra")
        .when(score != view_count, "stale")
    )
    joined = entries.filter(is_hourly_board()).join(
        expected, ["board_key", "video_id"], "full"
    )
    return joined.withColumn("finding", finding).filter(F.col("finding").isNotNull())


def arrival_delays(views: DataFrame) -> DataFrame:
    """Count views by the whole ``lateness_hours`` needed to include them in their hourly window.

    A view that arrives during or before its event hour has zero lateness. ``kept_share`` is the
    fraction of all timestamped views that this much allowed lateness would retain.
    """
    delay_hours = times.to_window_index("arrived_at", HOUR) - times.to_window_index(
        "viewed_at", HOUR
    )
    lateness = F.greatest(delay_hours, F.lit(0)).alias("lateness_hours")
    timestamped = filter_timestamped(views)
    delays = timestamped.groupBy(lateness).agg(F.count("*").alias("views"))
    # Both unpartitioned windows run over the histogram, which has only one row per hour of delay.
    running_total = F.sum("views").over(Window.orderBy("lateness_hours"))
    return delays.withColumn(
        "kept_share", running_total / F.sum("views").over(Window.partitionBy())
    )


def count_key_mismatches(records: DataFrame) -> DataFrame:
    """Count the records in each topic partition by whether their key matches their video ID."""
    key = F.col("msg_key")
    is_readable = F.col("readable")
    expected_key = F.col("video_id").cast("binary")
    by_partition = extract_ids(records, ["video_id"]).groupBy("msg_partition")
    return by_partition.agg(
        F.count("*").alias("records"),
        F.count_if(is_readable & (key == expected_key)).alias("keyed_by_video"),
        F.count_if(is_readable & (key != expected_key)).alias("other_key"),
        F.count_if(is_readable & key.isNull()).alias("no_key"),
        F.count_if(~is_readable).alias("unreadable"),
    )
