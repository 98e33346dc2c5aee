"""Queries that run the streaming jobs over all of their input and return the stored output.

Where late data makes arrival order matter, the input is replayed to the job in daily batches.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.times import is_clock_hour
from viewrank.operators.audits import arrival_delays
from viewrank.plans import sql_parts as sql
from viewrank.plans.workspace import Workspace, read_archived_views
from viewrank.sources import layouts
from viewrank.sources.changes import Change
from viewrank.sources.journal import Journal
from viewrank.sources.parquet import read_files
from viewrank.sources.tables import read_table
from viewrank.streaming import counters, lateness, leaderboards, serving, system
from viewrank.streaming.runner import (
    PROCESSING_TIME_UNLIMITED,
    await_all_terminated,
    running,
)

_DELIVERY_LOG = (
    f"delivery_day date, {layouts.WINDOW_LEADERS.schema}, views_count bigint"
)

_DELIVERED_VIEWS = f"""{sql.VIEWS}, cutoffs AS (
    SELECT arrived_at::DATE AS delivery_day,
           max(max(viewed_at)) OVER (
               ORDER BY delivery_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - INTERVAL 1 HOUR AS cutoff
    FROM timed_views GROUP BY delivery_day
), delivered AS (
    SELECT delivery_day, cutoff, date_trunc('hour', viewed_at) AS start_time, video_id,
           coalesce(start_time + INTERVAL 1 HOUR <= cutoff, false) AS dropped
    FROM timed_views JOIN cutoffs ON delivery_day = arrived_at::DATE
)"""


def count_video_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the filtered topic's view counts to the stored totals and return the table."""
    workspace = Workspace(spark, sf_dir)
    totals_path = workspace.copy("videos", layouts.TOTALS)
    query = counters.count_totals(
        spark,
        topic=workspace.input("filtered_views"),
        totals=totals_path,
        quarantine=workspace.output("quarantine"),
        checkpoint=workspace.output("checkpoint"),
    )
    await_all_terminated(query)
    return read_table(spark, totals_path, layouts.TOTALS)


def aggregate_hourly_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the filtered topic into the hourly table, with one hour of allowed lateness."""
    workspace = Workspace(spark, sf_dir)
    hourly_path = workspace.copy("hourly_views", layouts.WINDOW_COUNTS)
    checkpoint = workspace.output("checkpoint")
    locations = {
        "topic": workspace.inbox(),
        "hourly": hourly_path,
        "checkpoint": checkpoint,
    }
    start_query = partial(counters.count_hourly, spark, **locations)
    with running(PROCESSING_TIME_UNLIMITED, [start_query]) as queries:
        workspace.replay("filtered_views", "appended_at", queries)
    return read_table(spark, hourly_path, layouts.WINDOW_COUNTS)


def filter_and_feed_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run both counters downstream of one filter and return each video's total and hourly sum."""
    workspace = Workspace(spark, sf_dir)
    stores = system.StoreLocations(
        workspace.output("stores"),
        system.LocationOverrides(view_topic=workspace.inbox()),
    )
    tiers = system.counting_tiers(spark, stores, workspace.output("checkpoint"))
    with running(PROCESSING_TIME_UNLIMITED, *tiers) as queries:
        workspace.replay("video_views", "appended_at", queries)
    hourly_counts = read_table(spark, stores.hourly, layouts.WINDOW_COUNTS)
    hourly_sums = hourly_counts.groupBy("video_id").agg(
        F.sum("view_count").alias("hourly_sum")
    )
    totals = read_table(spark, stores.totals, layouts.TOTALS)
    return totals.join(hourly_sums, "video_id", "left").fillna({"hourly_sum": 0})


def requests_to_leaderboards(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Run the full pipeline, from raw requests to hourly leaderboards with all-time totals."""
    workspace = Workspace(spark, sf_dir)
    stores = system.StoreLocations(workspace.output("stores"))
    checkpoint = workspace.output("checkpoint")
    pipeline = system.running_system(
        spark, workspace.inbox(), stores, checkpoint, PROCESSING_TIME_UNLIMITED
    )
    with pipeline as queries:
        workspace.replay("view_requests", "received_at", queries)
    return system.read_top_k_with_totals(spark, stores, k)


def run_system_continuously(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Snapshot each day's leaderboards and totals just after its requests are processed.

    The pipeline is seeded with the stored totals and hourly counts.
    """
    workspace = Workspace(spark, sf_dir)
    overrides = system.LocationOverrides(
        totals=workspace.copy("videos", layouts.TOTALS),
        hourly=workspace.copy("hourly_views", layouts.WINDOW_COUNTS),
    )
    stores = system.StoreLocations(workspace.output("stores"), overrides)
    checkpoint = workspace.output("checkpoint")
    journal = Journal(spark, workspace.output("log"))

    def snapshot_leaderboards(day: date) -> None:
        top_videos = system.read_top_k_with_totals(
            spark, stores, k, starting=day.isoformat()
        )
        snapshot = top_videos.filter(is_clock_hour()).withColumn(
            "delivery_day", F.lit(day)
        )
        journal.append(snapshot, Change(day.isoformat()))

    pipeline = system.running_system(
        spark, workspace.inbox(), stores, checkpoint, PROCESSING_TIME_UNLIMITED
    )
    with pipeline as queries:
        workspace.replay("view_requests", "received_at", queries, snapshot_leaderboards)
    return read_files(spark, workspace.output("log"), _DELIVERY_LOG)


def serve_calls_from_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serve a stream of top-k calls from pre-aggregated counts rather than raw views."""
    workspace = Workspace(spark, sf_dir)
    query = serving.serve_calls(
        spark,
        calls=workspace.input("topk_calls"),
        hourly=workspace.input("hourly_views"),
        totals=workspace.input("videos"),
        answers=workspace.output("answers"),
        refusals=workspace.output("refusals"),
        checkpoint=workspace.output("checkpoint"),
    )
    await_all_terminated(query)
    return read_files(spark, workspace.output("answers"), serving.ANSWERS_SCHEMA)


SERVE_CALLS_FROM_STORES_SQL = f"""
WITH {sql.HOURLY}, counts AS (
    SELECT period_name, date_trunc(period_name, start_time) AS period_start, video_id,
           sum(view_count)::BIGINT AS view_count
    FROM (SELECT unnest(['Hour', 'Day']) AS period_name, * FROM clock_hours)
    GROUP BY ALL
    UNION ALL
    SELECT 'AllTime', NULL, video_id, views_count FROM videos WHERE views_count IS NOT NULL
), ranked AS (
    SELECT *, {sql.row_number_sql("period_name, period_start")} AS place FROM counts
), asked AS (
    SELECT *, CASE WHEN period_name IN ('Hour', 'Day')
                   THEN date_trunc(period_name, timezone('UTC', asked_at)) END AS start_time
    FROM topk_calls
)
SELECT call_id, place, start_time,
       start_time + try_cast('1 ' || a.period_name AS INTERVAL) AS end_time, video_id, view_count
FROM asked a JOIN ranked r
  ON a.period_name = r.period_name AND start_time IS NOT DISTINCT FROM period_start AND place <= k
"""


def stream_period_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the filtered topic's views per hour, day and week without dropping late events."""
    workspace = Workspace(spark, sf_dir)
    counts_path = workspace.output("period_counts")
    query = counters.count_periods(
        spark,
        topic=workspace.input("filtered_views"),
        counts=counts_path,
        checkpoint=workspace.output("checkpoint"),
    )
    await_all_terminated(query)
    return read_table(spark, counts_path, layouts.PERIOD_COUNTS)


def stream_hourly_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cumulative hourly counts updated by each daily batch of the archive."""
    workspace = Workspace(spark, sf_dir)
    changelog_path = workspace.output("change_log")
    lateness.log_hourly_changes(
        spark,
        archive=workspace.input("view_events"),
        change_log=changelog_path,
        checkpoint=workspace.output("checkpoint"),
        before=date.max,
    )
    return read_files(spark, changelog_path, lateness.CHANGE_LOG)


STREAM_HOURLY_CHANGELOG_SQL = f"""
WITH {_DELIVERED_VIEWS}
SELECT delivery_day, start_time, start_time + INTERVAL 1 HOUR AS end_time, video_id,
       sum(count(*)) OVER (PARTITION BY start_time, video_id ORDER BY delivery_day)::BIGINT
           AS view_count
FROM delivered WHERE NOT dropped GROUP BY delivery_day, start_time, video_id
"""


def stream_late_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the views kept and dropped by the watermark, per daily batch and hour."""
    workspace = Workspace(spark, sf_dir)
    report_path = workspace.output("report")
    lateness.report_late_views(
        spark,
        archive=workspace.input("view_events"),
        report=report_path,
        checkpoint=workspace.output("checkpoint"),
        before=date.max,
    )
    return read_files(spark, report_path, lateness.LATENESS_REPORT).drop("latest_view")


STREAM_LATE_VIEWS_SQL = f"""
WITH {_DELIVERED_VIEWS}
SELECT delivery_day, start_time, date_trunc('millisecond', cutoff) AS cutoff_time,
       count(*) FILTER (NOT dropped) AS kept_views, count(*) FILTER (dropped) AS dropped_views
FROM delivered GROUP BY ALL
"""


def lateness_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the share of archived views that each allowed-lateness threshold would retain."""
    return arrival_delays(read_archived_views(spark, sf_dir))


LATENESS_PROFILE_SQL = f"""
WITH {sql.VIEWS}, delays AS (
    SELECT greatest(0, date_diff('hour', date_trunc('hour', viewed_at),
                                 date_trunc('hour', arrived_at))) AS lateness_hours,
           count(*) AS views
    FROM timed_views GROUP BY ALL
)
SELECT *, sum(views) OVER (ORDER BY lateness_hours) / sum(views) OVER () AS kept_share FROM delays
"""


def stream_live_leaderboards(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Stream cumulative updates into the hourly table and return the top k videos per window."""
    workspace = Workspace(spark, sf_dir)
    leaderboard_path = workspace.output("leaders")
    query = leaderboards.track_window_leaders(
        spark,
        updates=workspace.input("hourly_updates"),
        hourly=workspace.copy("hourly_views", layouts.EPOCH_COUNTS),
        leaders=leaderboard_path,
        checkpoint=workspace.output("checkpoint"),
        k=k,
    )
    await_all_terminated(query)
    return read_table(spark, leaderboard_path, layouts.WINDOW_LEADERS)


STREAM_LIVE_LEADERBOARDS_SQL = f"""
WITH {sql.UPDATED_HOURLY}
SELECT start_time, end_time, {sql.row_number_sql("start_time, end_time")} AS place, video_id, view_count
FROM updated_hourly QUALIFY place <= 3
"""


def stream_all_time_leaders(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Stream the filtered topic into the stored totals and return the all-time top k videos."""
    workspace = Workspace(spark, sf_dir)
    leaderboard_path = workspace.output("leaders")
    query = leaderboards.track_all_time_leaders(
        spark,
        topic=workspace.input("filtered_views"),
        totals=workspace.copy("videos", layouts.TOTALS),
        leaders=leaderboard_path,
        checkpoint=workspace.output("checkpoint"),
        k=k,
    )
    await_all_terminated(query)
    return read_table(spark, leaderboard_path, layouts.ALL_TIME_LEADERS)


def stream_sliding_leaders(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Stream the filtered topic and return the top k videos per one-hour sliding window."""
    workspace = Workspace(spark, sf_dir)
    leaderboard_path = workspace.output("leaders")
    query = leaderboards.track_sliding_leaders(
        spark,
        topic=workspace.input("filtered_views"),
        minutes=workspace.output("minute_counts"),
        leaders=leaderboard_path,
        checkpoint=workspace.output("checkpoint"),
        k=k,
    )
    await_all_terminated(query)
    return read_table(spark, leaderboard_path, layouts.WINDOW_LEADERS)


def stream_sketch_top(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Stream the weighted items into a sketch and return the top k by estimated weight."""
    workspace = Workspace(spark, sf_dir)
    leaderboard_path = workspace.output("leaders")
    query = leaderboards.track_top_items(
        spark,
        items=workspace.input("sketch_adds"),
        sketch=workspace.output("sketch"),
        leaders=leaderboard_path,
        checkpoint=workspace.output("checkpoint"),
        k=k,
    )
    await_all_terminated(query)
    return read_table(spark, leaderboard_path, layouts.TOP_ITEMS)
