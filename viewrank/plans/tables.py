"""Queries that run the batch jobs on copies of the count tables, or reconcile those tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.jobs.hourly import backfill_hourly, reload_hourly, upsert_epochs
from viewrank.jobs.totals import add_feed, advance_totals
from viewrank.operators.audits import find_totals_mismatches
from viewrank.plans import sql_parts as sql
from viewrank.plans.workspace import Workspace
from viewrank.schemas import WINDOW_AND_VIDEO
from viewrank.sources.inputs import read_input
from viewrank.sources.layouts import TOTALS, WINDOW_COUNTS
from viewrank.sources.tables import read_table


def reload_hourly_views(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Reload the hourly table from the feed and return each window's row count and top k."""
    workspace = Workspace(spark, sf_dir)
    return reload_hourly(
        spark,
        feed=workspace.input("count_feed"),
        hourly=workspace.copy("hourly_views", WINDOW_COUNTS),
        quarantine=workspace.output("quarantine"),
        delivery="count_feed",
        k=k,
    )


RELOAD_HOURLY_VIEWS_SQL = f"""
WITH {sql.FEED_SUMS}
SELECT start_time, end_time, {sql.WINDOW_KEY} AS window_key, count(*) AS rows_loaded,
       list(struct_pack(video_id, view_count) ORDER BY view_count DESC, first_feed_id)[:3]
           AS top_videos
FROM feed_sums GROUP BY start_time, end_time
"""


def upsert_hourly_epochs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the staged batches of cumulative counts into the hourly table and return it."""
    workspace = Workspace(spark, sf_dir)
    hourly_path = workspace.copy("hourly_views", WINDOW_COUNTS)
    upsert_epochs(
        spark,
        updates=workspace.input("hourly_updates"),
        hourly=hourly_path,
        quarantine=workspace.output("quarantine"),
        delivery="hourly_updates",
    )
    return read_table(spark, hourly_path, WINDOW_COUNTS)


UPSERT_HOURLY_EPOCHS_SQL = f"WITH {sql.UPDATED_HOURLY} SELECT * FROM updated_hourly"


def backfill_hourly_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the hourly table from the archive; return it with each key's ``previous_count``."""
    workspace = Workspace(spark, sf_dir)
    hourly_path = workspace.copy("hourly_views", WINDOW_COUNTS)
    before_backfill = read_table(spark, hourly_path, WINDOW_COUNTS)
    backfill_hourly(spark, archive=workspace.input("view_events"), hourly=hourly_path)
    previous_counts = before_backfill.withColumnRenamed("view_count", "previous_count")
    return read_table(spark, hourly_path, WINDOW_COUNTS).join(
        previous_counts, list(WINDOW_AND_VIDEO), "left"
    )


BACKFILL_HOURLY_VIEWS_SQL = f"""
WITH {sql.HOURLY}, {sql.period_counts_cte("hour")}
SELECT start_time, end_time, video_id, coalesce(c.view_count, h.view_count) AS view_count,
       h.view_count AS previous_count
FROM hourly h FULL JOIN counts c USING (start_time, end_time, video_id)
"""


def add_feed_to_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the feed's counts to the totals as a single batch and return the updated table."""
    workspace = Workspace(spark, sf_dir)
    totals_path = workspace.copy("videos", TOTALS)
    add_feed(
        spark,
        feed=workspace.input("count_feed"),
        totals=totals_path,
        quarantine=workspace.output("quarantine"),
        delivery="count_feed",
    )
    return read_table(spark, totals_path, TOTALS)


ADD_FEED_TO_TOTALS_SQL = """
WITH fed AS (
    SELECT video_id, sum(view_count)::BIGINT AS delta FROM count_feed
    WHERE view_count IS NOT NULL AND length(video_id) <= 255 GROUP BY ALL
)
SELECT video_id, if(v.video_id IS NULL, 0, v.views_count) + coalesce(delta, 0) AS views_count
FROM videos v FULL JOIN fed USING (video_id)
"""


def totals_from_hourly_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert cumulative updates to increments and return each new total with its ``delta``."""
    workspace = Workspace(spark, sf_dir)
    totals_path = workspace.copy("videos", TOTALS)
    deltas = advance_totals(
        spark,
        updates=workspace.input("hourly_updates"),
        hourly=workspace.copy("hourly_views", WINDOW_COUNTS),
        totals=totals_path,
        delivery="hourly_updates",
    )
    updated_totals = read_table(spark, totals_path, TOTALS).join(
        deltas, "video_id", "left"
    )
    return updated_totals.select(
        "video_id", F.zeroifnull("delta").alias("delta"), "views_count"
    )


TOTALS_FROM_HOURLY_UPDATES_SQL = f"""
WITH {sql.HOURLY}, {sql.LATEST_UPDATES}, moved AS (
    SELECT video_id, sum(u.view_count - coalesce(h.view_count, 0))::BIGINT AS increase
    FROM latest_updates u LEFT JOIN hourly h USING (start_time, end_time, video_id)
    WHERE length(video_id) <= 255 GROUP BY ALL
)
SELECT video_id, coalesce(increase, 0) AS delta,
       if(v.video_id IS NULL, 0, v.views_count) + delta AS views_count
FROM videos v FULL JOIN moved USING (video_id)
"""


def reconcile_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the videos whose stored total does not match the sum of their hourly counts."""
    return find_totals_mismatches(
        read_input(spark, sf_dir, "videos"), read_input(spark, sf_dir, "hourly_views")
    )


RECONCILE_TOTALS_SQL = """
WITH sums AS (
    SELECT video_id, sum(view_count)::BIGINT AS hourly_sum FROM hourly_views GROUP BY ALL
)
SELECT video_id, views_count, hourly_sum, views_count - hourly_sum AS difference,
       CASE WHEN views_count IS NULL THEN 'no_total' WHEN hourly_sum IS NULL THEN 'no_hours'
            WHEN difference > 0 THEN 'total_ahead' ELSE 'total_behind' END AS finding
FROM videos FULL JOIN sums USING (video_id) WHERE difference IS DISTINCT FROM 0
"""
