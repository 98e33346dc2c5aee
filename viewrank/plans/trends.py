"""Queries on the distribution of video popularity and its trends over time."""

from pyspark.sql import DataFrame, SparkSession

from viewrank.functions.times import Period, utc_date
from viewrank.operators import history
from viewrank.operators.counts import count_per_period
from viewrank.operators.forecast import backtest
from viewrank.operators.popularity import fit_power_law
from viewrank.plans import sql_parts as sql
from viewrank.plans.workspace import read_archived_views
from viewrank.sources.inputs import read_input


def leader_changes(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Compare each hour's top k with the previous hour's: entries, exits and rank changes."""
    return history.compute_hourly_rank_changes(
        read_input(spark, sf_dir, "hourly_views"), k
    )


LEADER_CHANGES_SQL = f"""
WITH {sql.HOURLY}, leaders AS (
    SELECT start_time, video_id, {sql.row_number_sql("start_time")} AS place
    FROM clock_hours QUALIFY place <= 3
), earlier AS (
    SELECT start_time + INTERVAL 1 HOUR AS start_time, video_id, place AS previous_place
    FROM leaders
)
SELECT start_time, video_id, place, previous_place
FROM leaders FULL JOIN earlier USING (start_time, video_id)
WHERE start_time IN (SELECT start_time FROM clock_hours)
"""


def leader_streaks(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Return each streak of consecutive hours that a video spent in the hourly top k."""
    return history.find_hourly_streaks(read_input(spark, sf_dir, "hourly_views"), k)


LEADER_STREAKS_SQL = f"""
WITH {sql.HOURLY}, leaders AS (
    SELECT * FROM clock_hours
    QUALIFY rank() OVER (PARTITION BY start_time ORDER BY view_count DESC) <= 3
), marked AS (
    SELECT *, start_time IS DISTINCT FROM
              lag(end_time) OVER (PARTITION BY video_id ORDER BY start_time) AS opens_run
    FROM leaders
), runs AS (
    SELECT *, count_if(opens_run) OVER (PARTITION BY video_id ORDER BY start_time) AS run
    FROM marked
)
SELECT video_id, min(start_time) AS start_time, max(end_time) AS end_time,
       count(*)::INT AS run_hours, sum(view_count)::BIGINT AS view_count
FROM runs GROUP BY video_id, run
"""


def all_time_leaders_by_day(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Return the all-time leaderboard as of the end of each day."""
    return history.cumulative_top_k(read_input(spark, sf_dir, "hourly_views"), k)


ALL_TIME_LEADERS_BY_DAY_SQL = f"""
WITH {sql.HOURLY}, days AS (
    SELECT DISTINCT start_time::DATE AS view_day FROM hourly
), totals AS (
    SELECT view_day, video_id, sum(view_count)::BIGINT AS views_count
    FROM days JOIN hourly ON start_time::DATE <= view_day GROUP BY ALL
)
SELECT view_day, {sql.row_number_sql("view_day", "views_count")} AS place, video_id, views_count
FROM totals QUALIFY place <= 10
"""


def board_depth_needed(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Find the hourly leaderboard depth needed to reconstruct each day's exact top k."""
    hourly_counts = read_input(spark, sf_dir, "hourly_views")
    return history.find_depth_for_daily_top_k(hourly_counts, k, first_depth=3)


BOARD_DEPTH_NEEDED_SQL = f"""
WITH {sql.HOURLY}, boards AS (
    SELECT start_time::DATE AS view_day, video_id, view_count,
           {sql.row_number_sql("start_time, end_time")} AS place
    FROM hourly
), sums AS (
    SELECT view_day, rounds, 3 << (rounds - 1) AS board_depth, video_id,
           sum(view_count) AS view_count, count(*) AS rows_read
    FROM boards JOIN range(1, 32) tries(rounds) ON place <= 3 << (rounds - 1) GROUP BY ALL
), lists AS (
    SELECT view_day, rounds, board_depth, sum(rows_read)::BIGINT AS rows_read,
           list(video_id ORDER BY view_count DESC, video_id DESC)[:10] AS leaders
    FROM sums GROUP BY ALL
), right_lists AS (
    SELECT * FROM lists QUALIFY leaders = arg_max(leaders, rounds) OVER (PARTITION BY view_day)
)
SELECT view_day, board_depth, rounds::INT AS rounds, rows_read
FROM right_lists QUALIFY board_depth = min(board_depth) OVER (PARTITION BY view_day)
"""


def fit_popularity_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a power law of view count against rank for each day."""
    daily_counts = count_per_period(read_archived_views(spark, sf_dir), Period.DAY)
    return fit_power_law(
        daily_counts.withColumn("view_day", utc_date("start_time")), ["view_day"]
    )


FIT_POPULARITY_CURVE_SQL = f"""
WITH {sql.period_counts_cte("day")}, points AS (
    SELECT start_time::DATE AS view_day, view_count, ln(view_count) AS y,
           ln({sql.row_number_sql("start_time")}) AS x
    FROM counts
)
SELECT view_day, count(*) AS videos_viewed, -regr_slope(y, x) AS exponent,
       regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r_squared
FROM points GROUP BY view_day HAVING count(DISTINCT view_count) > 1
"""


def forecast_hourly_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one-hour-ahead predictions for the last stored day, training on earlier days."""
    return backtest(read_input(spark, sf_dir, "hourly_views"))
