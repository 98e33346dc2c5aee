"""Queries that count views."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from viewrank.functions.keys import window_key
from viewrank.functions.times import Period
from viewrank.operators import counts
from viewrank.operators.sliding import sliding_counts
from viewrank.operators.views import filter_timestamped
from viewrank.plans import sql_parts as sql
from viewrank.plans.workspace import read_archived_views
from viewrank.schemas import WINDOW
from viewrank.sources.inputs import read_input


def hourly_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count archived views per UTC hour and video."""
    return counts.count_per_period(read_archived_views(spark, sf_dir), Period.HOUR)


HOURLY_COUNTS_SQL = f"WITH {sql.period_counts_cte('hour')} SELECT * FROM counts"


def minute_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count archived views per minute and video."""
    return counts.count_per_period(read_archived_views(spark, sf_dir), Period.MINUTE)


MINUTE_COUNTS_SQL = f"WITH {sql.period_counts_cte('minute')} SELECT * FROM counts"


def all_time_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute each video's all-time view count from the archive."""
    return counts.count_all_time(read_archived_views(spark, sf_dir))


ALL_TIME_COUNTS_SQL = f"""
WITH {sql.VIEWS}
SELECT video_id, count(*) AS views_count FROM views GROUP BY ALL
"""


def batch_deltas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the totals' changelog: each video's delta and running total per arrival hour."""
    return counts.compute_arrival_deltas(read_archived_views(spark, sf_dir))


BATCH_DELTAS_SQL = f"""
WITH {sql.VIEWS}, deltas AS (
    SELECT date_trunc('hour', arrived_at) AS batch_start, video_id, count(*) AS delta
    FROM views GROUP BY ALL
)
SELECT *, sum(delta) OVER (PARTITION BY video_id ORDER BY batch_start)::BIGINT AS total_after
FROM deltas
"""


def rollup_days_and_weeks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up the stored hourly counts to days and weeks."""
    return counts.roll_up_periods(
        read_input(spark, sf_dir, "hourly_views"), [Period.DAY, Period.WEEK]
    )


ROLLUP_DAYS_AND_WEEKS_SQL = f"""
WITH {sql.HOURLY}, periods AS (
    SELECT 'Day' AS period_name, date_trunc('day', start_time)::TIMESTAMP AS start_time, 1 AS days,
           video_id, view_count
    FROM hourly
    UNION ALL
    SELECT 'Week', date_trunc('week', start_time)::TIMESTAMP, 7, video_id, view_count FROM hourly
)
SELECT period_name, start_time, start_time + to_days(days) AS end_time, video_id,
       sum(view_count)::BIGINT AS view_count
FROM periods GROUP BY ALL
"""


def sliding_hour_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count archived views per video in one-hour windows that slide by one minute."""
    return sliding_counts(
        counts.to_unit_counts(filter_timestamped(read_archived_views(spark, sf_dir)))
    )


SLIDING_HOUR_COUNTS_SQL = f"WITH {sql.SLIDING_COUNTS} SELECT * FROM sliding_counts"


def local_hour_counts(
    spark: SparkSession, sf_dir: str, zone: str = "America/St_Johns"
) -> DataFrame:
    """Count archived views per video and local clock hour, handling DST transitions."""
    return counts.count_per_local_hour(read_archived_views(spark, sf_dir), zone)


LOCAL_HOUR_COUNTS_SQL = f"""
WITH {sql.VIEWS}, clocks AS (
    SELECT *, timezone('America/St_Johns', timezone('UTC', viewed_at)) AS clock FROM timed_views
), hours AS (
    SELECT viewed_at - (clock - date_trunc('hour', clock)) AS start_time, video_id FROM clocks
)
SELECT start_time, start_time + INTERVAL 1 HOUR AS end_time,
       strftime(timezone('America/St_Johns', timezone('UTC', start_time)), '%Y-%m-%d %H:%M')
           AS local_start,
       video_id, count(*) AS view_count
FROM hours GROUP BY ALL
"""


def window_weighted_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the count feed per window and video, dropping rows that contain nulls."""
    sums = counts.sum_feed(read_input(spark, sf_dir, "count_feed").dropna())
    key = window_key().alias("window_key")
    return sums.select(*WINDOW, key, "video_id", "view_count", "first_feed_id")


WINDOW_WEIGHTED_SUMS_SQL = f"""
WITH {sql.FEED_SUMS}
SELECT start_time, end_time, {sql.WINDOW_KEY} AS window_key, video_id, view_count, first_feed_id
FROM feed_sums
"""


def trailing_hours_totals(
    spark: SparkSession,
    sf_dir: str,
    as_of: datetime = datetime(2025, 3, 9, 21, 37, tzinfo=UTC),
    hours: int = 5,
) -> DataFrame:
    """Sum each video's stored counts over the last ``hours`` complete hours before ``as_of``."""
    return counts.sum_trailing_hours(
        read_input(spark, sf_dir, "hourly_views"), as_of, hours
    )


TRAILING_HOURS_TOTALS_SQL = f"""
WITH {sql.HOURLY}
SELECT TIMESTAMP '2025-03-09 16:00:00' AS start_time, TIMESTAMP '2025-03-09 21:00:00' AS end_time,
       video_id, sum(view_count)::BIGINT AS view_count, count(*)::INT AS hours_present
FROM clock_hours h
WHERE h.start_time BETWEEN TIMESTAMP '2025-03-09 16:00:00' AND TIMESTAMP '2025-03-09 20:00:00'
GROUP BY video_id
"""
