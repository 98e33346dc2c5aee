"""Top-k queries for the most viewed videos per period."""

from datetime import UTC, datetime
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from viewrank.functions.times import HOUR, MINUTE, Period, utc_date
from viewrank.jobs.rankings import WindowType, answer_call, answer_call_log, rank_hourly
from viewrank.operators import leaders
from viewrank.operators.calls import answer_calls_sliding, validate_calls
from viewrank.operators.checks import filter_valid, filter_rejected
from viewrank.operators.counts import count_all_time, count_per_period, roll_up
from viewrank.operators.leaders import get_top_k
from viewrank.operators.ranking import top_with_ties
from viewrank.plans import sql_parts as sql
from viewrank.plans.workspace import Workspace, read_archived_views
from viewrank.sources.inputs import input_location, read_input


def top_videos_per_hour(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Compute the top k videos per hour from raw view events, including ties."""
    hourly_counts = count_per_period(read_archived_views(spark, sf_dir), Period.HOUR)
    return top_with_ties(hourly_counts, k, "view_count", ["start_time"])


TOP_VIDEOS_PER_HOUR_SQL = f"""
WITH {sql.period_counts_cte("hour")}
SELECT *, rank() OVER (PARTITION BY start_time ORDER BY view_count DESC)::INT AS rnk
FROM counts QUALIFY rnk <= 3
"""


def hourly_leaders_with_ties(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Return the top k videos per window start in the hourly table, including ties."""
    return rank_hourly(spark, hourly=input_location(sf_dir, "hourly_views"), k=k)


HOURLY_LEADERS_WITH_TIES_SQL = f"""
WITH {sql.HOURLY}, bars AS (
    SELECT start_time, list_min(max(view_count, 3)) AS third_count FROM hourly GROUP BY ALL
)
SELECT video_id, start_time, end_time, view_count
FROM hourly JOIN bars USING (start_time) WHERE view_count >= third_count
"""


def top_videos_per_minute(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Return the top k videos per minute."""
    return get_top_k(read_archived_views(spark, sf_dir), k, Period.MINUTE)


TOP_VIDEOS_PER_MINUTE_SQL = f"""
WITH {sql.period_counts_cte("minute")}
SELECT start_time, end_time, {sql.row_number_sql("start_time")} AS place, video_id, view_count
FROM counts QUALIFY place <= 3
"""


def top_videos_per_day(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Return the top k videos per day, with each video's share of that day's views."""
    daily_counts = count_per_period(read_archived_views(spark, sf_dir), Period.DAY)
    return leaders.top_k_with_view_share(daily_counts, k)


TOP_VIDEOS_PER_DAY_SQL = f"""
WITH {sql.period_counts_cte("day")}
SELECT start_time, end_time, {sql.row_number_sql("start_time")} AS place, video_id, view_count,
       view_count / sum(view_count) OVER (PARTITION BY start_time) AS view_share
FROM counts QUALIFY place <= 10
"""


def top_videos_per_week(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Return the top k videos per week, rolled up from the stored hourly counts."""
    weekly_counts = roll_up(read_input(spark, sf_dir, "hourly_views"), Period.WEEK)
    return leaders.top_k_per_window(weekly_counts, k)


TOP_VIDEOS_PER_WEEK_SQL = f"""
WITH {sql.HOURLY}, weekly AS (
    SELECT date_trunc('week', start_time)::TIMESTAMP AS start_time, video_id,
           sum(view_count)::BIGINT AS view_count
    FROM hourly GROUP BY ALL
)
SELECT start_time, start_time + INTERVAL 7 DAY AS end_time, {sql.row_number_sql("start_time")} AS place,
       video_id, view_count
FROM weekly QUALIFY place <= 10
"""


def top_videos_all_time(spark: SparkSession, sf_dir: str, k: int = 100) -> DataFrame:
    """Return the top k videos across the whole archive."""
    return get_top_k(read_archived_views(spark, sf_dir), k, Period.ALL_TIME)


TOP_VIDEOS_ALL_TIME_SQL = f"""
WITH {sql.VIEWS}, totals AS (SELECT video_id, count(*) AS views_count FROM views GROUP BY ALL)
SELECT {sql.row_number_sql(None, "views_count")} AS place, * FROM totals QUALIFY place <= 100
"""


def top_videos_per_owner(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Return the top k videos per owner, using the ``owner_id`` on each view event."""
    totals = count_all_time(read_archived_views(spark, sf_dir), per=("owner_id",))
    return leaders.top_k_all_time(totals, k, per=("owner_id",))


TOP_VIDEOS_PER_OWNER_SQL = f"""
WITH {sql.VIEWS}, totals AS (
    SELECT owner_id, video_id, count(*) AS views_count FROM views GROUP BY ALL
)
SELECT owner_id, {sql.row_number_sql("owner_id", "views_count")} AS place, video_id, views_count
FROM totals QUALIFY place <= 3
"""


def sliding_hour_leaders(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Return the top k videos per one-hour window, sliding every minute."""
    return get_top_k(read_archived_views(spark, sf_dir), k, Period.HOUR, slide=MINUTE)


SLIDING_HOUR_LEADERS_SQL = f"""
WITH {sql.SLIDING_COUNTS}
SELECT start_time, end_time, {sql.row_number_sql("start_time")} AS place, video_id, view_count
FROM sliding_counts QUALIFY place <= 3
"""


def sliding_day_leaders(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Return the top k videos per 24-hour window, sliding every hour."""
    return get_top_k(read_archived_views(spark, sf_dir), k, Period.DAY, slide=HOUR)


SLIDING_DAY_LEADERS_SQL = f"""
WITH {sql.VIEWS}, spread AS (
    SELECT date_trunc('hour', viewed_at) - to_hours(unnest(range(24))) AS start_time, video_id
    FROM timed_views
), counts AS (
    SELECT start_time, video_id, count(*) AS view_count FROM spread GROUP BY ALL
)
SELECT start_time, start_time + INTERVAL 1 DAY AS end_time, {sql.row_number_sql("start_time")} AS place,
       video_id, view_count
FROM counts QUALIFY place <= 10
"""


def top_videos_as_of(
    spark: SparkSession,
    sf_dir: str,
    k: int = 3,
    asked_at: datetime = datetime(2025, 3, 9, 20, 39, 45, tzinfo=UTC),
) -> DataFrame:
    """Return the top k at ``asked_at`` for tumbling and sliding windows, plus all time."""
    window_specs = product(
        (Period.MINUTE, Period.HOUR, Period.DAY),
        (WindowType.TUMBLING, WindowType.SLIDING),
    )
    call_kwargs = {
        "archive": input_location(sf_dir, "view_events"),
        "k": k,
        "asked_at": asked_at,
    }
    results = (
        answer_call(spark, period=period, window_type=window_type, **call_kwargs)
        for period, window_type in (*window_specs, (Period.ALL_TIME, WindowType.NONE))
    )
    return reduce(DataFrame.unionByName, results)


TOP_VIDEOS_AS_OF_SQL = f"""
WITH {sql.VIEWS}, windows(period_name, window_type, start_time, end_time) AS (
    VALUES ('Minute', 'tumbling', TIMESTAMP '2025-03-09 20:39', TIMESTAMP '2025-03-09 20:40'),
           ('Minute', 'sliding', '2025-03-09 20:38', '2025-03-09 20:39'),
           ('Hour', 'tumbling', '2025-03-09 20:00', '2025-03-09 21:00'),
           ('Hour', 'sliding', '2025-03-09 19:39', '2025-03-09 20:39'),
           ('Day', 'tumbling', '2025-03-09 00:00', '2025-03-10 00:00'),
           ('Day', 'sliding', '2025-03-08 20:39', '2025-03-09 20:39')
), counts AS (
    SELECT windows.*, video_id, count(*) AS view_count
    FROM windows JOIN views ON viewed_at >= start_time AND viewed_at < end_time
    GROUP BY ALL
    UNION ALL
    SELECT 'AllTime', 'none', NULL, NULL, video_id, count(*) FROM views GROUP BY video_id
)
SELECT period_name, window_type, {sql.row_number_sql("period_name, window_type")} AS place,
       start_time, end_time, video_id, view_count
FROM counts QUALIFY place <= 3
"""


def answer_topk_calls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return results for a log of top-k calls, each with its own k, period and timestamp."""
    workspace = Workspace(spark, sf_dir)
    return answer_call_log(
        spark,
        calls=workspace.input("topk_calls"),
        archive=workspace.input("view_events"),
        refusals=workspace.output("refusals"),
        delivery="topk_calls",
    )


ANSWER_TOPK_CALLS_SQL = f"""
WITH {sql.VIEWS}, counts AS (
    SELECT period_name, date_trunc(period_name, viewed_at) AS start_time, video_id,
           count(*) AS view_count
    FROM (SELECT unnest(['Minute', 'Hour', 'Day']) AS period_name, * FROM timed_views)
    GROUP BY ALL
    UNION ALL
    SELECT 'AllTime', NULL, video_id, count(*) FROM views GROUP BY video_id
), ranked AS (
    SELECT *, {sql.row_number_sql("period_name, start_time")} AS place FROM counts
), asked AS (
    SELECT *, CASE WHEN period_name IN ('Minute', 'Hour', 'Day')
                   THEN date_trunc(period_name, timezone('UTC', asked_at)) END AS start_time
    FROM topk_calls
)
SELECT call_id, place, a.start_time,
       a.start_time + try_cast('1 ' || a.period_name AS INTERVAL) AS end_time, video_id, view_count
FROM asked a JOIN ranked r
  ON a.period_name = r.period_name AND a.start_time IS NOT DISTINCT FROM r.start_time AND place <= k
"""


def answer_sliding_calls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return results for each hourly top-k call over the 60 complete minutes before it."""
    valid_calls = filter_valid(validate_calls(read_input(spark, sf_dir, "topk_calls")))
    return answer_calls_sliding(valid_calls, read_archived_views(spark, sf_dir))


ANSWER_SLIDING_CALLS_SQL = f"""
WITH {sql.SLIDING_COUNTS}, ranked AS (
    SELECT *, {sql.row_number_sql("start_time")} AS place FROM sliding_counts
)
SELECT call_id, place, start_time, end_time, video_id, view_count
FROM topk_calls JOIN ranked ON end_time = date_trunc('minute', timezone('UTC', asked_at))
WHERE period_name = 'Hour' AND place <= k
"""


def refused_topk_calls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rejected top-k calls with their reasons, to help identify faulty callers."""
    validated_calls = validate_calls(read_input(spark, sf_dir, "topk_calls"))
    return filter_rejected(validated_calls).select(
        "call_id", "k", "period_name", "reason"
    )


REFUSED_TOPK_CALLS_SQL = """
SELECT call_id, k, period_name, if(k >= 1, 'bad_period', 'bad_k') AS reason
FROM topk_calls
WHERE (k >= 1 AND period_name IN ('Minute', 'Hour', 'Day', 'AllTime')) IS NOT TRUE
"""


def unique_viewers_of_leaders(
    spark: SparkSession, sf_dir: str, k: int = 10
) -> DataFrame:
    """Return the top k videos per day with approximate distinct viewer counts."""
    top_videos = leaders.top_k_with_unique_viewers(
        read_archived_views(spark, sf_dir), k, Period.DAY
    )
    view_day = utc_date("start_time").alias("view_day")
    return top_videos.select(view_day, "place", "video_id", "view_count", "viewers")
