"""CTEs and expressions shared by the DuckDB queries. Timestamps are timezone-naive UTC."""

VIEWS = """views AS (
    SELECT coalesce(user_id, '') AS user_id, coalesce(video_id, '') AS video_id,
           coalesce(owner_id, '') AS owner_id,
           timezone('UTC', viewed_at) AS viewed_at, timezone('UTC', arrived_at) AS arrived_at
    FROM view_events
    WHERE coalesce(user_id, '') <> coalesce(owner_id, '')
), timed_views AS (
    SELECT * FROM views WHERE viewed_at IS NOT NULL
)"""

_UTC_WINDOW = """* REPLACE (
        timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time)"""

HOURLY = f"""hourly AS (
    SELECT {_UTC_WINDOW} FROM hourly_views
), clock_hours AS (
    SELECT * FROM hourly
    WHERE start_time = date_trunc('hour', start_time) AND end_time = start_time + INTERVAL 1 HOUR
)"""

FEED_SUMS = """feed_sums AS (
    SELECT timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time,
           video_id, sum(view_count)::BIGINT AS view_count, min(feed_id) AS first_feed_id
    FROM count_feed
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)"""

LATEST_UPDATES = f"""latest_updates AS (
    SELECT {_UTC_WINDOW} FROM hourly_updates
    WHERE video_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY start_time, end_time, video_id ORDER BY epoch_id DESC, view_count DESC) = 1
)"""

UPDATED_HOURLY = f"""{HOURLY}, {LATEST_UPDATES}, updated_hourly AS (
    SELECT start_time, end_time, video_id, coalesce(u.view_count, h.view_count) AS view_count
    FROM hourly h FULL JOIN latest_updates u USING (start_time, end_time, video_id)
)"""

SLIDING_COUNTS = f"""{VIEWS}, sliding_counts AS (
    SELECT start_time, start_time + INTERVAL 1 HOUR AS end_time, video_id, count(*) AS view_count
    FROM (
        SELECT date_trunc('minute', viewed_at) - to_minutes(unnest(range(60))) AS start_time,
               video_id
        FROM timed_views)
    GROUP BY ALL
)"""


def period_counts_cte(unit: str) -> str:
    """Build the ``counts`` CTE: archived view counts per video and minute, hour or day."""
    return f"""{VIEWS}, counts AS (
    SELECT start_time, start_time + INTERVAL 1 {unit} AS end_time, video_id, count(*) AS view_count
    FROM (SELECT date_trunc('{unit}', viewed_at)::TIMESTAMP AS start_time, * FROM timed_views)
    GROUP BY ALL
)"""


def row_number_sql(partition_by: str | None, score_col: str = "view_count") -> str:
    """Build a ``row_number()`` expression ordered by score, then video ID, both descending."""
    partition_clause = f"PARTITION BY {partition_by} " if partition_by else ""
    return f"row_number() OVER ({partition_clause}ORDER BY {score_col} DESC NULLS LAST, video_id DESC)::INT"


def iso_timestamp_sql(column: str) -> str:
    """Build an expression that formats a timestamp as the ISO 8601 string used in keys."""
    return f"strftime({column}, '%Y-%m-%dT%H:%M:%S.%gZ')"


def md5_hash_sql(item_col: str) -> str:
    """Build an expression that MD5-hashes an item with seed 42 and the ``hash_row`` column."""
    return f"('0x' || left(md5('42:' || hash_row || ':' || {item_col}), 15))::BIGINT"


WINDOW_KEY = (
    f"{iso_timestamp_sql('start_time')} || '-' || {iso_timestamp_sql('end_time')}"
)
BOARD_KEY = f"'hourly::' || {iso_timestamp_sql('start_time')} || '::' || {iso_timestamp_sql('end_time')}"
