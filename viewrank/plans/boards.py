"""Queries on the leaderboard store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.keys import is_hourly_board
from viewrank.jobs.boards import load_boards, refresh_boards
from viewrank.operators.audits import find_board_mismatches
from viewrank.operators.boards import get_board_keys, summarize_boards, validate_export
from viewrank.plans import sql_parts as sql
from viewrank.plans.workspace import Workspace
from viewrank.sources.inputs import read_input
from viewrank.sources.layouts import BOARDS
from viewrank.sources.tables import read_table

_FRESH_BOARDS = f"""{sql.HOURLY}, fresh AS (
    SELECT {sql.BOARD_KEY} AS board_key, video_id, max(view_count) AS view_count
    FROM hourly GROUP BY ALL
)"""

_EXPORTED_TIME = (
    r"^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:(\.\d{1,3})\d*)?"
    r"(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?$"
)

_TYPED_EXPORT = rf"""split_export AS (
    SELECT *, regexp_extract(start_time, '{_EXPORTED_TIME}', ['clock', 'millis', 'zone']) AS s,
              regexp_extract(end_time, '{_EXPORTED_TIME}', ['clock', 'millis', 'zone']) AS e
    FROM hourly_export
), typed_export AS (
    SELECT line_id, video_id,
           timezone('UTC', try_cast(s.clock || s.millis || if(s.zone = '', 'Z', s.zone)
                                    AS TIMESTAMPTZ)) AS start_time,
           timezone('UTC', try_cast(e.clock || e.millis || if(e.zone = '', 'Z', e.zone)
                                    AS TIMESTAMPTZ)) AS end_time,
           try_cast(regexp_extract(view_count, '^ *([+-]?\d+)', 1) AS BIGINT) AS view_count
    FROM split_export
)"""


def refresh_and_read_boards(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Rebuild the hourly leaderboards from the hourly table and return the top ``k`` of each."""
    workspace = Workspace(spark, sf_dir)
    boards = workspace.copy("board_entries", BOARDS)
    top_videos = refresh_boards(
        spark, hourly=workspace.input("hourly_views"), boards=boards, k=k
    )
    return top_videos.drop("score")


REFRESH_AND_READ_BOARDS_SQL = f"""
WITH {_FRESH_BOARDS}
SELECT board_key, {sql.row_number_sql("board_key")} AS place, video_id FROM fresh QUALIFY place <= 3
"""


def coerce_hourly_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the text export into timestamps and integers, flagging valid lines as ``usable``."""
    lines = read_input(spark, sf_dir, "hourly_export")
    return validate_export(lines).select(
        *lines.columns, F.col("reason").isNull().alias("usable")
    )


COERCE_HOURLY_EXPORT_SQL = f"""
WITH {_TYPED_EXPORT}
SELECT *, video_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
          AND view_count IS NOT NULL AS usable
FROM typed_export
"""


def rebuild_board_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the hourly leaderboards from the text export and return the whole store."""
    workspace = Workspace(spark, sf_dir)
    boards = workspace.copy("board_entries", BOARDS)
    load_boards(
        spark,
        export=workspace.input("hourly_export"),
        boards=boards,
        quarantine=workspace.output("quarantine"),
        delivery="hourly_export",
    )
    return read_table(spark, boards, BOARDS)


REBUILD_BOARD_STORE_SQL = f"""
WITH {_TYPED_EXPORT}
SELECT {sql.BOARD_KEY} AS board_key, video_id, arg_max(view_count, line_id) AS score
FROM typed_export WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
UNION ALL
SELECT board_key, video_id, score FROM board_entries WHERE NOT starts_with(board_key, 'hourly::')
"""


def read_stored_boards(spark: SparkSession, sf_dir: str, k: int = 3) -> DataFrame:
    """Return the size and top ``k`` members of each stored hourly leaderboard."""
    return summarize_boards(
        read_input(spark, sf_dir, "board_entries").filter(is_hourly_board()), k
    )


READ_STORED_BOARDS_SQL = """
SELECT board_key, count(*) AS members,
       list(video_id ORDER BY score DESC, video_id DESC)[:3] AS top_ids
FROM board_entries WHERE starts_with(board_key, 'hourly::') GROUP BY board_key
"""


def distinct_boards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct leaderboard keys that a refresh from the hourly table would produce."""
    return get_board_keys(read_input(spark, sf_dir, "hourly_views"))


DISTINCT_BOARDS_SQL = f"WITH {_FRESH_BOARDS} SELECT DISTINCT board_key FROM fresh"


def leaderboard_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the missing, stale or extra leaderboard entries that a refresh would change."""
    return find_board_mismatches(
        read_input(spark, sf_dir, "board_entries"),
        read_input(spark, sf_dir, "hourly_views"),
    )


LEADERBOARD_DRIFT_SQL = f"""
WITH {_FRESH_BOARDS}, stored AS (
    SELECT * FROM board_entries WHERE starts_with(board_key, 'hourly::')
)
SELECT board_key, video_id, score, view_count,
       CASE WHEN score IS NULL THEN 'missing' WHEN view_count IS NULL THEN 'extra'
            ELSE 'stale' END AS finding
FROM stored FULL JOIN fresh USING (board_key, video_id) WHERE score IS DISTINCT FROM view_count
"""
