"""Named input datasets for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from viewrank import schemas
from viewrank.sources.parquet import read_files

INPUT_SCHEMAS = {
    "board_entries": schemas.BOARD_ENTRIES,
    "count_feed": schemas.COUNT_FEED,
    "filtered_views": schemas.TOPIC_RECORDS,
    "hourly_export": schemas.COUNT_EXPORT,
    "hourly_updates": schemas.COUNT_UPDATES,
    "hourly_views": schemas.WINDOW_COUNTS,
    "sketch_adds": schemas.WEIGHTED_ITEMS,
    "topk_calls": schemas.TOPK_CALLS,
    "video_views": schemas.TOPIC_RECORDS,
    "videos": schemas.TOTALS,
    "view_events": schemas.VIEW_EVENTS,
    "view_requests": schemas.VIEW_REQUESTS,
}


def input_location(input_dir: str, name: str) -> str:
    """Return the path of the named dataset under ``input_dir``."""
    return f"{input_dir}/{name}.parquet"


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the named dataset from ``input_dir`` with its declared schema."""
    return read_files(spark, input_location(input_dir, name), INPUT_SCHEMAS[name])
