"""Read-only jobs that rank the most viewed videos in a stored table or an archive."""

from datetime import datetime, timedelta
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank import schemas
from viewrank.functions.times import MINUTE, Period
from viewrank.operators.calls import answer_calls, validate_calls
from viewrank.operators.checks import filter_valid, filter_rejected
from viewrank.operators.leaders import get_top_k, window_as_of
from viewrank.operators.ranking import top_with_ties
from viewrank.operators.views import counted_views
from viewrank.sources import layouts
from viewrank.sources.changes import Change
from viewrank.sources.journal import Journal
from viewrank.sources.parquet import read_files
from viewrank.sources.tables import existing_table, read_table


class WindowType(StrEnum):
    """Whether a request covers the calendar period containing its time or the trailing period."""

    TUMBLING = "tumbling"
    SLIDING = "sliding"
    NONE = "none"


def rank_hourly(
    spark: SparkSession,
    *,
    hourly: str,
    k: int = 3,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the top k videos for each stored window start, including ties.

    ``since`` and ``until`` limit the scan to the days containing window starts in that range.
    """
    counts = existing_table(spark, hourly, layouts.WINDOW_COUNTS).read_between(
        since, until
    )
    top_k_df = top_with_ties(counts, k, "view_count", ["start_time"])
    return top_k_df.select("video_id", *schemas.WINDOW, "view_count")


def query_counts(
    spark: SparkSession,
    *,
    sql: str,
    hourly: str | None = None,
    totals: str | None = None,
) -> DataFrame:
    """Run a Spark SQL query on the stored tables, exposed as temp views hourly_views and videos."""
    if hourly:
        read_table(spark, hourly, layouts.WINDOW_COUNTS).createOrReplaceTempView(
            "hourly_views"
        )
    if totals:
        read_table(spark, totals, layouts.TOTALS).createOrReplaceTempView("videos")
    return spark.sql(sql)


def top_videos(
    spark: SparkSession,
    *,
    archive: str,
    period: Period,
    k: int = 3,
    as_of: datetime | None = None,
    slide: timedelta | None = None,
    day_column: str | None = None,
) -> DataFrame:
    """Return an archive's k most viewed videos per window, or for the ``as_of`` window only.

    If the archive is partitioned by the UTC date of ``viewed_at``, pass the partition column as
    ``day_column`` to enable partition pruning for single-window queries.
    """
    if day_column is None or as_of is None or period == Period.ALL_TIME:
        events = read_files(spark, archive, schemas.VIEW_EVENTS)
    else:
        start, end = window_as_of(Period(period), as_of, slide)
        day_filter = F.col(day_column).between(
            start.date(), (end - timedelta.resolution).date()
        )
        # Infer the schema so that a misspelt column fails instead of being read as null.
        events = spark.read.parquet(archive).filter(day_filter)
    return get_top_k(counted_views(events), k, period, as_of, slide)


def answer_call(
    spark: SparkSession,
    *,
    archive: str,
    period: Period,
    window_type: WindowType,
    asked_at: datetime,
    k: int = 3,
    day_column: str | None = None,
) -> DataFrame:
    """Answer one top-k request from the views in its window. Sliding windows advance by the minute.

    The ``AllTime`` period requires the window type ``none`` and has null window bounds.
    """
    if (period == Period.ALL_TIME) != (window_type == WindowType.NONE):
        raise ValueError(
            "the window type is none for the AllTime period, and only for that"
        )
    slide = MINUTE if window_type == WindowType.SLIDING else None
    query_args = {"period": period, "k": k, "as_of": asked_at, "slide": slide}
    top_k_df = top_videos(spark, archive=archive, day_column=day_column, **query_args)
    if period == Period.ALL_TIME:
        null_bounds = dict.fromkeys(schemas.WINDOW, F.lit(None).cast("timestamp"))
        top_k_df = top_k_df.withColumns(null_bounds).withColumnRenamed(
            "views_count", "view_count"
        )
    return top_k_df.select(
        F.lit(str(period)).alias("period_name"),
        F.lit(str(window_type)).alias("window_type"),
        "place",
        *schemas.WINDOW_AND_VIDEO,
        "view_count",
    )


def answer_call_log(
    spark: SparkSession, *, calls: str, archive: str, refusals: str, delivery: str
) -> DataFrame:
    """Answer a log of top-k requests, writing those with an invalid k or period to ``refusals``."""
    validated_df = validate_calls(read_files(spark, calls, schemas.TOPK_CALLS))
    Journal(spark, refusals).append(filter_rejected(validated_df), Change(delivery))
    views = counted_views(read_files(spark, archive, schemas.VIEW_EVENTS))
    return answer_calls(filter_valid(validated_df), views)
