"""Jobs that load and repair the hourly table.

``delivery`` is an idempotency key that identifies a run's input. Rerunning a job with the same key
does not quarantine its rows again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank import schemas
from viewrank.functions.times import Period
from viewrank.operators.checks import (
    with_rejection_reason,
    missing_column_reason,
    filter_valid,
    filter_rejected,
)
from viewrank.operators.counts import count_per_period, sum_feed
from viewrank.operators.leaders import collect_top_k_per_window
from viewrank.operators.merges import get_latest_updates
from viewrank.operators.ordering import validate_k
from viewrank.operators.views import counted_views
from viewrank.sources import layouts
from viewrank.sources.changes import Change
from viewrank.sources.journal import Journal
from viewrank.sources.parquet import read_files
from viewrank.sources.scratch import materialize
from viewrank.sources.tables import open_table


def reload_hourly(
    spark: SparkSession,
    *,
    feed: str,
    hourly: str,
    quarantine: str,
    delivery: str,
    k: int = 3
) -> DataFrame:
    """Overwrite the hourly table with a feed's summed counts and return each window's top k."""
    validate_k(k)
    feed_df = read_files(spark, feed, schemas.COUNT_FEED)
    checked_df = with_rejection_reason(feed_df, missing_column_reason(feed_df.columns))
    Journal(spark, quarantine).append(filter_rejected(checked_df), Change(delivery))

    sums_df = materialize(sum_feed(filter_valid(checked_df)), "feed-sums")
    table = open_table(spark, hourly, layouts.WINDOW_COUNTS)
    table.overwrite(sums_df)

    row_counts_df = (
        table.read().groupBy(*schemas.WINDOW).agg(F.count("*").alias("rows_loaded"))
    )
    report_df = row_counts_df.join(
        collect_top_k_per_window(sums_df, k, "first_feed_id"), list(schemas.WINDOW)
    )
    return report_df.select(*schemas.WINDOW, "window_key", "rows_loaded", "top_videos")


def upsert_epochs(
    spark: SparkSession, *, updates: str, hourly: str, quarantine: str, delivery: str
) -> None:
    """Upsert batches of cumulative counts into the hourly table, keeping the latest per key.

    Each delivery is applied only once, so replaying an old one cannot overwrite newer counts.
    """
    change = Change(delivery)
    checked_df = with_rejection_reason(
        read_files(spark, updates, schemas.COUNT_UPDATES),
        missing_column_reason(["video_id"]),
    )
    Journal(spark, quarantine).append(filter_rejected(checked_df), change)
    open_table(spark, hourly, layouts.WINDOW_COUNTS).upsert(
        get_latest_updates(filter_valid(checked_df)), change
    )


def backfill_hourly(spark: SparkSession, *, archive: str, hourly: str) -> None:
    """Recount archived views, including late ones, and upsert the counts into the hourly table."""
    views_df = counted_views(read_files(spark, archive, schemas.VIEW_EVENTS))
    open_table(spark, hourly, layouts.WINDOW_COUNTS).upsert(
        count_per_period(views_df, Period.HOUR)
    )
