"""Jobs that increment the all-time totals.

Increments are not idempotent, so the table records each ``delivery`` name and applies that batch
only once. Use a new name for each new batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank import schemas
from viewrank.operators.checks import (
    with_rejection_reason,
    id_too_long,
    missing_column_reason,
    filter_valid,
    filter_rejected,
)
from viewrank.operators.merges import compute_update_deltas, get_latest_updates
from viewrank.sources import layouts
from viewrank.sources.changes import Change
from viewrank.sources.journal import Journal
from viewrank.sources.parquet import read_files
from viewrank.sources.scratch import materialize
from viewrank.sources.tables import open_table


def add_feed(
    spark: SparkSession, *, feed: str, totals: str, quarantine: str, delivery: str
) -> None:
    """Add a batch of view counts to the totals exactly once, quarantining invalid rows."""
    change = Change(delivery)
    feed_df = read_files(spark, feed, schemas.COUNT_FEED)
    validated_df = with_rejection_reason(
        feed_df, missing_column_reason(["video_id", "view_count"]), id_too_long()
    )
    Journal(spark, quarantine).append(filter_rejected(validated_df), change)
    increments = (
        filter_valid(validated_df)
        .groupBy("video_id")
        .agg(F.sum("view_count").alias("views_count"))
    )
    open_table(spark, totals, layouts.TOTALS).add(increments, change)


def advance_totals(
    spark: SparkSession, *, updates: str, hourly: str, totals: str, delivery: str
) -> DataFrame:
    """Diff cumulative updates against the hourly table, add the deltas to totals and return them.

    The updates are then upserted into the hourly table, which is the baseline for the next batch.
    The upsert runs last, so a failure between the two writes loses no data.
    """
    change = Change(delivery)
    hourly_table = open_table(spark, hourly, layouts.WINDOW_COUNTS)
    updates_df = read_files(spark, updates, schemas.COUNT_UPDATES).filter(
        F.col("video_id").isNotNull()
    )
    latest_df = materialize(get_latest_updates(updates_df), "updates")

    valid_df = filter_valid(with_rejection_reason(latest_df, id_too_long()))
    deltas = materialize(compute_update_deltas(valid_df, hourly_table.read()), "deltas")
    increments = deltas.withColumnRenamed("delta", "views_count")
    open_table(spark, totals, layouts.TOTALS).add(increments, change)
    hourly_table.upsert(latest_df, change)
    return deltas
