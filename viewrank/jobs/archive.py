"""Batch job that replays archived views to the view topic."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from viewrank import schemas
from viewrank.operators.checks import (
    with_rejection_reason,
    missing_column_reason,
    filter_valid,
    filter_rejected,
)
from viewrank.operators.records import encode_views
from viewrank.sources.changes import Change
from viewrank.sources.journal import Journal
from viewrank.sources.parquet import read_files
from viewrank.sources.topics import topic_sink


def republish_archive(
    spark: SparkSession, *, archive: str, topic: str, quarantine: str, delivery: str
) -> None:
    """Publish archived views with their original event time, quarantining those without one."""
    change = Change(delivery)
    checked_df = with_rejection_reason(
        read_files(spark, archive, schemas.VIEW_EVENTS),
        missing_column_reason(["viewed_at"]),
    )
    Journal(spark, quarantine).append(filter_rejected(checked_df), change)
    records_df = encode_views(
        filter_valid(checked_df), F.monotonically_increasing_id(), F.col("arrived_at")
    )
    topic_sink(spark, topic).append(records_df, change)
