"""Analyze the watermark's effect on late data by replaying an archive in daily deliveries.

Only complete days are replayed: those earlier than ``before`` if it is given, and otherwise all but
the archive's latest day, which may still be receiving data.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewrank import schemas
from viewrank.functions import times
from viewrank.functions.times import HOUR
from viewrank.operators.views import counted_views, filter_timestamped
from viewrank.sources.changes import Change
from viewrank.sources.files import HadoopFileSystem
from viewrank.sources.journal import Journal
from viewrank.sources.parquet import read_files
from viewrank.streaming.counters import running_hourly_counts
from viewrank.streaming.replay import replay_by_day
from viewrank.streaming.runner import (
    PROCESSING_TIME_UNLIMITED,
    TriggerConfig,
    running,
    start,
)

CHANGE_LOG = f"delivery_day date, {schemas.WINDOW_COUNTS}"
LATENESS_REPORT = (
    "delivery_day date, start_time timestamp, cutoff_time timestamp, "
    "kept_views bigint, dropped_views bigint, latest_view timestamp"
)


def log_hourly_changes(
    spark: SparkSession,
    *,
    archive: str,
    change_log: str,
    checkpoint: str,
    lateness: timedelta = HOUR,
    before: date | None = None,
) -> None:
    """Replay an archive, count views per hour, and log the new count of every changed key."""
    journal = Journal(spark, change_log)
    # Days are replayed in order, so a changed key's latest delivery day is the one that updated it.
    delivery_day = F.max(times.utc_date("arrived_at")).alias("delivery_day")

    def process_batch(batch: DataFrame, change: Change) -> None:
        if not journal.append(batch, change):
            # Force evaluation: Spark only commits state for a computed batch, even on replay.
            batch.write.format("noop").mode("append").save()

    def start_query(
        views: DataFrame, query_checkpoint: str, pace: TriggerConfig
    ) -> StreamingQuery:
        counts = running_hourly_counts(views, lateness, delivery_day)
        return start(counts, process_batch, query_checkpoint, pace, "update")

    _replay_archive(spark, archive, checkpoint, before, start_query)


def report_late_views(
    spark: SparkSession,
    *,
    archive: str,
    report: str,
    checkpoint: str,
    lateness: timedelta = HOUR,
    before: date | None = None,
) -> None:
    """Report how many views the watermark keeps and drops per delivery day and hour.

    Spark does not expose which rows a watermark drops, so the cutoff is applied explicitly here.
    It is derived from the existing report's ``latest_view`` column. The full report is read only
    at startup; after that, each delivery's journal entry advances the cutoff.
    """
    journal = Journal(spark, report)
    latest_view_time = _read_latest_view_time(spark, report, at_least=F.lit(None))

    def process_batch(batch: DataFrame, change: Change) -> None:
        nonlocal latest_view_time
        hourly_counts = batch.groupBy(
            times.utc_date("arrived_at").alias("delivery_day"),
            times.floor_time("viewed_at", HOUR).alias("start_time"),
        ).agg(F.count("*").alias("views"), F.max("viewed_at").alias("latest_view"))
        cutoff = F.timestamp_millis(
            F.unix_millis(times.shift_time(latest_view_time, -lateness))
        )
        is_window_closed = times.shift_time("start_time", HOUR) <= F.col("cutoff_time")
        dropped_views = F.when(is_window_closed, F.col("views")).otherwise(0)
        metrics = hourly_counts.withColumn("cutoff_time", cutoff).withColumns(
            {
                "kept_views": F.col("views") - dropped_views,
                "dropped_views": dropped_views,
            }
        )
        journal.append(metrics.drop("views"), change)
        latest_view_time = _read_latest_view_time(
            spark, journal.entry(change), at_least=latest_view_time
        )

    def start_query(
        views: DataFrame, query_checkpoint: str, pace: TriggerConfig
    ) -> StreamingQuery:
        return start(views, process_batch, query_checkpoint, pace)

    _replay_archive(spark, archive, checkpoint, before, start_query)


def _read_latest_view_time(
    spark: SparkSession, location: str, at_least: Column
) -> Column:
    """Return the latest view time in a report or report entry as a literal, or null if unknown."""
    latest_view_time = F.greatest(F.max("latest_view"), at_least)
    # Collect as epoch microseconds to avoid conversion to the local time zone.
    micros = (
        read_files(spark, location, LATENESS_REPORT)
        .agg(F.unix_micros(latest_view_time))
        .first()[0]
    )
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def _replay_archive(
    spark: SparkSession,
    archive: str,
    checkpoint: str,
    before: date | None,
    run: Callable[[DataFrame, str, TriggerConfig], StreamingQuery],
) -> None:
    landing_dir = f"{checkpoint}/deliveries"
    HadoopFileSystem(spark, landing_dir).make_folder(landing_dir)
    events = read_files(spark, archive, schemas.VIEW_EVENTS)
    views = counted_views(
        PROCESSING_TIME_UNLIMITED.files(spark, landing_dir, schemas.VIEW_EVENTS)
    )
    job = partial(run, filter_timestamped(views), f"{checkpoint}/progress")
    with running(PROCESSING_TIME_UNLIMITED, [job]) as queries:
        replay_by_day(events, "arrived_at", landing_dir, queries, before)
