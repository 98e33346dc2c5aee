"""Streaming jobs that maintain the view count tables from the filtered topic."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewrank.functions import times
from viewrank.functions.times import HOUR, Period
from viewrank.operators.boards import entries_from_counts
from viewrank.operators.checks import (
    with_rejection_reason,
    id_too_long,
    filter_valid,
    filter_rejected,
)
from viewrank.operators.counts import to_unit_counts, count_all_time, roll_up_periods
from viewrank.operators.records import extract_ids, decode_timestamped_views
from viewrank.sources import layouts
from viewrank.sources.changes import Change
from viewrank.sources.journal import Journal
from viewrank.sources.tables import open_folder_table, open_table
from viewrank.streaming.runner import (
    AVAILABLE_NOW,
    AVAILABLE_NOW_UNLIMITED,
    TriggerConfig,
    cached,
    start,
)

# Spark's initial watermark is the Unix epoch, so pre-1970 views would be dropped even in the first
# batch. Shift event time forward by about 2,000 years for the aggregation, then shift it back.
_EVENT_TIME_OFFSET = timedelta(days=730_500)


def running_hourly_counts(
    views: DataFrame, lateness: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Compute stateful view counts per hour and video, plus any ``extra_aggs``.

    A window closes once an earlier batch has contained a view ``lateness`` past the window's end.
    Its state is then evicted and late views are dropped. In update mode, each batch emits the
    cumulative count of every changed key.
    """
    event_time = times.shift_time("viewed_at", _EVENT_TIME_OFFSET)
    hourly_counts = (
        views.withColumn("event_time", event_time)
        .withWatermark("event_time", f"{times.to_micros(lateness)} microseconds")
        .groupBy(F.window("event_time", "1 hour"), "video_id")
        .agg(F.count("*").alias("view_count"), *extra_aggs)
    )
    hour_start = times.shift_time("window.start", -_EVENT_TIME_OFFSET)
    return hourly_counts.select(*times.window_bounds(hour_start, HOUR), "*").drop(
        "window"
    )


def validate_video_ids(records: DataFrame) -> DataFrame:
    """Return each record's partition, offset and video id.

    Ids that are too long for the totals table get a rejection ``reason``.
    """
    video_ids = extract_ids(records, ["video_id"]).select(
        "msg_partition", "msg_offset", "video_id"
    )
    return with_rejection_reason(video_ids, id_too_long())


def count_totals(
    spark: SparkSession,
    *,
    topic: str,
    totals: str,
    quarantine: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Increment each video's all-time total, counting every topic record as one view.

    Records without a video id are counted under ``''``. Records whose id is too long for the table
    are written to ``quarantine``.
    """
    table = open_table(spark, totals, layouts.TOTALS)
    quarantine_sink = Journal(spark, quarantine)

    def process_batch(batch: DataFrame, change: Change) -> None:
        with cached(batch):
            quarantine_sink.append(filter_rejected(batch), change)
            table.add(count_all_time(filter_valid(batch)), change)

    return start(
        validate_video_ids(pace.topic(spark, topic)), process_batch, checkpoint, pace
    )


def count_hourly(
    spark: SparkSession,
    *,
    topic: str,
    hourly: str,
    checkpoint: str,
    boards: str | None = None,
    lateness: timedelta = HOUR,
    string_ids: bool = False,
    pace: TriggerConfig = AVAILABLE_NOW_UNLIMITED,
) -> StreamingQuery:
    """Count a topic's views per hour and video, and upsert the counts into the hourly table.

    The counts are cumulative and replace the stored ones, so replaying a batch is idempotent.
    If ``string_ids`` is set, non-string video ids map to ``''``, as in the totals table.
    If ``boards`` is set, changed counts are also upserted as scores into that leaderboard table.
    """
    hourly_table = open_table(spark, hourly, layouts.WINDOW_COUNTS)
    boards_table = boards and open_folder_table(spark, boards, layouts.BOARDS)

    def process_batch(batch: DataFrame, _: Change) -> None:
        if not boards_table:
            hourly_table.upsert(batch)
            return
        with cached(batch):
            hourly_table.upsert(batch)
            boards_table.upsert(entries_from_counts(batch))

    counts = running_hourly_counts(
        decode_timestamped_views(pace.topic(spark, topic), string_ids), lateness
    )
    return start(counts, process_batch, checkpoint, pace, "update")


def count_periods(
    spark: SparkSession,
    *,
    topic: str,
    counts: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain hourly, daily and weekly counts, including arbitrarily late views.

    Each batch increments the stored counts, so the stream needs neither state nor a watermark.
    """
    table = open_table(spark, counts, layouts.PERIOD_COUNTS)

    def process_batch(batch: DataFrame, change: Change) -> None:
        table.add(
            roll_up_periods(
                to_unit_counts(batch), [Period.HOUR, Period.DAY, Period.WEEK]
            ),
            change,
        )

    return start(
        decode_timestamped_views(pace.topic(spark, topic)),
        process_batch,
        checkpoint,
        pace,
    )
