"""Streaming jobs that maintain top-k leaderboard tables.

Spark cannot rank a streaming aggregate, and a batch contains only the changed keys. Each job
therefore updates its stored counts first, then recomputes the rankings the batch may have affected.
Ranking depends only on the stored counts, so it is safe to repeat after a restart.
A leaderboard's k is fixed: to change it, start with a new table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewrank import schemas
from viewrank.functions.times import Period
from viewrank.operators.checks import filter_valid
from viewrank.operators.counts import count_all_time, count_per_period
from viewrank.operators.heavy_items import top_k_items
from viewrank.operators.leaders import top_k_all_time, top_k_per_window
from viewrank.operators.merges import keep_latest_epoch, get_latest_updates
from viewrank.operators.ordering import validate_k
from viewrank.operators.records import decode_timestamped_views
from viewrank.operators.sketch import SketchShape, Sketch, filter_valid_items
from viewrank.operators.sliding import (
    sliding_top_k,
    steps_in_windows,
    windows_containing_steps,
)
from viewrank.sources import layouts
from viewrank.sources.changes import Change
from viewrank.sources.scratch import materialize
from viewrank.sources.tables import open_folder_table, open_table
from viewrank.streaming.counters import validate_video_ids
from viewrank.streaming.runner import AVAILABLE_NOW, TriggerConfig, start


def track_window_leaders(
    spark: SparkSession,
    *,
    updates: str,
    hourly: str,
    leaders: str,
    checkpoint: str,
    k: int = 3,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert a stream of cumulative counts and maintain the top k videos per window.

    The table stores each count's epoch, so updates may arrive out of order. Counts can decrease, so
    a changed window is re-ranked from all of its stored rows.
    """
    validate_k(k)
    counts_table = open_folder_table(spark, hourly, layouts.EPOCH_COUNTS)
    leaders_table = open_table(spark, leaders, layouts.WINDOW_LEADERS)
    if leaders_table.read().isEmpty():
        leaders_table.overwrite(top_k_per_window(counts_table.read(), k))

    def process_batch(batch: DataFrame, _: Change) -> None:
        counts_table.upsert(get_latest_updates(batch), rule=keep_latest_epoch)
        changed_windows = materialize(
            batch.select(*schemas.WINDOW).distinct(), "windows"
        )
        # Videos are never removed from a window, so the upsert overwrites every existing rank.
        leaders_table.upsert(
            top_k_per_window(counts_table.read_matching(changed_windows), k)
        )

    update_stream = pace.files(spark, updates, schemas.COUNT_UPDATES)
    return start(
        update_stream.filter(F.col("video_id").isNotNull()),
        process_batch,
        checkpoint,
        pace,
    )


def track_all_time_leaders(
    spark: SparkSession,
    *,
    topic: str,
    totals: str,
    leaders: str,
    checkpoint: str,
    k: int = 10,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Add a topic's views to the stored totals and maintain the all-time top k videos.

    All totals are ranked at startup. After that they only increase, so each batch ranks just the
    previous top k and the videos in the batch.
    """
    validate_k(k)
    totals_table = open_table(spark, totals, layouts.TOTALS)
    leaders_table = open_table(spark, leaders, layouts.ALL_TIME_LEADERS)
    leaders_table.overwrite(top_k_all_time(totals_table.read(), k))

    def process_batch(batch: DataFrame, change: Change) -> None:
        increments = materialize(count_all_time(batch), "increases")
        totals_table.add(increments, change)
        candidates = (
            increments.select("video_id")
            .union(leaders_table.read().select("video_id"))
            .distinct()
        )
        leaders_table.overwrite(
            top_k_all_time(totals_table.read_matching(candidates), k)
        )

    return start(
        filter_valid(validate_video_ids(pace.topic(spark, topic))),
        process_batch,
        checkpoint,
        pace,
    )


def track_sliding_leaders(
    spark: SparkSession,
    *,
    topic: str,
    minutes: str,
    leaders: str,
    checkpoint: str,
    k: int = 3,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the top k videos per one-hour window, sliding every minute.

    Only per-minute counts are stored. This takes 1/60 of the state of a sliding window aggregation
    and allows arbitrarily late views.
    """
    validate_k(k)
    counts_table = open_folder_table(spark, minutes, layouts.WINDOW_COUNTS)
    leaders_table = open_table(spark, leaders, layouts.WINDOW_LEADERS)

    def process_batch(batch: DataFrame, change: Change) -> None:
        increments = materialize(count_per_period(batch, Period.MINUTE), "increases")
        counts_table.add(increments, change)
        changed_windows = materialize(windows_containing_steps(increments), "windows")
        leaders_table.upsert(
            sliding_top_k(
                counts_table.read_matching(steps_in_windows(changed_windows)),
                k,
                only=changed_windows,
            )
        )

    return start(
        decode_timestamped_views(pace.topic(spark, topic)),
        process_batch,
        checkpoint,
        pace,
    )


def track_top_items(
    spark: SparkSession,
    *,
    items: str,
    sketch: str,
    leaders: str,
    checkpoint: str,
    k: int = 10,
    shape: SketchShape = SketchShape(),
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain a count-min sketch of weighted items and its top k, using fixed-size state.

    The candidates are the previous top k and the batch's items. Any other item was outranked by k
    estimates after its last update, and estimates never decrease.
    """
    validate_k(k)
    sketch_table = open_table(spark, sketch, layouts.SKETCH)
    leaders_table = open_table(spark, leaders, layouts.TOP_ITEMS)

    def process_batch(batch: DataFrame, change: Change) -> None:
        merged_sketch = Sketch.from_stored(sketch_table.read(), shape).merge(
            Sketch.of(batch, shape)
        )
        sketch_table.overwrite(merged_sketch.to_stored(), change)
        candidates = batch.select("item").union(leaders_table.read().select("item"))
        leaders_table.overwrite(
            top_k_items(Sketch(sketch_table.read(), shape), candidates, k)
        )

    item_stream = pace.files(spark, items, schemas.WEIGHTED_ITEMS)
    return start(filter_valid_items(item_stream), process_batch, checkpoint, pace)
