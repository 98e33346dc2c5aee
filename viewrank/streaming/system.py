"""The end-to-end streaming pipeline.

    requests -> ingest -> view topic -> filter -> filtered topic -+-> totals
                                                                  +-> hourly counts -> boards

Every query has its own checkpoint, so it can also be stopped and run independently. The hourly
counter then needs ``string_ids`` so that both counters parse video ids the same way.

By default, a batch contains all available data. A batch size limit in ``pace`` applies to all
queries and should fit a full delivery: views deferred to a later batch may be dropped as late.
"""

from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewrank.functions.keys import HOURLY_BOARD_PREFIX, parse_board_window
from viewrank.jobs.boards import replace_hourly_boards
from viewrank.operators.boards import (
    top_k_per_board,
    entries_from_counts,
    drop_near_hour_windows,
)
from viewrank.operators.ordering import validate_k
from viewrank.sources import layouts
from viewrank.sources.connections import load_connection_settings
from viewrank.sources.tables import open_table, read_table
from viewrank.streaming.counters import count_hourly, count_totals
from viewrank.streaming.intake import filter_self_views, ingest_requests
from viewrank.streaming.runner import (
    AVAILABLE_NOW_UNLIMITED,
    TriggerConfig,
    Tier,
    await_all_terminated,
    running,
)


@dataclass(frozen=True)
class LocationOverrides:
    """Optional locations for topics and tables outside the pipeline's output directory."""

    view_topic: str | None = None
    filtered_topic: str | None = None
    totals: str | None = None
    hourly: str | None = None
    boards: str | None = None


class StoreLocations:
    """Locations of the pipeline's topics, tables and logs, under ``output`` unless overridden."""

    def __init__(
        self, output: str, overrides: LocationOverrides = LocationOverrides()
    ) -> None:
        self.view_topic = overrides.view_topic or f"{output}/view_topic"
        self.filtered_topic = overrides.filtered_topic or f"{output}/filtered_topic"
        self.totals = overrides.totals or f"{output}/totals"
        self.hourly = overrides.hourly or f"{output}/hourly"
        self.boards = overrides.boards or f"{output}/boards"
        self.rejected_requests = f"{output}/rejected_requests"
        self.dropped_records = f"{output}/dropped_records"
        self.oversized_ids = f"{output}/oversized_ids"


def run_system(
    spark: SparkSession,
    *,
    requests: str,
    output: str,
    checkpoint: str,
    locations: LocationOverrides = LocationOverrides(),
    connection_settings: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW_UNLIMITED,
    k: int = 3,
) -> DataFrame:
    """Run the pipeline from raw requests to hourly leaderboards, resuming from the checkpoint.

    With a trigger interval, the pipeline runs until stopped and every batch updates the
    leaderboards.
    """
    validate_k(k)
    load_connection_settings(spark, connection_settings)
    stores = StoreLocations(output, locations)
    with running_system(spark, requests, stores, checkpoint, pace) as queries:
        await_all_terminated(*queries)
    return read_top_k_with_totals(spark, stores, k)


def filter_and_count(
    spark: SparkSession,
    *,
    topic: str,
    output: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW_UNLIMITED,
) -> None:
    """Filter a view topic once, and update both the totals and hourly counts from the result."""
    tiers = counting_tiers(
        spark, StoreLocations(output, LocationOverrides(view_topic=topic)), checkpoint
    )
    with running(pace, *tiers) as queries:
        await_all_terminated(*queries)


def running_system(
    spark: SparkSession,
    requests: str,
    stores: StoreLocations,
    checkpoint: str,
    pace: TriggerConfig,
) -> AbstractContextManager[list[StreamingQuery]]:
    """Return a context manager that runs all four queries on top of the existing table data.

    The leaderboards are rebuilt first, so each clock hour's leaderboard exactly matches that hour's
    counts. After that, each batch only needs to upsert its changed counts.
    """
    counts = open_table(spark, stores.hourly, layouts.WINDOW_COUNTS).read()
    replace_hourly_boards(
        spark, stores.boards, entries_from_counts(drop_near_hour_windows(counts))
    )
    ingest_job = partial(
        ingest_requests,
        spark,
        requests=requests,
        topic=stores.view_topic,
        quarantine=stores.rejected_requests,
        checkpoint=f"{checkpoint}/ingest",
    )
    return running(
        pace, [ingest_job], *counting_tiers(spark, stores, checkpoint, stores.boards)
    )


def counting_tiers(
    spark: SparkSession,
    stores: StoreLocations,
    checkpoint: str,
    boards: str | None = None,
) -> list[Tier]:
    """Build two job tiers: the self-view filter, followed by the totals and hourly counters."""
    filter_job = partial(
        filter_self_views,
        spark,
        topic=stores.view_topic,
        filtered_topic=stores.filtered_topic,
        audit_log=stores.dropped_records,
        checkpoint=f"{checkpoint}/filter",
    )
    totals_job = partial(
        count_totals,
        spark,
        topic=stores.filtered_topic,
        totals=stores.totals,
        quarantine=stores.oversized_ids,
        checkpoint=f"{checkpoint}/totals",
    )
    hourly_job = partial(
        count_hourly,
        spark,
        topic=stores.filtered_topic,
        hourly=stores.hourly,
        boards=boards,
        checkpoint=f"{checkpoint}/hourly",
        string_ids=True,
    )
    return [[filter_job], [totals_job, hourly_job]]


def read_top_k_with_totals(
    spark: SparkSession, stores: StoreLocations, k: int, starting: str = ""
) -> DataFrame:
    """Return the top k videos of each stored hourly leaderboard, joined with their all-time totals.

    ``starting`` filters leaderboards by a start time prefix, such as ``2025-03-09``.
    """
    entries = read_table(spark, stores.boards, layouts.BOARDS)
    matching_entries = entries.filter(
        F.col("board_key").startswith(HOURLY_BOARD_PREFIX + starting)
    )
    totals = read_table(spark, stores.totals, layouts.TOTALS)
    leaders = top_k_per_board(matching_entries, k).join(totals, "video_id", "left")
    return leaders.select(
        *parse_board_window(),
        "place",
        "video_id",
        F.col("score").alias("view_count"),
        "views_count",
    )
