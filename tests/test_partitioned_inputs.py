"""Tests for reading Hive-style ``column=value`` partitions and for time-based partition pruning."""

import pytest

from tests.by_hand import DAY, HOUR
from tests.helpers import (
    assert_rows_equal,
    append_parquet_file,
    get_executed_plan,
    make_df,
    collect_rows,
    make_timestamp,
)
from viewrank import schemas
from viewrank.functions.times import Period, utc_date
from viewrank.jobs import hourly, rankings
from viewrank.jobs.rankings import WindowType
from viewrank.sources.journal import Journal
from viewrank.sources.layouts import WINDOW_COUNTS
from viewrank.sources.parquet import read_files
from viewrank.sources.tables import read_table
from viewrank.streaming.runner import (
    PROCESSING_TIME_UNLIMITED,
    process_all_available,
    start,
)

FIVE = make_timestamp("05:00")
SIX = make_timestamp("06:00")


def test_ranking_matches_for_partitioned_and_unpartitioned_input(spark, at):
    counts = [
        (start, start + HOUR, f"v{n}", n) for start in (FIVE, SIX) for n in range(5)
    ]
    make_df(spark, counts, schemas.WINDOW_COUNTS).write.parquet(
        at("split"), partitionBy="start_time"
    )
    unpartitioned_df = rankings.rank_hourly(
        spark, hourly=append_parquet_file(at("flat"), counts, schemas.WINDOW_COUNTS)
    )
    assert unpartitioned_df.count() == 6
    assert_rows_equal(
        rankings.rank_hourly(spark, hourly=at("split")), collect_rows(unpartitioned_df)
    )
    pruned_df = rankings.rank_hourly(spark, hourly=at("split"), since=SIX)
    assert "PartitionFilters: [isnotnull(start_time" in get_executed_plan(pruned_df)
    assert_rows_equal(
        pruned_df, [row for row in collect_rows(unpartitioned_df) if row[1] == SIX]
    )


def test_upsert_uses_latest_epoch_partition_and_ignores_replayed_delivery(spark, at):
    key = (FIVE, SIX, "v")
    deliveries = {"A": [(1, *key, 9), (2, *key, 4)], "B": [(3, *key, 8)]}
    for name, updates in deliveries.items():
        make_df(spark, updates, schemas.COUNT_UPDATES).write.parquet(
            at(name), partitionBy="epoch_id"
        )
    outputs = {"hourly": at("hourly"), "quarantine": at("quarantine")}
    for name, expected_count in [("A", 4), ("B", 8), ("A", 8)]:
        hourly.upsert_epochs(spark, updates=at(name), delivery=name, **outputs)
        assert_rows_equal(
            read_table(spark, at("hourly"), WINDOW_COUNTS),
            [(FIVE, SIX, "v", expected_count)],
        )


def test_stream_discovers_partitions_added_after_start(spark, at):
    input_dir = append_parquet_file(at("view_count=5/in"), [], schemas.COUNT_UPDATES)
    stream_df = PROCESSING_TIME_UNLIMITED.files(spark, input_dir, schemas.COUNT_UPDATES)
    query = start(
        stream_df,
        Journal(spark, at("out")).append,
        at("state"),
        PROCESSING_TIME_UNLIMITED,
    )
    updates = [(1, FIVE, SIX, "a b+c/d=%41:", None), (2, SIX, SIX + HOUR, None, 3)]
    try:
        writer = make_df(spark, updates, schemas.COUNT_UPDATES).write
        writer.parquet(
            input_dir, "append", partitionBy=["epoch_id", "start_time", "video_id"]
        )
        process_all_available([query])
    finally:
        query.stop()
    assert_rows_equal(read_files(spark, at("out"), schemas.COUNT_UPDATES), updates)
    with pytest.raises(ValueError, match="beside its partitions"):
        read_files(spark, input_dir, schemas.COUNT_UPDATES)


def test_answer_call_prunes_day_partitions_outside_window(spark, at):
    views = [("u", f"v{day}", "o", FIVE + day * DAY, FIVE) for day in range(4)]
    events_df = make_df(spark, views, schemas.VIEW_EVENTS).withColumn(
        "day", utc_date("viewed_at")
    )
    events_df.write.parquet(at("archive"), partitionBy="day")
    call_kwargs = {
        "archive": at("archive"),
        "asked_at": make_timestamp("03:00:30") + 2 * DAY,
        "day_column": "day",
    }
    result_df = rankings.answer_call(
        spark, period=Period.DAY, window_type=WindowType.SLIDING, **call_kwargs
    )
    assert "PartitionFilters: [isnotnull(day" in get_executed_plan(result_df)
    end = make_timestamp("03:00") + 2 * DAY
    assert_rows_equal(result_df, [("Day", "sliding", 1, end - DAY, end, "v1", 1)])
    with pytest.raises(ValueError, match="AllTime"):
        rankings.answer_call(
            spark, period=Period.DAY, window_type=WindowType.NONE, **call_kwargs
        )
