"""Tests for tumbling windows, sliding windows and the top-k API built on them."""

import random
from datetime import timedelta, timezone
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.by_hand import DAY, HOUR, MINUTE, WEEK
from tests.helpers import (
    assert_rows_equal,
    append_parquet_file,
    get_executed_plan,
    make_df,
    get_output_row_counts,
    collect_rows,
    make_timestamp,
)
from viewrank import Period, get_top_k
from viewrank.operators.calls import answer_calls_sliding
from viewrank.operators.counts import count_per_period
from viewrank.operators.ranking import rank_to_depths
from viewrank.operators.sliding import (
    SlidingWindow,
    sliding_candidate_counts,
    sliding_counts,
    sliding_top_k,
)
from viewrank.schemas import TOPK_CALLS, WINDOW

VIEWS_SCHEMA = "arrived_at timestamp, video_id string, viewed_at timestamp"
COUNTS_SCHEMA = "start_time timestamp, video_id string, view_count bigint"


@pytest.fixture(scope="module")
def views():
    """Generate views with a long tail, changing leaders, a gap and bursts around the half hours."""
    rng = random.Random(5)
    start = make_timestamp("21:00")
    seconds = [
        second
        for second in rng.sample(range(6 * 3600), 5000)
        if not 9000 < second < 13000
    ]
    background = [(f"v{int(rng.paretovariate(0.6)) + s // 4000}", s) for s in seconds]
    bursts = [
        (f"burst{n}", n * 1800 + rng.randint(-900, 900))
        for n in range(9)
        for _ in range(90)
    ]
    return [
        (None, video, start + timedelta(seconds=s)) for video, s in background + bursts
    ]


def test_windows_are_half_open_and_skip_null_timestamps(spark):
    timestamps = [
        make_timestamp("05:00"),
        make_timestamp("05:59:59.999999"),
        make_timestamp("06:00"),
        None,
    ]
    views_df = make_df(spark, [(None, "v", ts) for ts in timestamps], VIEWS_SCHEMA)
    assert_rows_equal(
        count_per_period(views_df, Period.HOUR),
        [
            (make_timestamp("05:00"), make_timestamp("06:00"), "v", 2),
            (make_timestamp("06:00"), make_timestamp("07:00"), "v", 1),
        ],
    )
    sliding_rows = collect_rows(
        sliding_counts(count_per_period(views_df, Period.MINUTE))
    )
    assert (len(sliding_rows), sum(row[-1] for row in sliding_rows)) == (120, 180)
    assert (make_timestamp("05:01"), make_timestamp("06:01"), "v", 2) in sliding_rows


@pytest.mark.parametrize("steps", [2, 3, 7, 60])
@pytest.mark.parametrize("k", [1, 4])
def test_sliding_windows_match_reference_implementation(spark, views, steps, k):
    window = SlidingWindow(steps * MINUTE, MINUTE)
    minute_counts_df = count_per_period(
        make_df(spark, views, VIEWS_SCHEMA), Period.MINUTE
    )
    expected = by_hand.count_sliding_windows(views, window.length, window.step)
    assert_rows_equal(
        sliding_counts(minute_counts_df, window), by_hand.counts_to_rows(expected)
    )
    assert_rows_equal(
        sliding_top_k(minute_counts_df, k, window), by_hand.top_k_per_group(expected, k)
    )


def test_sliding_counts_handle_nulls_duplicates_and_day_boundaries(spark):
    times_of_day = (
        "00:00",
        "00:58:59.999999",
        "00:59",
        "01:00",
        "23:00",
        "23:59:59.999999",
    )
    timestamps = [
        make_timestamp(time, day)
        for day in ("1969-12-31", "2024-01-01")
        for time in times_of_day
    ]
    views = [(None, video, ts) for video in (None, "", "v", "v") for ts in timestamps]
    counts = [(ts, video, 1) for _, video, ts in views]
    counts += [
        (None, "v", 1),
        (make_timestamp("00:30"), "v", None),
        (make_timestamp("00:30"), "unwatched", 0),
    ]
    expected = by_hand.counts_to_rows(by_hand.count_sliding_windows(views))
    assert_rows_equal(sliding_counts(make_df(spark, counts, COUNTS_SCHEMA)), expected)
    assert_rows_equal(sliding_counts(make_df(spark, [], COUNTS_SCHEMA)), [])


def test_long_history_is_split_across_partitions_sorted_by_date(spark):
    counts = [
        (make_timestamp("05:00") + day * DAY, f"v{n}", 1)
        for day in range(20)
        for n in range(10)
    ]
    windows_df = sliding_counts(make_df(spark, counts, COUNTS_SCHEMA))
    rows = collect_rows(
        windows_df.select(F.spark_partition_id(), "start_time", "video_id")
    )
    assert len({partition_id for partition_id, _, video in rows if video == "v0"}) > 1
    partition_dates = [(partition_id, start.date()) for partition_id, start, _ in rows]
    assert partition_dates == sorted(partition_dates)


def test_video_can_rank_first_in_a_window_without_leading_any_subwindow(spark):
    counts = [
        (make_timestamp(time), "steady", 4) for time in ("05:20", "05:40", "06:05")
    ]
    counts += [
        (make_timestamp(time), f"spike at {time}", 11)
        for time in ("05:20", "05:40", "06:05")
    ]
    minute_counts_df = make_df(
        spark, counts, "start_time timestamp, video_id string, view_count bigint"
    )
    assert (
        make_timestamp("05:10"),
        make_timestamp("06:10"),
        1,
        "steady",
        12,
    ) in collect_rows(sliding_top_k(minute_counts_df, 1))


def test_window_without_views_of_neighboring_leaders_is_still_ranked(spark):
    counts = [
        (make_timestamp("05:01"), "leader", 9),
        (make_timestamp("05:29"), "straggler", 1),
    ]
    minute_counts_df = make_df(
        spark, counts, "start_time timestamp, video_id string, view_count bigint"
    )
    assert (
        make_timestamp("05:29"),
        make_timestamp("06:29"),
        1,
        "straggler",
        1,
    ) in collect_rows(sliding_top_k(minute_counts_df, 1))


def test_long_tail_of_a_busy_hour_is_pruned_before_exploding_windows(spark):
    starts = [make_timestamp("05:00") + minute * MINUTE for minute in range(60)]
    counts = [(start, f"leader {n}", 50 + n) for start in starts for n in range(3)]
    counts += [(starts[n % 60], f"tail {n}", 1) for n in range(6000)]
    counts += [(make_timestamp(time), "quiet", 1) for time in ("04:10", "06:20")]
    minute_counts_df = make_df(
        spark, counts, "start_time timestamp, video_id string, view_count bigint"
    )
    candidates_df = sliding_candidate_counts(minute_counts_df, 3)
    assert max(get_output_row_counts(candidates_df, r"Generate .*\[offset#")) < 600
    assert not any(
        video.startswith("tail") for _, _, video, _ in collect_rows(candidates_df)
    )


def test_selected_windows_are_ranked_to_their_requested_depth(spark, views):
    depths = {
        make_timestamp("20:10"): 2,
        make_timestamp("21:29"): 1,
        make_timestamp("21:30"): 30,
        make_timestamp("23:45"): 5,
    }
    windows_df = make_df(spark, list(depths.items()), "start_time timestamp, depth int")
    minute_counts_df = count_per_period(
        make_df(spark, views, VIEWS_SCHEMA), Period.MINUTE
    )
    ranked = by_hand.top_k_per_group(by_hand.count_sliding_windows(views), 30)
    expected = [row for row in ranked if row[2] <= depths.get(row[0], 0)]
    candidates_df = sliding_counts(minute_counts_df, only=windows_df)
    assert {row[0] for row in collect_rows(candidates_df)} <= set(depths)
    result_df = rank_to_depths(candidates_df, windows_df, ["start_time"])
    assert_rows_equal(
        result_df.select(*WINDOW, "place", "video_id", "view_count"), expected
    )


@pytest.mark.parametrize("steps", [2, 7, 60])
def test_depth_pruning_keeps_all_top_k_candidates_with_exact_counts(
    spark, views, steps
):
    window = SlidingWindow(steps * MINUTE, MINUTE)
    counts = by_hand.count_sliding_windows(views, window.length, window.step)
    depths = {start: (1, 2, 5, 12, 1000)[start.minute % 5] for start, _, _ in counts}
    windows_df = make_df(spark, list(depths.items()), "start_time timestamp, k int")
    minute_counts_df = count_per_period(
        make_df(spark, views, VIEWS_SCHEMA), Period.MINUTE
    )
    candidates = collect_rows(
        sliding_counts(minute_counts_df, window, only=windows_df, depth=F.col("k"))
    )

    ranked = by_hand.top_k_per_group(counts, 1000)
    all_rows = by_hand.counts_to_rows(counts)
    thresholds = {
        start: count for start, _, rank, _, count in ranked if rank <= depths[start]
    }
    assert (
        {row for row in all_rows if row[3] >= thresholds[row[0]]}
        <= set(candidates)
        < set(all_rows)
    )
    assert len(candidates) == len(set(candidates))


def test_depth_pruning_scans_input_once(spark, at):
    minute_counts_df = spark.read.parquet(
        append_parquet_file(
            at("in"), [(make_timestamp("05:10"), "v", 1)], COUNTS_SCHEMA
        )
    )
    windows_df = make_df(
        spark, [(make_timestamp("05:00"), 3)], "start_time timestamp, k int"
    )
    candidates_df = sliding_counts(minute_counts_df, only=windows_df, depth=F.col("k"))
    assert get_executed_plan(candidates_df).count("FileScan") == 1


def test_sliding_calls_prune_long_tail_of_an_isolated_burst_before_ranking(spark):
    videos = ["a", "b", "c"] * 5 + [f"tail {n}" for n in range(500)]
    burst_df = make_df(
        spark,
        [(None, video, make_timestamp("05:17")) for video in videos],
        VIEWS_SCHEMA,
    )
    calls = [(n, make_timestamp("05:18") + n * MINUTE, 3, "Hour") for n in range(60)]
    with patch(
        "viewrank.operators.calls.rank_to_depths", wraps=rank_to_depths
    ) as rank_spy:
        answers_df = answer_calls_sliding(make_df(spark, calls, TOPK_CALLS), burst_df)
    assert rank_spy.call_args.args[0].count() == answers_df.count() == 180


def test_sliding_calls_handle_nulls_duplicates_ties_and_empty_windows(spark):
    start = make_timestamp("23:10", "1969-12-31")
    end = make_timestamp("00:10", "1970-01-01")
    videos = [None, None, None, "", "", "a", "a", "b"]
    views = [(None, video, start) for video in videos] + [
        (None, "b", None),
        (None, "b", end),
    ] * 5
    calls = [(1, end, 2, "Hour")] * 2 + [(2, end, 1, "Hour"), (3, start, 9, "Hour")]
    answers_df = answer_calls_sliding(
        make_df(spark, calls, TOPK_CALLS), make_df(spark, views, VIEWS_SCHEMA)
    )
    first = (1, start, end, None, 3)
    second = (2, start, end, "a", 2)
    assert_rows_equal(answers_df, [(1, *first), (1, *second)] * 2 + [(2, *first)])


@pytest.mark.parametrize(
    ("period", "length"),
    [("Minute", MINUTE), ("Hour", HOUR), ("Day", DAY), ("Week", WEEK)],
)
def test_top_k_as_of_returns_the_containing_window(spark, views, period, length):
    as_of = make_timestamp("22:17:30")
    ranked = by_hand.top_k_per_group(by_hand.count_tumbling_windows(views, length), 3)
    expected = [row for row in ranked if row[0] <= as_of < row[1]]
    assert_rows_equal(
        get_top_k(make_df(spark, views, VIEWS_SCHEMA), 3, period, as_of), expected
    )


def test_sliding_top_k_as_of_returns_the_latest_complete_window(spark, views):
    as_of = make_timestamp("23:17:30").replace(tzinfo=timezone(HOUR))
    ranked = by_hand.top_k_per_group(by_hand.count_sliding_windows(views), 3)
    result_df = get_top_k(
        make_df(spark, views, VIEWS_SCHEMA), 3, Period.HOUR, as_of, slide=MINUTE
    )
    assert_rows_equal(
        result_df, [row for row in ranked if row[1] == make_timestamp("22:17")]
    )


@pytest.mark.parametrize(
    ("k", "period", "slide"),
    [
        (0, "Hour", None),
        (3, "hour", None),
        (3, "AllTime", HOUR),
        (3, "Hour", 7 * MINUTE),
    ],
)
def test_top_k_rejects_invalid_arguments(spark, k, period, slide):
    with pytest.raises(ValueError):
        get_top_k(make_df(spark, [], VIEWS_SCHEMA), k, period, slide=slide)
