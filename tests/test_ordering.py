"""Tests for top-k, row numbering and ranking against pure-Python reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.by_hand import HOUR
from tests.helpers import assert_rows_equal, make_df, collect_rows, make_timestamp
from viewrank import schemas
from viewrank.operators.ordering import (
    skip_top_rows,
    compute_min_max,
    top_k,
    with_row_number,
)
from viewrank.operators.ranking import (
    order_by_score_then_id,
    rank_by_tie_rules,
    top_with_ties,
    with_rank,
)
from viewrank.session import overridden

SCORES_SCHEMA = "team string, video_id string, view_count bigint"


@pytest.fixture
def scores():
    """Return skewed rows where about a third have a null group key and most counts are tied."""
    rng = random.Random(3)
    teams = [None] * 3 + list("abcdef")
    return [
        (rng.choice(teams), f"v{n}", int(rng.paretovariate(1.2))) for n in range(6000)
    ]


@pytest.fixture
def spread(spark, scores):
    """Yield a scores DataFrame with AQE coalescing disabled so it stays multi-partition despite its size."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield make_df(spark, scores, SCORES_SCHEMA).repartition(5, "video_id")


def expected_top_k(scores, k):
    ranked = by_hand.top_k_per_group(
        {(team, video_id): count for team, video_id, count in scores}, k
    )
    return [(team, video_id, count, rank) for team, rank, video_id, count in ranked]


def expected_ranks(scores):
    tie_sizes = Counter((team, count) for team, _, count in scores)
    ranks = {
        (team, count): 1
        + sum(n for (t, c), n in tie_sizes.items() if t == team and c > count)
        for team, count in tie_sizes
    }
    return [
        (team, video_id, count, ranks[team, count]) for team, video_id, count in scores
    ]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], (0, None, None)),
        ([5], (1, 5, 5)),
        ([5, 3], (2, 3, 5)),
        ([5, 3, 10], (3, 3, 10)),
    ],
)
def test_compute_min_max_returns_count_min_and_max(spark, values, expected):
    df = make_df(spark, [(value,) for value in values], "value bigint")
    assert_rows_equal(compute_min_max(df, F.col("value")), [expected])


def test_skip_top_rows_preserves_original_row_numbers(spark):
    df = make_df(spark, [(5,), (3,), (10,)], "value bigint")
    assert_rows_equal(skip_top_rows(df, [F.asc("value")]), [(3, 1), (5, 2), (10, 3)])
    assert_rows_equal(skip_top_rows(df, [F.desc("value")], removed=1), [(5, 2), (3, 3)])
    assert_rows_equal(skip_top_rows(df, [F.asc("value")], removed=3), [])


@pytest.mark.parametrize("k", [1, 3, 1000, 1001, 10**6])
def test_top_k_per_group_matches_reference(spread, scores, k):
    assert_rows_equal(
        top_k(spread, k, order_by_score_then_id(), ["team"]), expected_top_k(scores, k)
    )


@pytest.mark.parametrize("k", [2, 1500])
def test_global_top_k_matches_reference(spread, scores, k):
    expected = expected_top_k([("", *row[1:]) for row in scores], k)
    assert_rows_equal(
        top_k(spread.drop("team"), k, order_by_score_then_id()),
        [row[1:] for row in expected],
    )


def test_top_k_supports_different_k_per_group(spread, scores):
    with_k_df = spread.withColumn(
        "k", F.when(F.col("team").isNull(), 1200).otherwise(2)
    )
    expected = [
        row for row in expected_top_k(scores, 1200) if row[0] is None or row[-1] <= 2
    ]
    assert_rows_equal(
        top_k(with_k_df, F.col("k"), order_by_score_then_id(), ["team"]).drop("k"),
        expected,
    )


@pytest.mark.parametrize("k", [0, -1])
def test_rejects_k_below_one(spread, k):
    with pytest.raises(ValueError, match="at least 1"):
        top_k(spread, k, order_by_score_then_id())
    with pytest.raises(ValueError, match="at least 1"):
        top_with_ties(spread, k, "view_count")


def test_duplicate_rows_get_consecutive_row_numbers(spread, scores):
    numbered_df = with_row_number(spread.select("view_count"), [F.asc("view_count")])
    counts = sorted(count for _, _, count in scores)
    assert_rows_equal(
        numbered_df, [(count, row_number) for row_number, count in enumerate(counts, 1)]
    )


def test_ranks_leave_gaps_after_ties(spread, scores):
    assert_rows_equal(with_rank(spread, "view_count", ["team"]), expected_ranks(scores))


@pytest.mark.parametrize("k", [3, 400, 1001])
def test_top_with_ties_includes_all_ties_at_cutoff(spread, scores, k):
    expected = [row for row in expected_ranks(scores) if row[-1] <= k]
    assert_rows_equal(top_with_ties(spread, k, "view_count", ["team"]), expected)


def test_three_tie_breaking_rules_produce_different_ranks(spark):
    counts = [
        ("05:00", "video_1", 90),
        ("05:00", "video_2", 70),
        ("05:00", "video_10", 50),
        ("05:00", "video_9", 50),
        ("05:00", "video_3", 10),
        ("06:00", "video_1", 40),
        ("06:00", "video_4", 40),
    ]
    feed = [
        (n, make_timestamp(start), make_timestamp(start) + HOUR, *rest)
        for n, (start, *rest) in enumerate(counts)
    ]
    ranked_df = rank_by_tie_rules(
        make_df(spark, feed, schemas.COUNT_FEED), 3, "feed_id"
    )
    assert [row[3:] for row in sorted(collect_rows(ranked_df))] == [
        ("video_1", 90, 1, 1, 1),
        ("video_2", 70, 2, 2, 2),
        ("video_10", 50, 3, 3, None),
        ("video_9", 50, 3, None, 3),
        ("video_1", 40, 1, 1, 2),
        ("video_4", 40, 1, 2, 1),
    ]
