"""Tests that skew-aware joins match regular joins and spread hot keys across tasks."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, collect_rows
from viewrank.llm.crowds import Crowds, tile_join_side, join_narrow, join_salted
from viewrank.operators import joins
from viewrank.session import overridden

NUM_ROWS = 6000
NO_JOIN_OPTIMIZATION_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


def make_skewed_df(spark):
    return spark.range(NUM_ROWS).selectExpr("id", "id % 2 * id AS bucket")


@pytest.mark.parametrize("join", [join_salted, join_narrow])
def test_hot_key_is_spread_across_partitions(spark, monkeypatch, join):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    skewed_df = make_skewed_df(spark)
    with overridden(spark, NO_JOIN_OPTIMIZATION_CONF):
        joined_df = join(
            skewed_df, skewed_df.groupBy("bucket").count(), "bucket", "count", by="id"
        )
        joined_rows = collect_rows(
            joined_df.select("id", "count", F.spark_partition_id())
        )
    assert sorted(row[:2] for row in joined_rows) == [
        (n, 1 if n % 2 else NUM_ROWS // 2) for n in range(NUM_ROWS)
    ]
    assert (
        max(Counter(partition_id for *_, partition_id in joined_rows).values())
        < NUM_ROWS / 6
    )


def test_only_hot_keys_are_split(spark):
    hot_keys = Crowds.among(
        make_skewed_df(spark).groupBy("bucket").count(), "bucket", "count"
    )
    assert hot_keys.keys == [0]


def test_salted_join_handles_empty_input(spark):
    empty_df = make_skewed_df(spark).limit(0)
    assert_rows_equal(
        join_salted(
            empty_df, empty_df.groupBy("bucket").count(), "bucket", "count", by="id"
        ),
        [],
    )


def test_each_row_pair_joins_in_exactly_one_bounded_tile(spark):
    size_exprs = "40 AS lefts", "100 AS rights"
    left_df = tile_join_side(
        spark.range(40).selectExpr("id AS a", *size_exprs), "lefts", "rights", "a", 10
    )
    right_df = tile_join_side(
        spark.range(100).selectExpr("id AS b", *size_exprs), "rights", "lefts", "b", 10
    )
    tile_keys = ["lefts_block", "rights_block"]
    joined_rows = collect_rows(
        left_df.join(right_df, tile_keys).select("a", "b", *tile_keys)
    )
    assert sorted(row[:2] for row in joined_rows) == list(
        product(range(40), range(100))
    )
    assert max(Counter(row[2:] for row in joined_rows).values()) < 4 * 10 * 10
