"""Ranking by count, with three rules for handling ties.

* Keep ties: equal counts share a rank and leave a gap, so a result can have more than k rows.
* First seen: ties go to the row that appeared first in the input.
* Larger id: ties go to the larger id in byte order. Leaderboards use this rule.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.operators.joins import (
    join_null_safe,
    join_skewed_groups,
    semi_join,
    salt,
    get_salt_bucket_count,
)
from viewrank.operators.ordering import prune_within_partitions, top_k, validate_k
from viewrank.schemas import WINDOW


def order_by_score_then_id(
    score_col: str = "view_count", id_col: str = "video_id"
) -> list[Column]:
    """Order by descending score, nulls last; ties go to the larger id."""
    return [F.desc(score_col), F.desc(id_col)]


def order_by_score_then_sequence(
    sequence_col: str, score_col: str = "view_count"
) -> list[Column]:
    """Order by descending score; ties go to the smaller ``sequence_col`` value."""
    return [F.desc(score_col), F.asc(sequence_col)]


def compute_rank_ranges(
    df: DataFrame, score_col: str, per: Sequence[str], split_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct score, with its ``first_place`` and ``last_place``.

    This represents the full ranking compactly: n views allow at most sqrt(2n) distinct positive
    counts, however many videos there are. Each range is repeated for each ``split_by`` value in it.
    """
    histogram = df.groupBy(*per, score_col, *split_by).agg(F.count("*").alias("_size"))
    window = Window.partitionBy(*per).orderBy(F.desc(score_col))
    running_count = F.sum("_size").over(window)
    tie_count = F.sum("_size").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    rank_bounds = {
        "first_place": running_count - tie_count + 1,
        "last_place": running_count,
    }
    return histogram.withColumns(rank_bounds).drop("_size")


def with_rank(df: DataFrame, score_col: str, per: Sequence[str] = ()) -> DataFrame:
    """Add ``rnk``: 1 plus the number of rows in the group with a higher score.

    A window function would sort each group in one task, so ranks are computed per distinct score
    and joined back. The join is salted because most videos share the lowest few counts.
    """
    salted = df.withColumn(
        "_salt", salt(df.columns, get_salt_bucket_count(df.sparkSession))
    )
    rank_ranges = compute_rank_ranges(salted, score_col, per, split_by=["_salt"])
    ranked = join_null_safe(salted, rank_ranges, [*per, score_col, "_salt"])
    return ranked.select(*df.columns, F.col("first_place").alias("rnk"))


def top_with_ties(
    df: DataFrame, k: int, score_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return rows with ``rnk`` at most ``k``. Rows stay distributed even if a whole group ties."""
    validate_k(k)
    candidates = prune_within_partitions(df, F.rank(), k, [F.desc(score_col)], per)
    top_rows = with_rank(candidates, score_col, per).filter(F.col("rnk") <= k)
    return top_rows.withColumn("rnk", F.col("rnk").cast("int"))


def rank_to_depths(
    counts: DataFrame, depths: DataFrame, per: Sequence[str]
) -> DataFrame:
    """Return the top ``depth`` videos, with their ``place``, for each group in ``depths``.

    Other groups are filtered out first. The rank ranges then give the minimum qualifying count,
    so the long tail is pruned before the ranking shuffle. Ties go to the larger id.
    """
    num_groups = depths.count()
    counts = semi_join(counts, depths.select(*per), num_groups)
    rank_ranges = join_null_safe(
        compute_rank_ranges(counts, "view_count", per), depths, per
    )
    top_ranges = rank_ranges.filter(F.col("first_place") <= F.col("depth"))
    thresholds = top_ranges.groupBy(*per, "depth").agg(
        F.min("view_count").alias("_bar")
    )
    joined = join_skewed_groups(counts, thresholds, per, rows_at_most=num_groups)
    candidates = joined.filter(F.col("view_count") >= F.col("_bar")).drop("_bar")
    return top_k(candidates, F.col("depth"), order_by_score_then_id(), per).drop(
        "depth"
    )


def rank_by_tie_rules(counts: DataFrame, k: int, sequence_col: str) -> DataFrame:
    """Return the window counts in the top ``k`` under any tie rule, with their rank under each.

    ``tied_rank`` is partitioned by ``start_time``; ``first_seen_place`` and ``board_place`` are
    partitioned by window. Each is null where it exceeds ``k``.
    """
    rankings = {
        "tied_rank": top_with_ties(counts, k, "view_count", ["start_time"]),
        "first_seen_place": top_k(
            counts, k, order_by_score_then_sequence(sequence_col), WINDOW
        ),
        "board_place": top_k(counts, k, order_by_score_then_id(), WINDOW),
    }
    renamed = (ranked.toDF(*counts.columns, rule) for rule, ranked in rankings.items())
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), renamed
    )
    return combined.groupBy(*counts.columns).agg(
        *(F.max(rule).alias(rule) for rule in rankings)
    )
