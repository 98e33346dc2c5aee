"""Answer a log of top-k calls in a single batch.

Each requested window is ranked once, up to the largest ``k`` among its calls, and the ranking is
then joined back to all of those calls.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.functions import times
from viewrank.functions.numbers import floor_log2
from viewrank.functions.times import Period
from viewrank.operators.counts import to_unit_counts, roll_up
from viewrank.operators.joins import (
    join_null_safe,
    semi_join,
    salt,
    get_salt_bucket_count,
)
from viewrank.operators.ranking import rank_to_depths
from viewrank.operators.sliding import sliding_counts
from viewrank.operators.views import filter_timestamped
from viewrank.schemas import WINDOW
from viewrank.sources.scratch import materialize

_WINDOWED_PERIODS = (Period.MINUTE, Period.HOUR, Period.DAY)
CALL_PERIODS = (*_WINDOWED_PERIODS, Period.ALL_TIME)
STORED_PERIODS = (Period.HOUR, Period.DAY, Period.ALL_TIME)
_PERIOD_WINDOW_KEY = ["period_name", "start_time"]


def validate_calls(
    calls: DataFrame, supported_periods: Sequence[Period] = CALL_PERIODS
) -> DataFrame:
    """Add a rejection ``reason``: ``bad_k``, ``bad_period`` or ``period_not_offered``."""
    period_name = F.col("period_name")
    reason = (
        F.when(F.col("k").isNull() | (F.col("k") < 1), "bad_k")
        .when(
            period_name.isNull() | ~period_name.isin(*map(str, CALL_PERIODS)),
            "bad_period",
        )
        .when(~period_name.isin(*map(str, supported_periods)), "period_not_offered")
    )
    return calls.withColumn("reason", reason)


def answer_calls(calls: DataFrame, views: DataFrame) -> DataFrame:
    """For each valid call, return the top ``k`` videos of the period containing its ``asked_at``.

    The window of an ``AllTime`` call has null bounds. Per-minute counts have nearly as many rows as
    the raw views, so they are only computed for the requested minutes.
    """
    windowed_calls = _with_window_start(calls)
    depths = _max_k_per_window(windowed_calls, _PERIOD_WINDOW_KEY)
    minute_keys = depths.filter(F.col("period_name") == Period.MINUTE.value).select(
        "start_time"
    )
    minute = times.floor_time("start_time", times.MINUTE)
    by_minute = to_unit_counts(views).withColumn("start_time", minute)

    # Views without a timestamp get null window bounds and only contribute to all-time counts.
    hourly = roll_up(to_unit_counts(views), Period.HOUR)
    daily = roll_up(hourly, Period.DAY)
    counts = {
        Period.MINUTE: roll_up(
            semi_join(by_minute, minute_keys, minute_keys.count()), Period.MINUTE
        ),
        Period.HOUR: hourly,
        Period.DAY: daily,
        Period.ALL_TIME: daily.groupBy("video_id").agg(
            F.sum("view_count").alias("view_count")
        ),
    }
    return _rank_and_answer_calls(windowed_calls, depths, counts)


def answer_calls_from_counts(
    calls: DataFrame,
    read_hourly_counts: Callable[[DataFrame], DataFrame],
    totals: DataFrame,
) -> DataFrame:
    """Answer ``STORED_PERIODS`` calls like :func:`answer_calls`, from hourly counts and totals.

    ``read_hourly_counts`` takes the distinct clock-hour windows required and returns their counts.
    """
    windowed_calls = _with_window_start(calls)
    depths = _max_k_per_window(windowed_calls, _PERIOD_WINDOW_KEY)
    first_slot = times.to_window_index("start_time", times.HOUR)
    extra_slots = F.when(F.col("period_name") == Period.DAY.value, 23).otherwise(0)
    slots = depths.select(
        F.explode(F.sequence(first_slot, first_slot + extra_slots)).alias("slot")
    ).distinct()
    start = times.window_index_to_start(F.col("slot"), times.HOUR)
    hourly = read_hourly_counts(slots.select(*times.window_bounds(start, times.HOUR)))

    counts = {Period.HOUR: hourly, Period.DAY: roll_up(hourly, Period.DAY)}
    if not depths.filter(F.col("period_name") == Period.ALL_TIME.value).isEmpty():
        counts[Period.ALL_TIME] = totals.dropna().withColumnRenamed(
            "views_count", "view_count"
        )
    return _rank_and_answer_calls(windowed_calls, depths, counts)


def answer_calls_sliding(calls: DataFrame, views: DataFrame) -> DataFrame:
    """Return the top ``k`` videos of the 60 complete minutes before each valid ``Hour`` call."""
    start = times.shift_time(times.floor_time("asked_at", times.MINUTE), -times.HOUR)
    windowed_calls = calls.filter(F.col("period_name") == Period.HOUR.value).withColumn(
        "start_time", start
    )
    window_key = ["start_time"]
    depths = _max_k_per_window(windowed_calls, window_key)
    candidates = sliding_counts(
        to_unit_counts(filter_timestamped(views)), only=depths, depth=F.col("depth")
    )
    # Materialize because ranking reads its input twice and the pruned candidate set is small.
    candidates = materialize(candidates, "rivals")
    return _join_calls_to_rankings(
        windowed_calls, rank_to_depths(candidates, depths, window_key), window_key
    )


def _with_window_start(calls: DataFrame) -> DataFrame:
    starts = (
        F.when(
            F.col("period_name") == period.value,
            times.floor_time("asked_at", period.length),
        )
        for period in _WINDOWED_PERIODS
    )
    return calls.withColumn("start_time", F.coalesce(*starts))


def _rank_and_answer_calls(
    calls: DataFrame, depths: DataFrame, counts: dict[Period, DataFrame]
) -> DataFrame:
    period_dfs = (
        df.withColumn("period_name", F.lit(period.value))
        for period, df in counts.items()
    )
    all_counts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), period_dfs
    )
    return _join_calls_to_rankings(
        calls,
        rank_to_depths(all_counts, depths, _PERIOD_WINDOW_KEY),
        _PERIOD_WINDOW_KEY,
    )


def _max_k_per_window(calls: DataFrame, window_key: Sequence[str]) -> DataFrame:
    return materialize(
        calls.groupBy(*window_key).agg(F.max("k").alias("depth")), "depths"
    )


def _join_calls_to_rankings(
    calls: DataFrame, ranked: DataFrame, window_key: Sequence[str]
) -> DataFrame:
    """Join each call to the top ``k`` rows of its window's ranking.

    Ranks are bucketed into tiers of 1, 2-3, 4-7 and so on. A call joins only the tiers it needs, so
    it matches fewer than ``2 * k`` rows even if another call requested a much deeper ranking. Each
    window's calls are salted, and a tier is replicated only to the salt buckets that need it.
    """
    call_tiers = calls.withColumn(
        "salt", salt(["call_id"], get_salt_bucket_count(calls.sparkSession))
    )
    call_tiers = call_tiers.withColumn(
        "tier", F.explode(F.sequence(F.lit(0), floor_log2(F.col("k"))))
    )
    tier_key = [*window_key, "tier"]
    rank_tiers = ranked.withColumn("tier", floor_log2(F.col("place")))
    replicated = join_null_safe(
        rank_tiers, call_tiers.select(*tier_key, "salt").distinct(), tier_key
    )
    answers = join_null_safe(call_tiers, replicated, [*tier_key, "salt"]).filter(
        F.col("place") <= F.col("k")
    )
    return answers.select("call_id", "place", *WINDOW, "video_id", "view_count")
