"""View counts and top-k videos over sliding windows, such as 05:01 to 06:01, 05:02 to 06:02.

Grouping by ``F.window(time, "1 hour", "1 minute")`` would shuffle every view sixty times. Instead,
views are aggregated once per step and only exploded into windows after the last shuffle.

Each input row is a count that falls within a single step: ``start_time``, ``video_id`` and a
positive ``view_count``.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.functions import times
from viewrank.functions.numbers import floor_div
from viewrank.operators.joins import join_skewed_groups
from viewrank.operators.ordering import top_k, validate_k
from viewrank.operators.ranking import order_by_score_then_id, compute_rank_ranges
from viewrank.schemas import WINDOW
from viewrank.session import fixed_partition_count
from viewrank.sources.scratch import materialize


@dataclass(frozen=True)
class SlidingWindow:
    """Half-open windows of ``length``, starting at every multiple of ``step``."""

    length: timedelta
    step: timedelta

    def __post_init__(self) -> None:
        if (
            self.step <= timedelta(0)
            or self.length % self.step
            or self.length < 2 * self.step
        ):
            raise ValueError("a sliding window must be two or more whole steps long")

    @property
    def steps(self) -> int:
        """The number of steps per window, which is also the number of windows containing a view."""
        return self.length // self.step


HOUR_BY_MINUTE = SlidingWindow(times.HOUR, times.MINUTE)
# The pruning thresholds of 2 ** 6 consecutive windows are packed into one array (a page).
_PAGE_BITS = 6
# A block spans this many window lengths, so under an eighth of the steps fall into two blocks.
_LENGTHS_PER_BLOCK = 8


def sliding_counts(
    counts: DataFrame,
    sliding: SlidingWindow = HOUR_BY_MINUTE,
    only: DataFrame | None = None,
    depth: Column | None = None,
) -> DataFrame:
    """Return ``view_count`` per window and video. ``only`` selects windows by ``start_time``.

    ``depth`` is a column of ``only`` giving the number of top ranks needed for each window.
    Videos guaranteed to rank below that, regardless of tie-breaking, are pruned.
    """
    step_counts = _sum_per_step(counts, sliding)
    if only is None:
        count_ranges = _compute_count_ranges(
            step_counts, sliding, block_size=_LENGTHS_PER_BLOCK * sliding.steps
        )
        return _with_window_bounds(_explode_ranges(count_ranges), sliding)
    windows = _with_step_index(only, sliding)
    if depth is None:
        thresholds = windows.withColumn("bar", F.lit(0))
    else:
        thresholds = _compute_pruning_thresholds(
            step_counts, _with_step_index(only, sliding, depth.alias("depth")), sliding
        )
    page_count = windows.select(F.shiftright("step", _PAGE_BITS)).distinct().count()
    window_counts = _explode_ranges_meeting_threshold(
        _compute_count_ranges(step_counts, sliding),
        thresholds,
        default=None,
        page_count=page_count,
    )
    return _with_window_bounds(window_counts, sliding)


def windows_containing_steps(
    counts: DataFrame, sliding: SlidingWindow = HOUR_BY_MINUTE
) -> DataFrame:
    """Return the distinct ``start_time`` of the windows containing any step in ``counts``."""
    return _steps_in_offset_range(counts, 1 - sliding.steps, 0, sliding)


def steps_in_windows(
    windows: DataFrame, sliding: SlidingWindow = HOUR_BY_MINUTE
) -> DataFrame:
    """Return the distinct ``start_time`` of the steps covered by ``windows``."""
    return _steps_in_offset_range(windows, 0, sliding.steps - 1, sliding)


def sliding_top_k(
    counts: DataFrame,
    k: int,
    sliding: SlidingWindow = HOUR_BY_MINUTE,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` videos per window. ``only`` selects windows by ``start_time``.

    Ties are broken by descending video id.
    """
    validate_k(k)
    candidates = sliding_candidate_counts(counts, k, sliding, only)
    top_videos = top_k(candidates, k, order_by_score_then_id(), ["start_time"])
    return top_videos.select(*WINDOW, "place", "video_id", "view_count")


def sliding_candidate_counts(
    counts: DataFrame,
    k: int,
    sliding: SlidingWindow = HOUR_BY_MINUTE,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return :func:`sliding_counts`, pruning the long tail that cannot be in a window's top ``k``.

    A first pass splits time into half-windows and computes sliding counts from only the top ``k``
    of each half. Omitting views can only lower counts, so a window's k-th partial count is a lower
    bound for its true top ``k``. Thresholds are per window, so low-traffic neighbours don't matter.
    """
    step_counts = materialize(_sum_per_step(counts, sliding), "steps")
    half_keys = ["half", "video_id"]
    with_half = step_counts.withColumn(
        "half", floor_div(F.col("step"), sliding.steps // 2)
    )
    half_counts = with_half.groupBy(*half_keys).agg(
        F.sum("view_count").alias("view_count")
    )
    top_video_steps = with_half.join(
        top_k(half_counts, k, order_by_score_then_id(), ["half"]),
        half_keys,
        "left_semi",
    )

    # A window overlaps at most four half-windows, so at most 4 * k counts are collected.
    counts_desc = F.sort_array(F.collect_list("view_count"), asc=False)
    partial_counts = _explode_ranges(_compute_count_ranges(top_video_steps, sliding))
    thresholds = partial_counts.groupBy("step").agg(
        F.get(counts_desc, k - 1).alias("bar")
    )
    if only is not None:
        thresholds = (
            _with_step_index(only, sliding)
            .join(thresholds, "step", "left")
            .fillna(0, ["bar"])
        )
    default = 0 if only is None else None
    return _with_window_bounds(
        _explode_ranges_meeting_threshold(
            _compute_count_ranges(step_counts, sliding), thresholds, default
        ),
        sliding,
    )


def _compute_pruning_thresholds(
    step_counts: DataFrame, windows: DataFrame, sliding: SlidingWindow
) -> DataFrame:
    """Compute a lower bound (``bar``) on the counts of each window's top ``depth`` videos.

    A video's count in a sub-interval never exceeds its count in the whole window, so the count at
    rank ``depth`` of any sub-interval is a valid bound, and the highest is used. Half-windows give
    a tight bound for steady traffic, and single steps do for a burst at the window's edge.
    """
    step = F.col("step")
    first = F.col("first")
    last = F.col("last")
    half_size = sliding.steps // 2
    # Match the partitioning of the count ranges so that both reuse one scan and shuffle.
    repartitioned = step_counts.repartition(
        fixed_partition_count(step_counts.sparkSession), "video_id"
    )
    single_step_counts = repartitioned.select(
        step.alias("first"), step.alias("last"), "view_count"
    )
    half_counts = (
        repartitioned.groupBy(
            (floor_div(step, half_size) * half_size).alias("first"), "video_id"
        )
        .agg(F.sum("view_count").alias("view_count"))
        .select(first, (first + half_size - 1).alias("last"), "view_count")
    )
    # One-step half-windows would duplicate the single steps, ranking each video twice.
    interval_counts = (
        single_step_counts.unionByName(half_counts)
        if half_size > 1
        else single_step_counts
    )
    rank_ranges = compute_rank_ranges(interval_counts, "view_count", ["first", "last"])

    last_step = step + sliding.steps - 1
    overlapping_halves = F.sequence(
        floor_div(step, half_size), floor_div(last_step, half_size)
    )
    # With plain equality, Spark would infer not-null filters and no longer reuse the scan.
    is_same_half = floor_div(first, half_size).eqNullSafe(F.col("half"))
    is_at_depth = F.col("depth").between(F.col("first_place"), F.col("last_place"))
    is_in_window = (first >= step) & (last <= last_step)
    return (
        windows.withColumn("half", F.explode(overlapping_halves))
        .join(rank_ranges, is_same_half & is_at_depth, "left")
        .groupBy("step", "depth")
        .agg(F.max(F.when(is_in_window, F.col("view_count")).otherwise(0)).alias("bar"))
    )


def _with_step_index(
    df: DataFrame, sliding: SlidingWindow, *extra_cols: Column
) -> DataFrame:
    """Convert ``start_time`` to a ``step`` index. A window is identified by its first step."""
    return df.select(
        times.to_window_index("start_time", sliding.step).alias("step"), *extra_cols
    )


def _with_window_bounds(windows: DataFrame, sliding: SlidingWindow) -> DataFrame:
    start = times.window_index_to_start(F.col("step"), sliding.step)
    return windows.select(
        *times.window_bounds(start, sliding.length), "video_id", "view_count"
    )


def _steps_in_offset_range(
    df: DataFrame, min_offset: int, max_offset: int, sliding: SlidingWindow
) -> DataFrame:
    step = F.col("step")
    input_steps = _with_step_index(df, sliding).distinct()
    exploded = input_steps.select(
        F.explode(F.sequence(step + min_offset, step + max_offset)).alias("step")
    )
    return exploded.distinct().select(
        times.window_index_to_start(step, sliding.step).alias("start_time")
    )


def _sum_per_step(counts: DataFrame, sliding: SlidingWindow) -> DataFrame:
    grouped = counts.groupBy(
        times.to_window_index("start_time", sliding.step).alias("step"), "video_id"
    )
    return grouped.agg(F.sum("view_count").alias("view_count"))


def _compute_count_ranges(
    step_counts: DataFrame, sliding: SlidingWindow, block_size: int | None = None
) -> DataFrame:
    """Compute each video's ``view_count`` as ranges of windows from ``first`` to ``last``.

    A video's count only changes when a step enters or leaves the window. A running sum over those
    deltas gives ranges of windows with a constant count, each at most one window length. A video
    has at most two deltas per step, regardless of its view count.

    With a ``block_size``, each block of that many windows is summed independently. This spreads a
    video's history across tasks, and each task scans the timeline once instead of once per video.
    The output is then clustered by time, which makes it cheaper to encode and store.
    """
    step = F.col("step")
    view_count = F.col("view_count")
    first = F.col("first")
    earliest_window = step - sliding.steps + 1
    partition_cols = ["video_id"]
    num_partitions = fixed_partition_count(step_counts.sparkSession)
    if block_size:
        overlapping_blocks = F.sequence(
            floor_div(earliest_window, block_size), floor_div(step, block_size)
        )
        step_counts = step_counts.withColumn("block", F.explode(overlapping_blocks))
        partition_cols = ["block", "video_id"]
        # Blocks add rows and a column to the sort but never double its size, so no partition grows.
        num_partitions *= 2

    # An explicit partition count stops Spark from coalescing small partitions before the explode.
    repartitioned = step_counts.repartition(num_partitions, *partition_cols)
    entry_delta = F.struct(earliest_window.alias("first"), view_count.alias("change"))
    exit_delta = F.struct((step + 1).alias("first"), (-view_count).alias("change"))
    deltas = repartitioned.select(
        *partition_cols, F.inline(F.array(entry_delta, exit_delta))
    )

    window_spec = Window.partitionBy(*partition_cols).orderBy("first")
    next_start = F.lead("first").over(window_spec)
    if block_size:
        block_start = F.col("block") * block_size
        block_end = (F.col("block") + 1) * block_size
        deltas = deltas.filter(first < block_end).withColumn(
            "first", F.greatest(first, block_start)
        )
        next_start = F.coalesce(next_start, block_end)
    return deltas.withColumns(
        {"view_count": F.sum("change").over(window_spec), "last": next_start - 1}
    ).filter((view_count > 0) & (first <= F.col("last")))


def _explode_ranges(count_ranges: DataFrame) -> DataFrame:
    return count_ranges.withColumn("step", F.explode(F.sequence("first", "last")))


def _explode_ranges_meeting_threshold(
    count_ranges: DataFrame,
    thresholds: DataFrame,
    default: int | None,
    page_count: int | None = None,
) -> DataFrame:
    """Like :func:`_explode_ranges`, but keep only counts that meet the window's threshold.

    The threshold is ``bar``, falling back to ``default``. A range below the thresholds of all its
    windows is dropped before the explode. If ``page_count`` is not given, the thresholds are
    materialized first to determine their size.
    """
    page_size = 1 << _PAGE_BITS
    window_index = F.col("step")
    threshold_by_offset = F.map_from_entries(
        F.collect_list(F.struct(window_index.bitwiseAND(page_size - 1), "bar"))
    )
    offsets = F.sequence(F.lit(0), F.lit(page_size - 1))
    page = F.shiftright(window_index, _PAGE_BITS).alias("page")
    pages = thresholds.groupBy(page).agg(threshold_by_offset.alias("bars"))
    threshold_array = F.transform(
        offsets, lambda offset: F.coalesce(F.col("bars")[offset], F.lit(default))
    )
    pages = pages.withColumn("bars", threshold_array)
    if page_count is None:
        pages = materialize(pages, "bars")
        page_count = pages.count()

    def meets_threshold(threshold: Column) -> Column:
        return F.col("view_count") >= F.coalesce(threshold, F.lit(default))

    overlapping_pages = F.sequence(
        F.shiftright("first", _PAGE_BITS), F.shiftright("last", _PAGE_BITS)
    )
    paged_ranges = count_ranges.withColumn("page", F.explode(overlapping_pages))
    page_start = F.col("page") * page_size
    min_offset = F.greatest(F.col("first") - page_start, F.lit(0)).cast("int")
    max_offset = F.least(F.col("last") - page_start, F.lit(page_size - 1)).cast("int")
    return (
        join_skewed_groups(
            paged_ranges, pages, ["page"], page_count * page_size, how="left"
        )
        .filter(
            meets_threshold(
                F.array_min(
                    F.slice("bars", min_offset + 1, max_offset - min_offset + 1)
                )
            )
        )
        .withColumn("offset", F.explode(F.sequence(min_offset, max_offset)))
        .filter(meets_threshold(F.col("bars")[F.col("offset")]))
        .withColumn("step", page_start + F.col("offset"))
    )
