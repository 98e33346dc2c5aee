"""Mix data sources according to weights that vary over the course of training.

A *schedule* is a piecewise linear function, given as a source's weights at evenly spaced knots from
the start of training to the end. Its integral determines how many words the source contributes, and
its inverse CDF determines when they appear in training.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.llm.frames import (
    let,
    deduplicate_by_doc_id,
    small_or_shuffled,
    store,
    with_prefix_sums,
    text_or_empty,
    words,
)
from viewrank.operators.joins import join_null_safe, join_skewed_groups
from viewrank.operators.ordering import with_row_number


def compute_doc_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and ``size`` in words (0 for null text).

    A null source is its own group. :func:`deduplicate_by_doc_id` handles null and duplicate ids.
    """
    size = F.size(words(text_or_empty())).cast("long").alias("size")
    return store(deduplicate_by_doc_id(docs).select("doc_id", "source", size), "sizes")


def assign_schedules_round_robin(
    sizes: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` to sources round-robin, in code point order with nulls last."""
    sources = with_row_number(
        sizes.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    choices = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule_idx = ((F.col("place") - 1) % len(schedules)).cast("int")
    return sources.select("source", choices[schedule_idx].alias("schedule"))


def compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Return each ``source`` with its ``source_size``, ``schedule`` and ``target`` word count.

    A budget of ``share`` times the total word count is allocated in proportion to the schedule
    integrals. Targets are capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources by weight. Null and negative weights are treated as 0, and a
    source without a schedule gets a target of 0.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = (
        join_null_safe(
            totals, schedules.select("source", "schedule"), ["source"], "left"
        )
        .withColumn("schedule", _normalize_knots(F.col("schedule")))
        .withColumn(
            "weight",
            F.array_max(_cumulative_areas(F.col("schedule")))
            / (F.size("schedule") - 1),
        )
        .withColumn("most", F.col("source_size") * max_epochs)
    )
    sources = store(sources, "sources")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    words_per_weight = _solve_words_per_weight(sources.filter("weight > 0"), budget)
    target = F.least(F.col("most").cast("double"), F.col("weight") * words_per_weight)
    return sources.select("source", "source_size", "schedule", target.alias("target"))


def join_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    """Join documents to their source's target, using a skew join to spread out large sources."""
    return join_skewed_groups(
        df, targets, ["source"], targets.count(), spread_by=["doc_id"]
    )


def plan_curriculum(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Return one row per sampled document and epoch, with its 1-based training ``position``.

    Each source is cycled through in a fixed pseudo-random order (``epoch`` starts at 0) while the
    next document's midpoint is within the target. Documents are never split, so a source misses its
    target by at most half a document. ``progress``, from 0 to 1, is the point in training at which
    the source's scheduled word count reaches that midpoint. Documents with no words are skipped.
    """
    random_order = [F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id")]
    doc_offsets = with_prefix_sums(
        sizes.filter("size > 0"), ["size"], random_order, ["source"]
    )
    last_epoch = F.floor(F.try_divide("target", "source_size")).cast("int")
    midpoint = (
        F.col("epoch") * F.col("source_size") + F.col("size_before") + F.col("size") / 2
    )
    progress = _inverse_cdf(F.col("schedule"), F.try_divide(midpoint, "target"))
    samples = (
        join_targets(doc_offsets, targets)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .filter(midpoint <= F.col("target"))
        .select("doc_id", "source", "size", "epoch", progress.alias("progress"))
    )
    order = [F.col("progress"), F.col("doc_id"), F.col("epoch")]
    return with_row_number(store(samples, "readings"), order).withColumnRenamed(
        "place", "position"
    )


def arrange_documents(docs: DataFrame, curriculum: DataFrame) -> DataFrame:
    """Return the documents in training order, including repeats, range-sorted by ``position``.

    Adds ``epoch``, ``progress`` and ``position``, replacing any existing columns with those names.
    """
    added_cols = ["epoch", "progress", "position"]
    samples = small_or_shuffled(
        store(curriculum.select("doc_id", *added_cols), "curriculum")
    )
    return (
        deduplicate_by_doc_id(docs)
        .drop(*added_cols)
        .join(samples, "doc_id")
        .orderBy("position")
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve ``sum(min(most, level * weight)) == budget`` for ``level`` by water-filling.

    Sources reach their cap in order of ``most / weight``. Treating any prefix of that order as
    capped gives a lower bound on the level, and the correct prefix gives the maximum.
    """
    order = [F.col("most") / F.col("weight"), F.col("source")]
    total_weight = sources.agg(F.sum("weight")).first()[0] or 0.0
    uncapped_weight = F.greatest(total_weight - F.col("weight_before"), F.col("weight"))
    level = F.max((budget - F.col("most_before")) / uncapped_weight)
    return (
        with_prefix_sums(sources, ["most", "weight"], order).agg(level).first()[0]
        or 0.0
    )


def _normalize_knots(schedule: Column) -> Column:
    """Pad a schedule to at least two knots and replace null or negative weights with 0."""
    weights = F.transform(
        schedule, lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    constant = F.array_repeat(F.coalesce(F.get(weights, 0), F.lit(0.0)), 2)
    return F.when(F.size(schedule) >= 2, weights).otherwise(constant)


def _cumulative_areas(knots: Column) -> Column:
    """Return the cumulative trapezoidal integral at each knot, assuming unit spacing."""
    return F.aggregate(
        F.sequence(F.lit(1), F.size(knots) - 1),
        F.array(F.lit(0.0)),
        lambda areas, i: F.array_append(
            areas, areas[i - 1] + (knots[i - 1] + knots[i]) / 2
        ),
    )


def _inverse_cdf(knots: Column, fraction: Column) -> Column:
    """Return the earliest progress at which a schedule reaches ``fraction`` of its total area."""

    def solve(areas: Column) -> Column:
        target_area = fraction * F.array_max(areas)

        def solve_segment(segment: Column) -> Column:
            remaining = target_area - areas[segment]
            start = knots[segment]
            slope = knots[segment + 1] - start
            # Solve start * x + slope * x^2 / 2 = remaining in a form that also works for slope 0.
            weight_at_root = F.sqrt(
                F.greatest(start * start + 2 * slope * remaining, F.lit(0.0))
            )
            return (segment + 2 * remaining / (start + weight_at_root)) / (
                F.size(knots) - 1
            )

        return let(
            F.size(F.filter(areas, lambda area: area < target_area)) - 1, solve_segment
        )

    return let(_cumulative_areas(knots), solve)
