"""Top-k and heavy-hitter queries on a count-min sketch.

A sketch cannot enumerate its items, so each function takes candidates, which may contain
duplicates. Candidates are looked up map-side, and only those whose counters all meet a pruning
threshold are shuffled. The threshold selects the top quartile of cells, which few infrequent items
hit in every sketch row. If too few candidates remain, all are ranked instead, so pruning never
changes the result.

The cells are read several times, so pass a sketch that is ``computed`` or stored.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.operators.joins import (
    MAX_BROADCAST_ROWS,
    join_null_safe,
    join_skewed_groups,
)
from viewrank.operators.ordering import top_k
from viewrank.operators.ranking import order_by_score_then_id
from viewrank.operators.sketch import Sketch, look_up_estimates
from viewrank.sources.scratch import materialize


def top_k_items(
    sketch: Sketch, candidates: DataFrame, k: int, item: str = "item"
) -> DataFrame:
    """Return the top ``k`` distinct candidates in the sketch by estimate; larger item wins ties."""
    sketch.require_ungrouped()
    estimates = _estimate_candidates(sketch, candidates, item)
    meets_threshold = (
        F.col("estimate") >= sketch.cells.agg(_pruning_threshold(sketch)).scalar()
    )
    top_items = materialize(
        _top_k_by_estimate(sketch, estimates.filter(meets_threshold), k, item),
        "heaviest",
    )
    return (
        top_items
        if top_items.count() == k
        else _top_k_by_estimate(sketch, estimates, k, item)
    )


def top_k_items_per_group(
    sketch: Sketch, candidates: DataFrame, k: int, item: str = "item"
) -> DataFrame:
    """Compute :func:`top_k_items` for each group of a grouped sketch."""
    per = sketch.per
    thresholds = sketch.cells.groupBy(*per).agg(
        _pruning_threshold(sketch), F.min("counter").alias("emptiest")
    )
    thresholds = materialize(thresholds, "bars")
    joined_cells = join_skewed_groups(
        sketch.cells, thresholds, per, thresholds.count(), spread_by=["bucket_no"]
    )
    pruned_sketch = replace(
        sketch, cells=joined_cells.filter(F.col("counter") >= F.col("bar"))
    )
    estimates = _estimate_candidates(pruned_sketch, candidates, item)
    top_items = materialize(_top_k_by_estimate(sketch, estimates, k, item), "heaviest")

    pruned_groups = thresholds.filter(F.col("bar") > F.col("emptiest")).select(*per)
    incomplete_groups = pruned_groups.subtract(
        top_items.filter(F.col("place") == k).select(*per)
    )
    num_incomplete = incomplete_groups.count()
    if not num_incomplete:
        return top_items
    fallback_candidates = join_skewed_groups(
        candidates, incomplete_groups, per, num_incomplete, spread_by=candidates.columns
    )
    fallback_top_items = _top_k_by_estimate(
        sketch, _estimate_candidates(sketch, fallback_candidates, item), k, item
    )
    return join_null_safe(top_items, incomplete_groups, per, "left_anti").unionByName(
        fallback_top_items
    )


def find_heavy_hitters(
    sketch: Sketch, candidates: DataFrame, denominator: int, item: str = "item"
) -> DataFrame:
    """Return distinct candidates estimated at ``1 / denominator`` or more of ``total`` weight."""
    estimates = _estimate_candidates(sketch, candidates, item).withColumn(
        "total", sketch.total()
    )
    return estimates.filter(
        F.col("estimate") * denominator >= F.col("total")
    ).distinct()


def _pruning_threshold(sketch: Sketch) -> Column:
    is_sparse = F.count("*") <= sketch.shape.size // 4
    upper_quartile = F.percentile_approx("counter", 0.75, accuracy=100)
    return F.when(is_sparse, F.min("counter")).otherwise(upper_quartile).alias("bar")


def _estimate_candidates(sketch: Sketch, candidates: DataFrame, item: str) -> DataFrame:
    items = candidates.select(*sketch.per, item).dropna(subset=item)
    max_cells = sketch.cells_at_most()
    if max_cells > MAX_BROADCAST_ROWS:
        # Deduplicate first: the lookup will shuffle, sending all copies of an item to one task.
        items = items.distinct()
    return look_up_estimates(
        items, sketch.shape.buckets(item), sketch.cells, sketch.per, max_cells, "inner"
    )


def _top_k_by_estimate(
    sketch: Sketch, estimates: DataFrame, k: int, item: str
) -> DataFrame:
    top_items = top_k(
        estimates.distinct(), k, order_by_score_then_id("estimate", item), sketch.per
    )
    return top_items.select(*sketch.per, "place", item, "estimate")
