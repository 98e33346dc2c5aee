"""Tune a sketch's width by measuring its estimation error on real data."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.functions.numbers import power_of_two
from viewrank.operators.sketch import (
    SketchShape,
    filter_valid_items,
    aggregate_cells,
    look_up_estimates,
)
from viewrank.sources.scratch import materialize

# Number of widths evaluated in each pass over the items.
_WIDTHS_PER_PASS = 7


def run_width_trials(
    updates: DataFrame, shape: SketchShape, one_in: int, max_trials: int = 20
) -> DataFrame:
    """Double the width until no item is overcounted by more than ``1 / one_in`` of total weight.

    Return one row per width tried, numbered by ``round_no``, with its ``max_overcount`` and number
    of ``overcounted_items``. Items are hashed once, for the largest possible width: every smaller
    width divides it, so the smaller widths' buckets can be derived with a modulo.
    """
    widest_shape = replace(shape, width=shape.width * 2 ** (max_trials - 1))
    weights = (
        filter_valid_items(updates).groupBy("item").agg(F.sum("weight").alias("weight"))
    )
    hashed = weights.select(
        "weight", F.array(*widest_shape.buckets("item")).alias("buckets")
    )
    items = materialize(hashed, "hashed-items")
    total_weight = items.agg(F.sum("weight")).first()[0]
    if total_weight is None:
        schema = (
            "round_no int, width bigint, max_overcount bigint, overcounted_items bigint"
        )
        return updates.sparkSession.createDataFrame([(1, shape.width, 0, 0)], schema)

    pass_results, final_round = [], None
    while final_round is None:
        first_round = len(pass_results) * _WIDTHS_PER_PASS + 1
        last_round = min(first_round + _WIDTHS_PER_PASS - 1, max_trials)
        pass_results.append(
            materialize(
                _evaluate_widths(items, shape, first_round, last_round), "widths"
            )
        )
        should_stop = (F.col("max_overcount") <= total_weight // one_in) | (
            F.col("round_no") == max_trials
        )
        final_round = (
            pass_results[-1].filter(should_stop).agg(F.min("round_no")).first()[0]
        )
    return reduce(DataFrame.unionByName, pass_results).filter(
        F.col("round_no") <= final_round
    )


def _evaluate_widths(
    items: DataFrame, shape: SketchShape, first_round: int, last_round: int
) -> DataFrame:
    width = shape.width * power_of_two(F.col("round_no") - 1)
    trials = items.withColumn(
        "round_no", F.explode(F.sequence(F.lit(first_round), F.lit(last_round)))
    )
    buckets = [F.col("buckets")[hash_row] % width for hash_row in range(shape.depth)]
    cells = materialize(aggregate_cells(trials, buckets, ["round_no"]), "sketches")

    # The width doubles each round, so the widths sum to less than twice the last one.
    max_cells = shape.depth * shape.width * 2**last_round
    estimated = look_up_estimates(
        trials, buckets, cells, ["round_no"], cells_at_most=max_cells
    )
    overcount = F.col("estimate") - F.col("weight")
    return estimated.groupBy("round_no").agg(
        width.alias("width"),
        F.max(overcount).alias("max_overcount"),
        F.count_if(overcount > 0).alias("overcounted_items"),
    )
