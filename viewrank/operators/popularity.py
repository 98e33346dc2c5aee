"""Measure the skew of views across videos to guide the choice of k and sketch sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.operators.ranking import compute_rank_ranges
from viewrank.session import fixed_partition_count

_RANKS_PER_CHUNK = 10_000


def fit_power_law(counts: DataFrame, per: Sequence[str]) -> DataFrame:
    """Fit ``ln(view_count) = intercept - exponent * ln(place)`` to each group by least squares.

    Groups whose videos all have the same count are omitted. The fit does not depend on which video
    has which rank, so videos are not sorted: ranks are generated from each score's rank range, and
    large ranges are first split into chunks and repartitioned to avoid skew.
    """
    first = F.col("first_place")
    last = F.col("last_place")
    rank_ranges = compute_rank_ranges(counts, "view_count", per)
    chunks = rank_ranges.withColumn(
        "first_place", F.explode(F.sequence(first, last, F.lit(_RANKS_PER_CHUNK)))
    ).repartition(fixed_partition_count(counts.sparkSession), *per, "first_place")
    ranks = chunks.withColumn(
        "place",
        F.explode(F.sequence(first, F.least(last, first + _RANKS_PER_CHUNK - 1))),
    )
    y, x = F.log("view_count"), F.log("place")
    fits = ranks.groupBy(*per).agg(
        F.count("*").alias("videos_viewed"),
        (-F.regr_slope(y, x)).alias("exponent"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r_squared"),
        (F.min("view_count") < F.max("view_count")).alias("varies"),
    )
    return fits.filter("varies").drop("varies")
