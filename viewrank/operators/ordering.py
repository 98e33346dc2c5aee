"""Distributed top-k, row numbering and min/max operations on DataFrames.

An ordering is a list of sort columns. It should be a total order, or tied rows are numbered
arbitrarily. No function here shuffles a whole group to one task, however large the group is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.operators.joins import broadcast_if_small, join_null_safe
from viewrank.session import shuffle_partitions
from viewrank.sources.scratch import materialize


def validate_k(k: int) -> None:
    """Raise ``ValueError`` if ``k`` is less than 1."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")


def top_k(
    df: DataFrame, k: int | Column, order_by: Sequence[Column], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or per group, with a 1-based ``place``.

    ``k`` may be a column that is constant within each group. Each partition is first pruned to
    ``k`` rows per group. Spark does this automatically for a small constant ``k``; otherwise it
    is done explicitly here, and the remaining rows are numbered with a distributed sort.
    """
    if isinstance(k, int):
        validate_k(k)
    if _uses_window_group_limit(df, k):
        candidates = df if per else df.orderBy(*order_by).limit(k)
        row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
        return candidates.withColumn("place", row_number).filter(F.col("place") <= k)
    ranked = with_row_number(
        prune_within_partitions(df, F.row_number(), k, order_by, per), order_by, per
    )
    return ranked.filter(F.col("place") <= k).withColumn(
        "place", F.col("place").cast("int")
    )


def prune_within_partitions(
    df: DataFrame,
    rank_expr: Column,
    k: int | Column,
    order_by: Sequence[Column],
    per: Sequence[str],
) -> DataFrame:
    """Drop rows whose ``rank_expr`` exceeds ``k`` within their group and input partition.

    A row's global rank is never better than its local rank, so each group's top ``k`` are kept.
    """
    partitioned = df.withColumn("_task", F.spark_partition_id())
    if not _uses_window_group_limit(df, k):
        # Without this, a preceding join on the group keys could not split a skewed group.
        partitioned = partitioned.repartition(*per, "_task")
    local_rank = rank_expr.over(Window.partitionBy(*per, "_task").orderBy(*order_by))
    pruned = partitioned.withColumn("_standing", local_rank).filter(
        F.col("_standing") <= k
    )
    return pruned.select(*df.columns)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], per: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, a consecutive, 1-based, 64-bit row number, overall or per group.

    Rows are range-partitioned, numbered within each partition and offset by the sizes of earlier
    partitions. Range boundaries are sampled, so the sorted data is materialized before it is read
    twice. Using the input partition id as the last sort key lets identical rows span many ranges.
    """
    sort_keys = [*map(F.col, per), *order_by, F.col("_task")]
    sorted_df = (
        df.withColumn("_task", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    sorted_df = materialize(sorted_df.drop("_task"), "sorted")

    sizes = sorted_df.groupBy(*per, "_range").agg(
        F.count("*").alias("_size"), F.min("_row").alias("_first_row")
    )
    running_count = F.sum("_size").over(Window.partitionBy(*per).orderBy("_range"))
    offsets = sizes.withColumn(
        "_shift", running_count - F.col("_size") + 1 - F.col("_first_row")
    )
    if not per:
        offsets = broadcast_if_small(
            offsets, rows_at_most=shuffle_partitions(df.sparkSession)
        )
    joined = join_null_safe(sorted_df, offsets, [*per, "_range"])
    return joined.select(*df.columns, (F.col("_row") + F.col("_shift")).alias("place"))


def skip_top_rows(
    df: DataFrame, order_by: Sequence[Column], removed: int = 0
) -> DataFrame:
    """Skip the first ``removed`` rows and return the rest with their original ``place``."""
    return with_row_number(df, order_by).filter(F.col("place") > removed)


def compute_min_max(df: DataFrame, key: Column, per: Sequence[str] = ()) -> DataFrame:
    """Return the row count (``members``) and the ``smallest`` and ``largest`` non-null ``key``.

    Use a struct as the key to order by several columns. Without grouping, the result always has
    exactly one row, whose minimum and maximum are null for empty input.
    """
    return df.groupBy(*per).agg(
        F.count("*").alias("members"),
        F.min(key).alias("smallest"),
        F.max(key).alias("largest"),
    )


def collect_list_by_rank(entry: Column) -> Column:
    """Collect ``entry`` from a group's :func:`top_k` rows into an array ordered by ``place``."""
    return F.sort_array(F.collect_list(F.struct("place", entry.alias("entry"))))[
        "entry"
    ]


def _uses_window_group_limit(df: DataFrame, k: int | Column) -> bool:
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    return isinstance(k, int) and k <= int(threshold)
