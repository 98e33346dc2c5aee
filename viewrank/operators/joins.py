"""Null-safe and skew-aware joins of per-group aggregates back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.session import shuffle_partitions

# A million rows of a few numbers or ids each use tens of megabytes on every executor.
MAX_BROADCAST_ROWS = 1_000_000
LEAST_SALTS = 16


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return enough salt buckets that a hot key with a third of all rows overloads no task."""
    return max(LEAST_SALTS, shuffle_partitions(spark) // 2)


def salt(columns: Sequence[str], num_buckets: int) -> Column:
    """Return a uniform salt in ``[0, num_buckets)`` that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")


def fits_broadcast(rows_at_most: int) -> bool:
    """Return whether this many narrow rows fit within the broadcast limit."""
    return rows_at_most <= MAX_BROADCAST_ROWS


def broadcast_if_small(summary: DataFrame, rows_at_most: int) -> DataFrame:
    """Add a broadcast hint if the row bound allows it; otherwise fall back to a shuffle join."""
    return F.broadcast(summary) if fits_broadcast(rows_at_most) else summary


def join_null_safe(
    rows: DataFrame,
    summary: DataFrame,
    per: Sequence[str],
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join with null-safe equality on the ``per`` keys and standard equality on ``also_on``."""
    aliases = {key: f"_summary_{key}" for key in (*per, *also_on)}
    conditions = [F.col(key).eqNullSafe(F.col(aliases[key])) for key in per]
    conditions += [F.col(key) == F.col(aliases[key]) for key in also_on]
    return rows.join(summary.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_skewed_groups(
    rows: DataFrame,
    summary: DataFrame,
    per: Sequence[str],
    rows_at_most: int | None,
    spread_by: Sequence[str] = ("video_id",),
    how: str = "inner",
) -> DataFrame:
    """Join one summary row per group to skewed data without shuffling a whole group to one task.

    A summary that is known to be small is broadcast. Otherwise the rows are salted by
    ``spread_by``, and each summary row is replicated for the salt values present in its group.
    """
    if rows_at_most is not None and fits_broadcast(rows_at_most):
        return join_null_safe(rows, F.broadcast(summary), per, how)
    salted = rows.withColumn(
        "_salt", salt(spread_by, get_salt_bucket_count(rows.sparkSession))
    )
    salted_summary = join_null_safe(
        salted.select(*per, "_salt").distinct(), summary, per
    )
    return join_null_safe(salted, salted_summary, [*per, "_salt"], how).drop("_salt")


def semi_join(rows: DataFrame, keys_df: DataFrame, max_keys: int) -> DataFrame:
    """Return the rows that match ``keys_df`` on all its columns. ``keys_df`` must be distinct."""
    return join_skewed_groups(
        rows, keys_df, keys_df.columns, max_keys, spread_by=rows.columns
    )
