"""Strategies for merging incoming counts into stored counts.

A cumulative count overwrites the stored value; a delta is added to it. Confusing the two
double-counts views, so :func:`compute_update_deltas` converts cumulative counts into deltas.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.schemas import WINDOW_AND_VIDEO


def upsert_by_key(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Insert new keys and overwrite existing ones. ``incoming`` must have one row per key."""
    return stored.join(incoming, list(key), "left_anti").unionByName(incoming)


def sum_by_key(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Sum each key's stored value and deltas. The result is null if any value is null."""
    total = F.when(F.every(F.col(value_col).isNotNull()), F.sum(value_col))
    return df.groupBy(*key).agg(total.alias(value_col))


def get_latest_by_key(
    df: DataFrame, key: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the row with the largest ``sequence_col`` for each key, omitting that column."""
    value_cols = (name for name in df.columns if name not in (*key, sequence_col))
    return df.groupBy(*key).agg(
        *(F.max_by(name, sequence_col).alias(name) for name in value_cols)
    )


def get_latest_updates(
    updates: DataFrame, key: Sequence[str] = WINDOW_AND_VIDEO
) -> DataFrame:
    """Return each key's update from its latest epoch, breaking ties by the largest count."""
    latest = F.max(F.struct("epoch_id", "view_count")).alias("latest")
    return updates.groupBy(*key).agg(latest).select(*key, "latest.*")


def keep_latest_epoch(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Merge updates into the stored rows, keeping the latest epoch for each key.

    The merge is idempotent and independent of arrival order. A stored row with a null epoch is
    treated as older than any update.
    """
    return get_latest_updates(stored.unionByName(incoming), key)


def compute_update_deltas(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each video's ``delta``: its cumulative updates minus the matching stored counts."""
    previous = stored.withColumnRenamed("view_count", "stored_count")
    delta = F.col("view_count") - F.coalesce("stored_count", F.lit(0))
    joined = latest.join(previous, list(WINDOW_AND_VIDEO), "left")
    return joined.groupBy("video_id").agg(F.sum(delta).alias("delta"))
