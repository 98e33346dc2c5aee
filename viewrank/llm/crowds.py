"""Joins on potentially skewed keys, such as a bucket or a duplicate group.

Group sizes are already known from the upstream aggregation, so only hot keys are salted and the
other keys cost no more than in a plain join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.operators.joins import fits_broadcast, get_salt_bucket_count


@dataclass(frozen=True)
class Crowds:
    """Hot ``keys``, largest first, and the number of salt buckets for each (``parts``).

    A key is hot if it has more than one task's share of the rows. There are always fewer hot keys
    than shares, which bounds the amount collected to the driver.
    """

    keys: list
    parts: list[int]

    @classmethod
    def among(
        cls, groups: DataFrame, key: str, size: str, total: int | None = None
    ) -> "Crowds":
        """Detect hot keys from each group's ``size``. Providing the ``total`` size saves a scan."""
        if total is None:
            total = groups.agg(F.sum(size)).first()[0] or 0
        threshold = max(total / (2 * get_salt_bucket_count(groups.sparkSession)), 1)
        hot_groups = sorted(
            groups.filter(F.col(size) > threshold).select(size, key).collect(),
            reverse=True,
        )
        return cls(
            [value for _, value in hot_groups],
            [math.ceil(count / threshold) for count, _ in hot_groups],
        )

    def join(self, rows: DataFrame, groups: DataFrame, key: str, by: str) -> DataFrame:
        """Join ``rows`` to ``groups`` (unique on ``key``), salting hot keys by a hash of ``by``."""
        if not self.keys:
            return rows.join(groups, key)
        key_index = F.array_position(F.lit(self.keys), F.col(key)).cast("int")
        is_hot_key = F.col(key).isin(self.keys)
        num_salts = F.when(
            is_hot_key, F.element_at(F.lit(self.parts), key_index)
        ).otherwise(1)
        salted_df = rows.withColumn("_part", F.pmod(F.hash(key, by), num_salts))
        replicated_df = groups.withColumn(
            "_part", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [key, "_part"]).drop("_part")


def join_salted(
    rows: DataFrame, groups: DataFrame, key: str, size: str, by: str
) -> DataFrame:
    """Join ``rows`` to ``groups``, salting hot keys.

    ``groups`` is a materialized table with one row per ``key`` and its ``size``.
    """
    return Crowds.among(groups, key, size).join(rows, groups, key, by)


def join_narrow(
    rows: DataFrame, groups: DataFrame, key: str, size: str, by: str
) -> DataFrame:
    """Broadcast join ``groups`` if it has few enough rows, otherwise use :func:`join_salted`.

    Assumes ``groups`` has only a few numeric columns.
    """
    if fits_broadcast(groups.count()):
        return rows.join(F.broadcast(groups), key)
    return join_salted(rows, groups, key, size, by)


def tile_join_side(
    rows: DataFrame, size_col: str, other_size_col: str, by: str, tile_size: int
) -> DataFrame:
    """Prepare one side of a many-to-many join, in tiles of about ``tile_size`` rows per side.

    ``size_col`` and ``other_size_col`` hold the size of a row's group on this side and the other.
    A ``<name>_block`` column is added for each. Joining on both block columns matches every pair
    of rows in a group exactly once.
    """
    num_blocks, num_other_blocks = (
        F.ceil(F.col(size) / tile_size) for size in (size_col, other_size_col)
    )
    return rows.select(
        "*",
        F.pmod(F.xxhash64(by), num_blocks).alias(f"{size_col}_block"),
        F.explode(F.sequence(F.lit(0), num_other_blocks - 1)).alias(
            f"{other_size_col}_block"
        ),
    )
