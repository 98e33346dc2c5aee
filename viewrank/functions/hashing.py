"""Seeded hash families for sketches. The same seed gives the same hashes in every run."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F


class HashAlgorithm(StrEnum):
    """``XXHASH64`` is faster; ``MD5`` can be reproduced by any system that shares a sketch."""

    XXHASH64 = "xxhash64"
    MD5 = "md5"


def item_hash(
    item: Column, hash_row: int, seed: int, algorithm: HashAlgorithm
) -> Column:
    """Hash an item for one row of a sketch.

    The seed and row index are hashed with the item, so collisions are independent across rows.
    The MD5 variant uses the first 15 hex digits of the digest of ``<seed>:<hash_row>:<item>``.
    """
    if algorithm == HashAlgorithm.MD5:
        digest = F.md5(F.concat(F.lit(f"{seed}:{hash_row}:"), item))
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    return F.xxhash64(F.lit(seed).cast("bigint"), F.lit(hash_row), item)
