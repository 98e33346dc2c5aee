"""Exact set membership using a Bloom filter cascade (Larisch et al. 2017).

The first level encodes the listed keys, the second encodes the first level's false positives
(unlisted keys), the third encodes the second level's false positives (listed keys), and so on until
none remain. The cascade is then exact for every key in the universe it was built over. A list too
large for one cascade is hash-partitioned into shards, each with its own cascade.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.llm.frames import store

# The cascade is shipped with every task. This limit fits tens of millions of listed keys.
MAX_CASCADE_BYTES = 64 << 20
# Large enough for one or two keys, so that repeated shard splitting terminates.
_MIN_CASCADE_BYTES = 64
# More hashes than is space-optimal, because each additional level requires extra Spark jobs.
_MIN_HASHES = 4
# The size of the bitmaps that Spark's bitmap aggregate builds.
_PAGE_BYTES = 4096


@dataclass(frozen=True)
class BloomLevel:
    """One Bloom filter in a cascade, with hash functions seeded by its depth."""

    depth: int
    hashes: int
    bitmap: bytes

    def may_contain(self, key: Column) -> Column:
        """Return true for all encoded keys, with about 1 in ``2 ** hashes`` false positives."""

        def is_bit_set(position: Column) -> Column:
            byte = F.substring(
                F.lit(self.bitmap), F.shiftright(position, 3).cast("int") + 1, 1
            )
            value = F.conv(F.hex(byte), 16, 10).cast("int")
            return F.getbit(value, position.bitwiseAND(7).cast("int")) == 1

        return F.forall(
            _bit_positions(key, self.depth, self.hashes, len(self.bitmap)), is_bit_set
        )


@dataclass(frozen=True)
class Shard:
    """A hash partition containing the keys whose hash modulo ``modulus`` equals ``remainder``."""

    remainder: int = 0
    modulus: int = 1

    def holds(self, key: Column) -> Column:
        """Return whether a key belongs to this shard. Null keys belong to no shard."""
        return key.isNotNull() & (
            F.pmod(F.xxhash64(key), F.lit(self.modulus)) == self.remainder
        )

    def halves(self) -> list["Shard"]:
        """Split this shard into two disjoint shards."""
        return [
            Shard(self.remainder + offset, 2 * self.modulus)
            for offset in (0, self.modulus)
        ]


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters that alternately encode a shard's listed and unlisted keys."""

    shard: Shard
    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Return whether a key from the universe is listed in this shard.

        The first level that rejects the key determines the result.
        """
        misses = (
            F.when(~level.may_contain(key), level.depth % 2 == 1)
            for level in self.levels
        )
        return self.shard.holds(key) & F.coalesce(
            *misses, F.lit(len(self.levels) % 2 == 1)
        )


def build_cascades(
    universe: DataFrame, listed: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> Iterator[BloomCascade]:
    """Yield cascades that together match exactly the ``universe.key`` values in ``listed.key``.

    Duplicates and nulls are ignored in both inputs, and listed keys outside the universe use no
    space. The keys stay on the executors. Only the bitmaps are collected, one cascade at a time,
    and a shard is split in two before its cascade can exceed ``max_bytes``.
    """
    if max_bytes < _MIN_CASCADE_BYTES:
        raise ValueError(f"max_bytes must be at least {_MIN_CASCADE_BYTES}")
    tagged_keys = universe.select("key", F.lit(False).alias("listed")).unionByName(
        listed.select("key", F.lit(True).alias("listed"))
    )
    flags = F.max("listed").alias("listed"), F.min("listed").alias("unseen")
    keys = tagged_keys.groupBy("key").agg(*flags)
    keys = store(keys.filter("key IS NOT NULL AND NOT unseen").drop("unseen"), "keys")

    pending = [Shard()]
    while pending:
        shard = pending.pop()
        levels = _build_levels(keys.filter(shard.holds(F.col("key"))), max_bytes)
        if levels is None:
            pending += shard.halves()
        else:
            yield BloomCascade(shard, levels)


def _build_levels(keys: DataFrame, max_bytes: int) -> tuple[BloomLevel, ...] | None:
    """Build levels that separate listed from unlisted keys, or return None if over ``max_bytes``."""
    included = keys.filter("listed")
    excluded = keys.filter("NOT listed")
    num_included = included.count()
    num_excluded = excluded.count()
    levels: list[BloomLevel] = []
    while num_included:
        num_hashes = max(
            _MIN_HASHES, math.ceil(math.log2(1 + num_excluded / num_included))
        )
        num_bytes = math.ceil(num_included * num_hashes / math.log(2) / 8)
        if num_bytes + sum(len(level.bitmap) for level in levels) > max_bytes:
            return None
        levels.append(_build_level(included, len(levels), num_hashes, num_bytes))
        false_positives = store(
            excluded.filter(levels[-1].may_contain(F.col("key"))), "false-positives"
        )
        included, excluded = false_positives, included
        num_included, num_excluded = false_positives.count(), num_included
    return tuple(levels)


def _build_level(
    keys: DataFrame, depth: int, num_hashes: int, num_bytes: int
) -> BloomLevel:
    positions = keys.select(
        F.explode(_bit_positions(F.col("key"), depth, num_hashes, num_bytes)).alias(
            "place"
        )
    )
    pages = positions.groupBy(F.floor(F.col("place") / (8 * _PAGE_BYTES))).agg(
        F.bitmap_construct_agg(F.col("place") % (8 * _PAGE_BYTES))
    )
    bitmap = bytearray(num_bytes + _PAGE_BYTES)
    for page, bits in pages.collect():
        bitmap[page * _PAGE_BYTES : (page + 1) * _PAGE_BYTES] = bits
    return BloomLevel(depth, num_hashes, bytes(bitmap[:num_bytes]))


def _bit_positions(key: Column, depth: int, num_hashes: int, num_bytes: int) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.lit(num_hashes)),
        lambda seed: F.pmod(F.xxhash64(F.lit(depth), seed, key), F.lit(8 * num_bytes)),
    )
