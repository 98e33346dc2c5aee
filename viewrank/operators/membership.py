"""A DataFrame-backed Bloom filter: the set-membership counterpart of the count-min sketch.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): all bits of an item are in one
64-bit word. Building it takes one aggregation and a lookup takes one join. Words are stored as
rows, so the filter can exceed the capacity of a single machine.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.functions.numbers import power_of_two
from viewrank.sources.scratch import materialize

_WORD_BITS = 64
_NUM_HASHES = 6


@dataclass(frozen=True)
class SeenFilter:
    """Bloom filter of ``size`` words; ``words`` holds non-zero ones as ``word_no`` and ``bits``."""

    words: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, item: str = "item", bits_per_item: int = 13
    ) -> "SeenFilter":
        """Build a filter of the non-null items. 13 bits each give just under 1% false positives."""
        items = df.select(item).dropna()
        num_distinct = items.agg(F.approx_count_distinct(item)).first()[0]
        num_words = max(1, math.ceil(num_distinct * bits_per_item / _WORD_BITS))
        words = items.groupBy(_word_index(item, num_words).alias("word_no"))
        return cls(
            materialize(words.agg(F.bit_or(_bit_mask(item)).alias("bits")), "filter"),
            num_words,
        )

    def probe(self, probes: DataFrame, item: str = "item") -> DataFrame:
        """Add ``maybe_seen``, which is false only for items that were definitely never added."""
        indexed = probes.withColumn("word_no", _word_index(item, self.size))
        missing_bits = _bit_mask(item).bitwiseAND(F.bitwise_not("bits"))
        joined = indexed.join(self.words, "word_no", "left")
        return joined.select(
            *probes.columns, missing_bits.eqNullSafe(0).alias("maybe_seen")
        )


def _word_index(item: str, num_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("word"), item), F.lit(num_words))


def _bit_mask(item: str) -> Column:
    # Each 6-bit slice of a single hash selects a bit position in the word.
    hashed = F.xxhash64(F.lit("bits"), item)
    positions = (
        F.shiftrightunsigned(hashed, 6 * n).bitwiseAND(_WORD_BITS - 1)
        for n in range(_NUM_HASHES)
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), map(power_of_two, positions))
