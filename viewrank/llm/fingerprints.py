"""Column expressions for compact document fingerprints using b-bit one-permutation MinHash.

Every shingle is hashed once (Li, Owen and Zhang 2012), empty bins are filled by optimal
densification (Shrivastava 2017), and only a few low bits of each bin are kept (Li and König 2010).
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewrank.llm.frames import let, words

_HASH_BITS = 62
_DIRECT_PROBES = 8


@dataclass(frozen=True)
class Fingerprinter:
    """Computes fingerprints of ``bins * bits`` bits from lowercased ``shingle``-word shingles.

    Fingerprints are only comparable if computed with the same parameters. Each depends only on its
    input text, so ids, duplicate rows and other columns have no effect.
    """

    bins: int = 256
    bits: int = 4
    shingle: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8, 16) or self.shingle < 1:
            raise ValueError("bits must be 1, 2, 4, 8 or 16, and shingle at least 1")
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError("bins must be a power of two, and bins * bits at least 64")

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text, packed into a non-null array of longs.

        A text shorter than the shingle size is treated as a single shingle, so null, empty and
        blank texts have the same fingerprint. Identical texts always have identical fingerprints.
        """
        minima = self._minima(self._shingle_hashes(F.coalesce(text, F.lit(""))))
        return let(
            F.transform(let(minima, self._densified), self._low_bits), self._packed
        )

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity, between 0 and 1, from two fingerprints.

        Corrects for chance collisions, which occur in a bin with probability ``1 / 2 ** bits``.
        """
        lowest_bits = sum(1 << offset for offset in range(0, 64, self.bits))
        mask = F.lit(int.from_bytes(lowest_bits.to_bytes(8), signed=True)).cast("long")

        def count_mismatches(left_packed: Column, right_packed: Column) -> Column:
            mismatch_bits = difference = left_packed.bitwiseXOR(right_packed)
            for shift in range(1, self.bits):
                mismatch_bits = mismatch_bits.bitwiseOR(
                    F.shiftrightunsigned(difference, shift)
                )
            return F.bit_count(mismatch_bits.bitwiseAND(mask))

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, x: acc + x
        )
        return F.greatest(
            1 - mismatches / (self.bins * (1 - 2.0**-self.bits)), F.lit(0.0)
        )

    def _shingle_hashes(self, text: Column) -> Column:
        """Return an odd, non-negative hash for each shingle."""

        def hash_shingles(word_hashes: Column) -> Column:
            def hash_shingle_at(start: Column) -> Column:
                parts = (
                    F.get(word_hashes, start + offset) for offset in range(self.shingle)
                )
                shingle_hash = F.xxhash64(F.lit(self.seed), *parts)
                return F.shiftrightunsigned(shingle_hash, 64 - _HASH_BITS).bitwiseOR(1)

            last_start = F.greatest(F.size(word_hashes) - self.shingle, F.lit(0))
            return F.transform(F.sequence(F.lit(0), last_start), hash_shingle_at)

        return let(
            F.transform(words(F.lower(text)), lambda word: F.xxhash64(word)),
            hash_shingles,
        )

    def _minima(self, hashes: Column) -> Column:
        """Return the minimum hash in each bin, or null for an empty bin.

        Bin boundaries (even) are sorted together with the hashes (odd), so the element after a
        boundary is either that bin's minimum or the next boundary.
        """
        upper_bound = 1 << _HASH_BITS
        boundaries = F.sequence(
            F.lit(0).cast("long"), F.lit(upper_bound), F.lit(upper_bound // self.bins)
        )

        def select_after_boundaries(ordered: Column) -> Column:
            return F.filter(
                ordered, lambda _, i: F.get(ordered, i - 1).bitwiseAND(1) == 0
            )

        candidates = let(
            F.sort_array(F.concat(hashes, boundaries)), select_after_boundaries
        )
        return F.transform(
            candidates, lambda value: F.when(value.bitwiseAND(1) == 1, value)
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its pseudo-random probe sequence.

        After a few direct probes, the sequence falls back to all bins in hash order. This finds
        the first non-empty bin in a single pass, no matter how sparse the bins are.
        """

        def fill_bin(nonempty: Column, value: Column, bin_idx: Column) -> Column:
            def hash_probe(step: Column) -> Column:
                return F.hash(F.lit(self.seed), bin_idx, step)

            probes = (
                minima[hash_probe(F.lit(-attempt)).bitwiseAND(self.bins - 1)]
                for attempt in range(1, _DIRECT_PROBES + 1)
            )
            ranked = F.transform(
                nonempty, lambda i: F.struct(hash_probe(i), i.alias("bin"))
            )
            return F.coalesce(value, *probes, minima[F.array_min(ranked)["bin"]])

        indices = F.array_compact(
            F.transform(minima, lambda x, i: F.when(x.isNotNull(), i))
        )
        return let(
            indices,
            lambda nonempty: F.transform(minima, lambda x, i: fill_bin(nonempty, x, i)),
        )

    def _low_bits(self, value: Column, bin_idx: Column) -> Column:
        """Hash a value with its bin index and return the low ``bits`` bits.

        Including the index keeps collisions independent across bins filled from the same value.
        """
        return F.xxhash64(value, bin_idx).bitwiseAND((1 << self.bits) - 1)

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def pack(start: Column) -> Column:
            return F.aggregate(
                F.slice(values, start, bins_per_long),
                F.lit(0).cast("long"),
                lambda packed, value: F.shiftleft(packed, self.bits).bitwiseOR(value),
            )

        return F.transform(
            F.sequence(F.lit(1), F.lit(self.bins), F.lit(bins_per_long)), pack
        )


def to_hex(fingerprint: Column) -> Column:
    """Format a packed fingerprint as a lowercase hexadecimal string."""
    digits = F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0"))
    return F.lower(F.array_join(digits, ""))
