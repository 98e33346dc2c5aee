"""Banding parameter selection for MinHash LSH (Leskovec, Rajaraman and Ullman, ch. 3)."""

import math
from typing import NamedTuple


class Banding(NamedTuple):
    """LSH parameters: two sets are a candidate pair if all ``rows`` hashes match in any band."""

    bands: int
    rows: int

    @property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.bands * self.rows

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def banding_with_rows(rows: int, threshold: float, recall: float) -> Banding:
    """Find the fewest bands of ``rows`` hashes that achieve ``recall`` at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1 and rows >= 1):
        raise ValueError(
            "threshold must be in (0, 1], recall in (0, 1) and rows at least 1"
        )
    if threshold == 1:
        return Banding(1, rows)
    return Banding(
        math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows))), rows
    )


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Return the banding with the most rows per band that achieves ``recall`` in ``max_hashes``.

    Longer bands produce fewer false positives.
    """
    best = banding_with_rows(1, threshold, recall)
    if best.hashes > max_hashes:
        raise ValueError(
            f"a recall of {recall} at {threshold} needs {best.hashes} hashes"
        )
    while (
        candidate := banding_with_rows(best.rows + 1, threshold, recall)
    ).hashes <= max_hashes:
        best = candidate
    return best
