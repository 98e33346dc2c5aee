"""Tokenize a task's texts into arrays of word hashes, in slices of bounded size."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts, dictionary-encoded as indices into ``spellings``."""

    spellings: pa.Array
    indices: np.ndarray
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for every word."""
        return hash_strings(self.spellings)[self.indices]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. A null text has no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_counts = np.bincount(text_indices, minlength=len(texts))
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's bytes."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def combine_hashes(
    prefix_hashes: np.ndarray, next_values: np.ndarray | int
) -> np.ndarray:
    """Extend each 64-bit sequence hash by one element."""
    mixed = prefix_hashes * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return (mixed + next_values) * _ODD_MULTIPLIER


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Batch texts into consecutive slices of about ``limit`` bytes, without splitting any text."""
    return weight_slices(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def weight_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive non-empty slices, each exceeding ``limit`` by at most its last weight."""
    starts = run_starts(segment_offsets(weights) // limit).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment (an exclusive prefix sum)."""
    return np.cumsum(sizes) - sizes


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the concatenated segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of start and size."""
    return np.arange(sizes.sum()) + np.repeat(starts - segment_offsets(sizes), sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])
