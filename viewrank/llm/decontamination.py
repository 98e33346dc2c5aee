"""Detect exact and approximate benchmark matches in a corpus using q-gram filtering.

If a window of w characters matches within e edits, it shares at least w + 1 - q(e + 1) q-grams with
the text, on at most e + 1 adjacent diagonals (Jokinen and Ukkonen 1991; Rasmussen, Stoye and
Myers 2006). Shared q-grams are therefore counted in overlapping bands of diagonals, and only the
windows that reach the bound are aligned. The filter has no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.llm import tokens
from viewrank.llm.frames import store, with_prefix_sums, unique_column_name
from viewrank.llm.shipping import ship_package

_LEAKS_SCHEMA = "array<struct<item_id: long, start: long, end: long, edits: long>>"
_LEAK_FIELDS = ("item_id", "start", "end", "edits")
_SPACE = ord(" ")
_PREFILTER_BITS = 24
# Number of alignment rows to compute before pruning windows that exceed the edit budget.
_ROWS_PER_BLOCK = 16


class _NormalizedTexts(NamedTuple):
    """Normalized texts concatenated with zero separators."""

    codes: np.ndarray
    owners: np.ndarray
    places: np.ndarray


class _QGramIndex(NamedTuple):
    """Index over a block of benchmark items, with q-gram positions sorted by hash."""

    alphabet: np.ndarray
    item_ids: list[int | None]
    items: _NormalizedTexts
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    positions: np.ndarray
    sieve: np.ndarray


@dataclass(frozen=True)
class Decontaminator:
    """Detects texts that match ``window`` characters of a benchmark item within ``edits`` edits.

    Matching is case-insensitive and collapses each run of non-alphanumeric characters to one space.
    Items shorter than the window must match in full, with proportionally fewer edits. Items under
    ``min_chars`` are too short to indicate a leak and never match; nor do null or empty texts.

    The benchmark is indexed in blocks of about ``block_chars`` characters. Each block is broadcast
    and matched in a single pass over the corpus, which is never shuffled. Each task processes
    q-gram hits in batches of about ``hits_at_once``.
    """

    window: int = 64
    edits: int = 4
    q: int = 11
    min_chars: int = 32
    block_chars: int = 4_000_000
    hits_at_once: int = 250_000

    def __post_init__(self) -> None:
        if not self.q <= self.min_chars <= self.window or self.window < self.q * (
            self.edits + 1
        ):
            raise ValueError(
                "q <= min_chars <= window and q * (edits + 1) <= window must hold"
            )

    def with_leaks(
        self, docs: DataFrame, benchmark: DataFrame, output_col: str = "leaks"
    ) -> DataFrame:
        """Add ``output_col``, listing the benchmark items (``item_id``, ``text``) found in each row.

        Each entry has the ``item_id``, the minimum ``edits`` over all windows, and the ``start``
        and ``end`` code point offsets of the span covering all matching windows. Rows are checked
        independently, so null and duplicate ids are allowed. Benchmark rows are deduplicated, and
        an existing ``output_col`` is replaced.
        """
        result = docs.withColumn(output_col, F.array().cast(_LEAKS_SCHEMA))
        for block_idx, index in enumerate(self._indices(benchmark)):
            if block_idx:
                result = store(result, "leaks")
            result = result.withColumn(
                output_col, F.concat(output_col, self._search_column(docs, index))
            )
        return result.withColumn(output_col, F.sort_array(output_col))

    def drop_leaking(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop rows that match any benchmark item, preserving all input columns."""
        leaks_col = unique_column_name(docs, "leaks")
        return (
            self.with_leaks(docs, benchmark, leaks_col)
            .filter(F.size(leaks_col) == 0)
            .drop(leaks_col)
        )

    def _indices(self, benchmark: DataFrame) -> Iterator[_QGramIndex]:
        items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
        items = items.withColumn("size", F.length("text")).filter("size > 0")
        items = store(
            with_prefix_sums(items, ["size"], [F.col("item_id"), F.col("text")]),
            "items",
        )
        total_chars = items.agg(F.sum("size")).first()[0] or 0
        char_map = _build_normalization_table()
        for block_idx in range(math.ceil(total_chars / self.block_chars)):
            rows = items.filter(
                F.floor(F.col("size_before") / self.block_chars) == block_idx
            ).collect()
            normalized = self._fold([row.text for row in rows], char_map)
            lengths = np.bincount(
                normalized.owners[normalized.codes > 0], minlength=len(rows)
            )
            starts = np.searchsorted(normalized.owners, np.arange(len(rows)))
            positions = tokens.concat_ranges(
                starts, (lengths - self.q + 1) * (lengths >= self.min_chars)
            )
            hashes = self._gram_hashes(normalized.codes)[positions]
            prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
            prefilter[hashes >> 32 - _PREFILTER_BITS] = True
            order = np.argsort(hashes)
            item_ids = [row.item_id for row in rows]
            qgram_fields = hashes[order], positions[order], prefilter
            yield _QGramIndex(
                char_map, item_ids, normalized, starts, lengths, *qgram_fields
            )

    def _search_column(self, docs: DataFrame, index: _QGramIndex) -> Column:
        ship_package(docs.sparkSession)
        broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

        @F.arrow_udf(_LEAKS_SCHEMA)
        def find_leaks(texts: pa.Array) -> pa.Array:
            results = []
            for chunk in tokens.text_slices(texts):
                results += self._search(
                    texts[chunk].fill_null("").to_pylist(), broadcast_index.value
                )
            return pa.array(
                results,
                pa.list_(pa.struct([(name, pa.int64()) for name in _LEAK_FIELDS])),
            )

        return find_leaks("text")

    def _search(self, texts: list[str], index: _QGramIndex) -> list[list[tuple]]:
        normalized = self._fold(texts, index.alphabet)
        leaks = np.zeros((5, 0), np.int64)
        for text_pos, item_pos in self._shared_grams(normalized.codes, index):
            candidates = self._promising_windows(text_pos, item_pos, index)
            for items, ends, edits, length in self._aligned(
                normalized.codes, *candidates, index
            ):
                text_indices = normalized.owners[ends - (length + 1) // 2]
                starts = np.maximum(
                    ends - length, np.searchsorted(normalized.owners, text_indices)
                )
                matches = [
                    text_indices,
                    items,
                    normalized.places[starts],
                    normalized.places[ends - 1] + 1,
                    edits,
                ]
                leaks = _merge_matches(*np.hstack([leaks, matches]))

        results: list[list[tuple]] = [[] for _ in texts]
        for text_idx, item_idx, start, end, edits in leaks.T.tolist():
            results[text_idx].append(
                (index.item_ids[item_idx], start, min(end, len(texts[text_idx])), edits)
            )
        return results

    def _shared_grams(self, codes: np.ndarray, index: _QGramIndex) -> Iterator[tuple]:
        """Yield the positions of matching q-grams in the texts and in the benchmark items.

        Repetitive texts produce many hits, so hits are batched. Batches overlap by one full match.
        """
        hashes = self._gram_hashes(codes)
        text_pos = np.flatnonzero(index.sieve[hashes >> 32 - _PREFILTER_BITS])
        hit_starts = np.searchsorted(index.hashes, hashes[text_pos], "left")
        hit_counts = (
            np.searchsorted(index.hashes, hashes[text_pos], "right") - hit_starts
        )
        for chunk in tokens.weight_slices(hit_counts, self.hits_at_once):
            chunk = slice(chunk.start, chunk.stop + self.window + self.edits)
            item_pos = index.positions[
                tokens.concat_ranges(hit_starts[chunk], hit_counts[chunk])
            ]
            yield np.repeat(text_pos[chunk], hit_counts[chunk]), item_pos

    def _promising_windows(
        self, text_pos: np.ndarray, item_pos: np.ndarray, index: _QGramIndex
    ) -> tuple:
        """Return the start and first band diagonal of each item window meeting the q-gram bound.

        Bands are ``2 * (edits + 1)`` diagonals wide and overlap by half, so every match fits in one.
        """
        step = self.edits + 1
        stride = len(index.items.codes) + self.window
        keys = (text_pos - item_pos) // step * stride + item_pos
        keys = np.sort(np.concatenate([keys, keys - stride]))
        positions = keys % stride
        items = index.items.owners[positions]
        lengths = np.minimum(index.lengths[items], self.window)
        min_hits = lengths + 1 - self.q * (self._budget(lengths) + 1)

        # For each hit, emit the windows that have it as their first hit and contain enough hits.
        last_hit = np.append(keys, np.iinfo(np.int64).max // 2)
        last_hit = last_hit[np.minimum(np.arange(len(keys)) + min_hits - 1, len(keys))]
        item_start = keys - positions + index.starts[items]
        min_start = np.maximum(last_hit + self.q - lengths, item_start)
        min_start[1:] = np.maximum(min_start[1:], keys[:-1] + 1)
        max_start = np.minimum(keys, item_start + index.lengths[items] - lengths)
        windows = tokens.concat_ranges(
            min_start, np.maximum(max_start - min_start + 1, 0)
        )
        bands, starts = np.divmod(windows, stride)
        return starts, bands * step

    def _aligned(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        diagonals: np.ndarray,
        index: _QGramIndex,
    ) -> Iterator[tuple]:
        """Run banded alignment and yield (items, ends, edits, length) for windows within budget."""
        lengths = np.minimum(index.lengths[index.items.owners[starts]], self.window)
        width = 2 * (self.edits + 1)
        for length in np.unique(lengths).tolist():
            item_pos = starts[lengths == length]
            text_pos = item_pos + diagonals[lengths == length]
            costs = np.zeros((width, len(item_pos)), np.int16)
            for block_start in range(0, length, _ROWS_PER_BLOCK):
                num_rows = min(_ROWS_PER_BLOCK, length - block_start)
                offsets = block_start + np.arange(num_rows + width - 1)[:, None]
                text_codes = codes.take(text_pos + offsets, mode="wrap")
                for row, item_codes in enumerate(
                    index.items.codes[item_pos + offsets[:num_rows]]
                ):
                    costs = _next_edit_distance_row(
                        costs, text_codes[row : row + width] != item_codes
                    )
                in_budget = costs.min(axis=0) <= self._budget(length)
                item_pos = item_pos[in_budget]
                text_pos = text_pos[in_budget]
                costs = costs.compress(in_budget, axis=1)
            ends = text_pos + length + costs.argmin(axis=0)
            yield index.items.owners[item_pos], ends, costs.min(axis=0), length

    def _budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return a window's edit budget, capped so that at least one q-gram stays intact."""
        return np.minimum(length * self.edits // self.window, length // self.q - 1)

    def _gram_hashes(self, codes: np.ndarray) -> np.ndarray:
        count = max(len(codes) - self.q + 1, 0)
        hashes = np.zeros(count, np.uint32)
        for offset in range(self.q):
            hashes += codes[offset : offset + count]
            hashes *= np.uint32(0x9E3779B1)
        return hashes

    def _fold(self, texts: list[str], char_map: np.ndarray) -> _NormalizedTexts:
        """Normalize texts and join them with ``edits + 1`` zeros so no match spans two texts."""
        separator = "\0" * (self.edits + 1)
        joined = "".join(text.replace("\0", " ") + separator for text in texts)
        raw = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        codes = char_map[raw]
        raw_pos = np.flatnonzero((codes != _SPACE) | (np.roll(codes, 1) > _SPACE))
        raw_pos = raw_pos[
            (codes[raw_pos] != _SPACE) | (np.roll(codes[raw_pos], -1) != 0)
        ]
        # Sharp s uppercases to SS, so it must expand to two characters.
        raw_pos = np.repeat(raw_pos, 1 + (raw[raw_pos] == ord("ß")))
        starts = tokens.segment_offsets(
            np.array([len(text) + len(separator) for text in texts], np.int64)
        )
        text_indices = tokens.segment_ids(
            np.diff(np.searchsorted(raw_pos, starts), append=len(raw_pos))
        )
        return _NormalizedTexts(
            codes[raw_pos], text_indices, raw_pos - starts[text_indices]
        )


def _next_edit_distance_row(costs: np.ndarray, mismatches: np.ndarray) -> np.ndarray:
    """Advance the banded edit distance by one character per window, returning costs per diagonal."""
    next_costs = costs + mismatches
    np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
    for diagonal in range(1, len(next_costs)):
        np.minimum(
            next_costs[diagonal], next_costs[diagonal - 1] + 1, out=next_costs[diagonal]
        )
    return next_costs


def _merge_matches(
    text_indices: np.ndarray,
    items: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    edits: np.ndarray,
) -> np.ndarray:
    """Group matches by text and item, taking the minimum start, maximum end and minimum edits."""
    keys = text_indices << 32 | items
    order = np.argsort(keys)
    group_starts = tokens.run_starts(keys[order])
    minima = np.minimum.reduceat(
        np.stack([text_indices, items, starts, edits])[:, order], group_starts, axis=1
    )
    return np.insert(minima, 3, np.maximum.reduceat(ends[order], group_starts), axis=0)


def _build_normalization_table() -> np.ndarray:
    """Build a code point lookup table that case-folds alphanumerics and maps the rest to spaces.

    Zero maps to itself because it is the separator between texts.
    """
    characters = map(chr, range(1, 0x110000))
    normalized = (
        ord(char.casefold()[0]) if char.isalnum() else _SPACE for char in characters
    )
    return np.array([0, *normalized], np.uint32)
