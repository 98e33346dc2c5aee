"""Corpus bigram counts, grid-partitioned so that no task holds all bigrams of a word or context.

* A *chunk* is a few megabytes of documents. It pre-aggregates its bigrams, emitting one entry per
  distinct bigram regardless of frequency.
* A *cell* of a square grid owns the bigrams whose context hashes to its row and whose word hashes
  to its column. This spreads the bigrams of a frequent context across a whole row.
* A *margin* owns the marginal totals for the words of one column or the contexts of one row.

Each level records the origin of the entries it merged, so results can be sent back as plain arrays
without keys. Words are identified by a 64-bit hash.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.llm import packets, tokens
from viewrank.llm.packets import Inbox, make_packet
from viewrank.llm.shipping import ship_package

# Sentinel hash: end of document when used as a word, start of document when used as a context.
_BOUNDARY = np.uint64(0)


@dataclass(frozen=True)
class Grid:
    """A row-major grid of ``side`` by ``side`` cells. Margin IDs cover columns first, then rows."""

    side: int
    chunk_bytes: int

    @classmethod
    def sized_for(cls, docs: DataFrame, cell_bytes: int) -> "Grid":
        """Create a grid with roughly one cell per ``cell_bytes`` of text."""
        total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        return cls(
            math.ceil(math.sqrt(total_bytes / cell_bytes)), max(cell_bytes // 2, 1)
        )

    @property
    def cells(self) -> int:
        """The number of cells, each processed by its own task."""
        return self.side**2

    def exchange(
        self, inputs: list[DataFrame], handler: Callable[..., Iterator[dict]]
    ) -> DataFrame:
        """Shuffle packets to their cells or margins and return the packets ``handler`` emits."""
        return packets.exchange(inputs, handler, self.cells)

    def margins_of(self, cell: int) -> tuple[int, int]:
        """Return the IDs of a cell's word margin and context margin."""
        return cell % self.side, self.side + cell // self.side

    def holds_words(self, margin: int) -> bool:
        """Return whether ``margin`` is a word (column) margin."""
        return margin < self.side

    def count(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Count bigrams in (``doc_id``, ``text``, ``learn``) rows; non-training rows have weight 0.

        Returns two materialized DataFrames: the chunk and cell packets, and the margin packets.
        """
        ship_package(docs.sparkSession)
        # Sort so that a retried task produces the same chunks.
        sorted_docs = docs.sortWithinPartitions("doc_id", "learn", "text")
        chunk_packets = sorted_docs.mapInArrow(self._cut_chunks, packets.PACKET_SCHEMA)
        cells = packets.materialize_packets(
            self.exchange([chunk_packets], self._merge_cell)
        )
        margins = self.exchange(
            [packets.filter_by_kind(cells, "tally")], self._merge_margin
        )
        return cells, packets.materialize_packets(margins)

    def _cut_chunks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in tokens.text_slices(batch["text"], self.chunk_bytes)
        )
        for chunk_number, chunk in enumerate(chunks, 1):
            address = -(TaskContext.get().partitionId() << 32 | chunk_number)
            yield packets.to_record_batch(self._count_chunk(address, chunk))

    def _count_chunk(self, address: int, chunk: pa.RecordBatch) -> Iterator[dict]:
        """Emit a chunk's bigram counts to their cells and record the documents each occurs in."""
        words = tokens.split_words(pc.ascii_lower(chunk["text"]))
        hashes = np.append(tokens.hash_strings(words.spellings), _BOUNDARY)
        hashes, vocab_ids = np.unique(hashes, return_inverse=True)
        buckets = ((hashes >> np.uint64(32)).astype(np.int64) * self.side) >> 32
        token_ids = np.insert(
            vocab_ids[words.indices], np.cumsum(words.per_text), vocab_ids[-1]
        )

        keys = token_ids * len(hashes) + np.roll(token_ids, 1)
        cells = np.roll(buckets[token_ids], 1) * self.side + buckets[token_ids]
        order = np.argsort(keys)
        downcast_cells = cells[order].astype(np.min_scalar_type(self.cells))
        order = order[np.argsort(downcast_cells, kind="stable")]
        doc_indices = tokens.segment_ids(words.per_text + 1)[order]
        key_starts = tokens.run_starts(keys[order])
        keys = keys[order[key_starts]]
        cells = cells[order[key_starts]]
        is_training = chunk["learn"].to_numpy(zero_copy_only=False)
        counts = np.add.reduceat(is_training[doc_indices], key_starts, dtype=np.int64)

        yield make_packet(
            "uses",
            address,
            address,
            doc_ids=chunk["doc_id"].fill_null(0).to_numpy(),
            unnamed=chunk["doc_id"].is_null().to_numpy(zero_copy_only=False),
            learn=is_training,
            repeats=np.diff(key_starts, append=len(doc_indices)),
            users=doc_indices,
        )
        offsets = tokens.run_starts(cells)
        for cell, cell_keys, cell_counts in zip(
            cells[offsets].tolist(),
            np.split(keys, offsets[1:]),
            np.split(counts, offsets[1:]),
        ):
            word_ids, per_word = np.unique(cell_keys // len(hashes), return_counts=True)
            context_ids, context_idx = np.unique(
                cell_keys % len(hashes), return_inverse=True
            )
            payload = {
                "words": hashes[word_ids],
                "contexts": hashes[context_ids],
                "counts": cell_counts,
            }
            yield make_packet(
                "bigrams",
                cell,
                address,
                per_word=per_word,
                context_of=context_idx,
                **payload,
            )

    def _merge_cell(self, address: int, inbox: Inbox) -> Iterator[dict]:
        for occurrences in inbox["uses"]:
            yield make_packet("uses", address, **vars(occurrences))
        if not (parts := inbox["bigrams"]):
            return
        words, word_indices = _union_with_indices([part.words for part in parts])
        contexts, context_indices = _union_with_indices(
            [part.contexts for part in parts]
        )
        keys, indices = _union_with_indices(
            [
                np.repeat(word_idx, part.per_word) * len(contexts)
                + context_idx[part.context_of]
                for part, word_idx, context_idx in zip(
                    parts, word_indices, context_indices
                )
            ]
        )
        counts = scatter_add(indices, [part.counts for part in parts], len(keys))
        word_ids, context_ids = np.divmod(keys, len(contexts))
        stats = {"once": (counts == 1).sum(), "twice": (counts == 2).sum()}
        payload = {
            "per_word": np.bincount(word_ids),
            "context_of": context_ids,
            "counts": counts,
        }
        yield make_packet(
            "cell",
            address,
            address,
            stats,
            **payload,
            **_encode_routes(parts, indices, len(keys)),
        )

        # A singleton bigram always has exactly one table (in the Chinese restaurant process), so
        # only repeated bigrams take part in sampling.
        is_repeated, sampling_ids = counts > 1, []
        axes = zip(self.margins_of(address), (words, contexts), (word_ids, context_ids))
        for margin, hashes, key_ids in axes:
            has_repeated = np.bincount(key_ids[is_repeated], minlength=len(hashes)) > 0
            sampling_ids.append((np.cumsum(has_repeated) - 1)[key_ids[is_repeated]])
            singletons = np.bincount(key_ids[counts == 1], minlength=len(hashes))
            totals = {
                "counts": scatter_add([key_ids], [counts], len(hashes)),
                "singles": singletons,
            }
            yield make_packet(
                "tally", margin, address, hashes=hashes, moves=has_repeated, **totals
            )
        yield make_packet(
            "movable",
            address,
            address,
            counts=counts[is_repeated],
            keys=np.stack(sampling_ids),
        )

    def _merge_margin(self, margin: int, inbox: Inbox) -> Iterator[dict]:
        parts = inbox["tally"]
        hashes, indices = _union_with_indices([part.hashes for part in parts])
        counts = scatter_add(indices, [part.counts for part in parts], len(hashes))
        stats = {
            "tokens": counts.sum(),
            "words": (counts > 0).sum(),
            "once": (counts == 1).sum(),
            "twice": (counts == 2).sum(),
        }
        yield make_packet(
            "margin",
            margin,
            margin,
            stats if self.holds_words(margin) else None,
            counts=counts,
            singles=scatter_add(indices, [part.singles for part in parts], len(hashes)),
            moves=np.concatenate([part.moves for part in parts]),
            **_encode_routes(parts, indices, len(hashes)),
        )


def decode_routes(
    merged: SimpleNamespace, movable_only: bool = False
) -> dict[int, np.ndarray]:
    """Map each sender to its entries' indices in the merged cell or margin, in the order sent."""
    offsets = np.cumsum(merged.sent)[:-1]
    indices = np.split(np.cumsum(merged.steps) % len(merged.counts), offsets)
    if movable_only:
        indices = [
            idx[mask] for idx, mask in zip(indices, np.split(merged.moves, offsets))
        ]
    return dict(zip(merged.senders.tolist(), indices))


def scatter_add(
    indices: list[np.ndarray], values: list[np.ndarray], size: int
) -> np.ndarray:
    """Sum integer arrays into one array of length ``size``, each at its corresponding indices."""
    totals = np.zeros(size, np.int64)
    for part_indices, part_values in zip(indices, values):
        np.add.at(totals, part_indices, part_values)
    return totals


def _union_with_indices(
    arrays: list[np.ndarray],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted union of the arrays and the indices of each array's entries in it."""
    union, indices = np.unique(np.concatenate(arrays), return_inverse=True)
    return union, np.split(indices, np.cumsum([len(array) for array in arrays])[:-1])


def _encode_routes(
    parts: list[SimpleNamespace], indices: list[np.ndarray], size: int
) -> dict:
    """Delta-encode each sender's indices for :func:`decode_routes`.

    Each sender's indices are ascending, so the deltas are small.
    """
    flat_indices = np.concatenate([idx + i * size for i, idx in enumerate(indices)])
    return {
        "senders": [part.sender for part in parts],
        "sent": [len(idx) for idx in indices],
        "steps": np.diff(flat_indices, prepend=0),
    }
