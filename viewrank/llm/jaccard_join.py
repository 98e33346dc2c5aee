"""Self-join a corpus on the Jaccard similarity of word n-grams using MinHash LSH.

Exact duplicates are first collapsed into one *representative*. Representatives that share an LSH
bucket are packed into *blocks* of bounded size, and each pair of blocks sharing a bucket forms a
*tile*: a unit of work in which the full n-gram sets are compared. This spreads large buckets across
tasks and avoids materializing candidate pairs as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from viewrank.llm import tokens
from viewrank.llm.banding import Banding, choose_banding
from viewrank.llm.components import find_roots
from viewrank.llm.crowds import join_narrow, join_salted
from viewrank.llm.frames import deduplicate_by_doc_id, small_or_shuffled, store
from viewrank.llm.shipping import ship_package

_SIGNATURES_SCHEMA = "doc_id long, digest binary, grams long, buckets array<long>"
_SUMMARIES_SCHEMA = "representative long, links long, root long"
_PAIRS_SCHEMA = "left long, right long, similarity double"
# Minimum document weight in n-grams, which bounds the number of documents per block.
_MIN_WEIGHT = 1000
_NGRAMS_PER_BLOCK = 1024


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose lowercased word ``n``-grams have Jaccard similarity >= ``threshold``.

    Uses the longest bands that fit in ``max_hashes`` while still finding a pair exactly at the
    threshold with probability ``recall``. Every link is verified, so there are no false positives.
    Each block holds about ``block_grams`` n-grams.

    A text with fewer than ``n`` words is treated as a single n-gram, so null, empty and blank texts
    are duplicates of each other. :func:`deduplicate_by_doc_id` handles null and duplicate ids.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_grams: int = 1_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.n, self.block_grams, self.banding.rows) < 1:
            raise ValueError("n and block_grams must be at least 1")

    @property
    def banding(self) -> Banding:
        """The number of LSH bands and rows per band."""
        return choose_banding(self.threshold, self.recall, self.max_hashes)

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``class_id`` and ``n_links``.

        A class is a connected component, identified by its minimum id. ``n_links`` is the number
        of other documents that meet the similarity threshold, including exact duplicates.
        """
        digests, representatives, tiles = self._plan(docs)
        summaries = store(
            tiles.applyInArrow(lambda tile: self._summarize(tile), _SUMMARIES_SCHEMA),
            "links",
        )
        roots = find_roots(summaries.select("representative", "root")).toDF(
            "representative", "root"
        )
        link_counts = summaries.groupBy("representative").agg(
            F.sum("links").alias("links")
        )
        linked = link_counts.join(roots, "representative", "left")
        classes = representatives.join(linked, "representative", "left").select(
            "digest",
            "copies",
            F.coalesce("root", "representative").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
        return _expand_to_duplicates(digests, store(classes, "classes")).drop("copies")

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return similar pairs of representatives and a ``doc_id`` to ``representative`` mapping.

        Each pair has a ``left`` id, a larger ``right`` id and their ``similarity``.
        """
        digests, representatives, tiles = self._plan(docs)
        membership = _expand_to_duplicates(digests, representatives)
        return (
            tiles.applyInArrow(lambda tile: self._list(tile), _PAIRS_SCHEMA),
            membership,
        )

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the full row with the minimum id in each class."""
        duplicate_ids = store(
            self.classes(docs).filter("doc_id != class_id").select("doc_id"), "losers"
        )
        return deduplicate_by_doc_id(docs).join(
            small_or_shuffled(duplicate_ids), "doc_id", "left_anti"
        )

    def _plan(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, GroupedData]:
        """Return document digests, each digest's representative and document count, and tiles."""
        ship_package(docs.sparkSession)
        docs = deduplicate_by_doc_id(docs.select(F.col("doc_id").cast("long"), "text"))
        signatures = store(
            docs.mapInArrow(self._sign, _SIGNATURES_SCHEMA), "signatures"
        )
        representatives = signatures.groupBy("digest").agg(
            F.min("doc_id").alias("representative"),
            F.count("*").alias("copies"),
            F.greatest(F.first("grams"), F.lit(_MIN_WEIGHT)).alias("weight"),
            F.first("buckets").alias("buckets"),
        )
        representatives = store(representatives, "representatives")

        assignments = store(
            self._seats(representatives.withColumnRenamed("representative", "doc_id")),
            "seats",
        )
        tiles = docs.join(small_or_shuffled(assignments), "doc_id").groupBy(
            "low_block", "high_block"
        )
        return (
            signatures.select("doc_id", "digest"),
            representatives.drop("weight", "buckets"),
            tiles,
        )

    def _seats(self, representatives: DataFrame) -> DataFrame:
        """Return one row per representative and tile in which it has a candidate match.

        Documents are grouped by the minimum id they share a bucket with, which co-locates
        near-duplicates. Oversized groups are hash-partitioned into blocks.
        """
        bucket = F.explode("buckets").alias("bucket")
        anchor = F.min("doc_id").alias("anchor")
        members = representatives.select("doc_id", "copies", "weight", bucket)
        row_count = F.count("*").alias("n")
        shared_buckets = store(
            members.groupBy("bucket").agg(anchor, row_count).filter("n > 1"),
            "shared-buckets",
        )
        members = join_narrow(members, shared_buckets, "bucket", "n", by="doc_id")
        members = store(members.drop("n"), "bucket-members")

        doc_anchors = members.groupBy("doc_id", "weight").agg(
            F.min("anchor").alias("anchor")
        )
        num_blocks = F.ceil(F.sum("weight") / self.block_grams).alias("needed")
        splits = store(
            doc_anchors.groupBy("anchor").agg(num_blocks, row_count), "splits"
        )
        block = F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id"), "needed")).alias(
            "block"
        )
        doc_blocks = join_narrow(doc_anchors, splits, "anchor", "n", by="doc_id")
        doc_blocks = store(doc_blocks.select("doc_id", block), "blocks")

        member_blocks = members.join(small_or_shuffled(doc_blocks), "doc_id")
        bucket_blocks = member_blocks.groupBy("bucket").agg(
            F.collect_set("block").alias("blocks"), row_count
        )
        candidate_blocks = F.array_distinct(F.flatten(F.collect_list("blocks"))).alias(
            "partners"
        )
        return (
            join_salted(
                member_blocks,
                store(bucket_blocks, "bucket-blocks"),
                "bucket",
                "n",
                by="doc_id",
            )
            .groupBy("doc_id", "copies", "block")
            .agg(candidate_blocks)
            .withColumn("partner", F.explode("partners"))
            .withColumn("low_block", F.least("block", "partner"))
            .withColumn("high_block", F.greatest("block", "partner"))
            .drop("partners", "partner")
        )

    def _grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of n-gram hashes for all texts and the n-gram count per text."""
        words = tokens.split_words(pc.utf8_lower(texts))
        padded_lengths = np.maximum(words.per_text, self.n)
        padded = np.zeros(padded_lengths.sum(), np.uint64)
        padded[
            tokens.concat_ranges(tokens.segment_offsets(padded_lengths), words.per_text)
        ] = words.hashes()
        ngrams = padded
        for offset in range(1, self.n):
            ngrams = tokens.combine_hashes(ngrams[:-1], padded[offset:])
        counts = padded_lengths - self.n + 1
        return (
            ngrams[
                tokens.concat_ranges(tokens.segment_offsets(padded_lengths), counts)
            ],
            counts,
        )

    def _sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        banding = self.banding
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(2**32, size=(banding.rows, banding.bands), dtype=np.uint32) | 1
        )
        for batch in batches:
            for chunk in tokens.text_slices(batch["text"]):
                ngrams, counts = self._grams(batch["text"][chunk])
                starts, hashes32 = tokens.segment_offsets(counts), (
                    ngrams >> 32
                ).astype(np.uint32)
                buckets = np.arange(banding.bands, dtype=np.uint64)
                for row in multipliers:
                    minima = [
                        np.minimum.reduceat(hashes32 * factor, starts) for factor in row
                    ]
                    buckets = tokens.combine_hashes(buckets, np.stack(minima, axis=1))
                columns = {
                    "doc_id": batch["doc_id"][chunk],
                    "digest": [
                        xxhash.xxh3_128_digest(doc_ngrams)
                        for doc_ngrams in np.split(ngrams, starts[1:])
                    ],
                    "grams": counts,
                    "buckets": list(buckets.view(np.int64)),
                }
                yield pa.record_batch(columns)

    def _similarities(self, tile: pa.Table) -> np.ndarray:
        """Compute the exact Jaccard similarity matrix, with 0 for pairs not assigned to this tile."""
        ngrams, counts = self._grams(tile["text"].combine_chunks())
        ngram_sets = [
            np.sort(doc_ngrams)
            for doc_ngrams in np.split(ngrams, tokens.segment_offsets(counts)[1:])
        ]
        ngram_sets = [
            doc_ngrams[tokens.run_starts(doc_ngrams)] for doc_ngrams in ngram_sets
        ]
        sizes = np.array([len(doc_ngrams) for doc_ngrams in ngram_sets], np.int32)
        intersections = _pairwise_intersection_sizes(np.concatenate(ngram_sets), sizes)
        similarities = intersections / (sizes[:, None] + sizes - intersections)
        blocks = tile["block"].to_numpy()
        if tile["low_block"][0] != tile["high_block"][0]:
            similarities[blocks[:, None] == blocks] = 0
        np.fill_diagonal(similarities, 0)
        return similarities

    def _summarize(self, tile: pa.Table) -> pa.Table:
        """Return the link count and connected component root of each linked document in a tile."""
        adjacency = self._similarities(tile) >= self.threshold
        ids = tile["doc_id"].to_numpy()
        link_counts = adjacency @ tile["copies"].to_numpy()
        summary = {
            "representative": ids,
            "links": link_counts,
            "root": _min_component_ids(adjacency, ids),
        }
        return pa.table(summary).filter(link_counts > 0)

    def _list(self, tile: pa.Table) -> pa.Table:
        similarities = self._similarities(tile)
        ids = tile["doc_id"].to_numpy()
        left, right = np.nonzero(
            (similarities >= self.threshold) & (ids[:, None] < ids)
        )
        columns = [ids[left], ids[right], similarities[left, right]]
        return pa.table(columns, names=["left", "right", "similarity"])


def _expand_to_duplicates(digests: DataFrame, representatives: DataFrame) -> DataFrame:
    """Join each materialized representative row to all documents with the same digest."""
    return join_salted(digests, representatives, "digest", "copies", by="doc_id").drop(
        "digest"
    )


def _pairwise_intersection_sizes(ngrams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the n-grams shared by each pair of different sets, given as one concatenated array.

    Multiplies the incidence matrix by its transpose, one chunk of n-grams at a time. N-grams that
    occur in only one set are skipped, and the rest are ordered so each chunk involves few sets.
    """
    _, first_seen, inverse, doc_freq = np.unique(
        ngrams, return_index=True, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[inverse] > 1
    columns = np.unique(first_seen[inverse][is_shared], return_inverse=True)[1]
    order = np.argsort(columns)
    chunk_ids, columns = np.divmod(columns[order], _NGRAMS_PER_BLOCK)
    set_ids = tokens.segment_ids(sizes)[is_shared][order]
    boundaries = tokens.run_starts(chunk_ids)[1:]

    intersections = np.zeros((len(sizes), len(sizes)), np.int32)
    for chunk_set_ids, chunk_columns in zip(
        np.split(set_ids, boundaries), np.split(columns, boundaries)
    ):
        active_sets, rows = np.unique(chunk_set_ids, return_inverse=True)
        incidence = np.zeros((len(active_sets), _NGRAMS_PER_BLOCK), np.float32)
        incidence[rows, chunk_columns] = 1
        intersections[np.ix_(active_sets, active_sets)] += (
            incidence @ incidence.T
        ).astype(np.int32)
    return intersections


def _min_component_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the minimum id in each document's connected component, using breadth-first search."""
    roots = ids.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(ids):
        frontier = np.flatnonzero(unvisited & (ids == ids[start]))
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
