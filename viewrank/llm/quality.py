"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (2013). Shards are trained in parallel from a shared state,
and Spark averages their updates after every pass (iterative parameter mixing; McDonald, Hall and
Mann 2010).
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm import tokens
from viewrank.llm.frames import shuffle_cleanup, store
from viewrank.llm.shipping import ship_package
from viewrank.operators.joins import broadcast_if_small

# Word shapes keep punctuation and map runs of uppercase letters, other letters and digits to A, a, 0.
_SHAPE_RULES = ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}]+", "a"), (r"\p{N}+", "0"))
# Limits the broadcast model to 128 MB.
_MAX_FEATURE_BITS = 24


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature."""

    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for the whole text. Null text is treated as empty."""
        spark = SparkSession.active()
        ship_package(spark)
        broadcast_weights = spark.sparkContext.broadcast(self.weights)
        feature_bits = len(self.weights).bit_length() - 1

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for text_slice in tokens.text_slices(texts):
                text_ids, features, values = hashed_features(
                    texts[text_slice], feature_bits
                )
                margins[text_slice] = np.bincount(
                    text_ids, broadcast_weights.value[features] * values
                )
            return pa.array(_sigmoid(margins))

        return quality(text)


@dataclass(frozen=True)
class QualityTrainer:
    """Fits a :class:`QualityModel` with ``2 ** feature_bits`` weights.

    Uses at most ``max_examples`` labeled rows, sampled by a hash of their ID. ``alpha`` and
    ``beta`` control the per-feature learning rates; ``l1`` and ``l2`` control regularization.
    """

    feature_bits: int = 20
    max_examples: int = 50_000
    examples_per_shard: int = 8_500
    passes: int = 3
    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.01

    def __post_init__(self) -> None:
        if not 1 <= self.feature_bits <= _MAX_FEATURE_BITS:
            raise ValueError(f"feature_bits must be from 1 to {_MAX_FEATURE_BITS}")

    def fit(
        self, docs: DataFrame, labels: DataFrame, label_col: str = "quality"
    ) -> QualityModel:
        """Fit a model to the 0/1 column ``label_col`` from text alone; ``doc_id`` is only a join key.

        Rows with a null label, a null ID or no matching document are skipped, and duplicate rows
        count as separate examples. With no examples, all weights are 0 and every text scores 0.5.
        """
        ship_package(docs.sparkSession)
        id_hash = F.xxhash64("doc_id").alias("turn")
        sampled_labels = labels.select(
            "doc_id", (F.col(label_col) > 0).alias("label"), id_hash
        ).dropna()
        sampled_labels = sampled_labels.orderBy("turn", "label").limit(
            self.max_examples
        )
        sampled_labels = broadcast_if_small(sampled_labels, self.max_examples)
        examples = store(
            docs.select("doc_id", "text").join(sampled_labels, "doc_id"), "examples"
        )

        num_shards = max(1, math.ceil(examples.count() / self.examples_per_shard))
        sharded_examples = (
            examples.withColumn("shard", F.pmod("turn", F.lit(num_shards)).cast("int"))
            .repartitionById(num_shards, "shard")
            .sortWithinPartitions("shard", "turn", "label", "text")
        )
        state = np.zeros((2, 1 << self.feature_bits))
        for _ in range(self.passes):
            state = state + self._summed_changes(sharded_examples, state) / num_shards
        return QualityModel(self._weights(*state))

    def _summed_changes(
        self, sharded_examples: DataFrame, state: np.ndarray
    ) -> np.ndarray:
        """Sum the shards' accumulator deltas for one pass, collecting at most one row per feature."""
        broadcast_state = sharded_examples.sparkSession.sparkContext.broadcast(state)
        schema = "feature long, z double, n double"
        deltas = sharded_examples.mapInArrow(
            lambda batches: self._learn(batches, broadcast_state.value), schema
        )
        with shuffle_cleanup(sharded_examples.sparkSession):
            features, *sums = deltas.groupBy("feature").sum("z", "n").toArrow().columns
        broadcast_state.destroy()
        total_delta = np.zeros_like(state)
        total_delta[:, features.to_numpy()] = [column.to_numpy() for column in sums]
        return total_delta

    def _learn(
        self, batches: Iterator[pa.RecordBatch], state: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for _, examples in itertools.groupby(
            self._examples(batches), lambda example: example[0]
        ):
            z, n = state.copy()
            for _, label, features, values in examples:
                n_old = n[features]
                weights = self._weights(z[features], n_old)
                gradient = (_sigmoid(weights @ values) - label) * values
                n_new = n_old + gradient**2
                z[features] += (
                    gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
                )
                n[features] = n_new
            z, n = z - state[0], n - state[1]
            updated = np.flatnonzero(z)
            yield pa.record_batch(
                {"feature": updated, "z": z[updated], "n": n[updated]}
            )

    def _examples(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield ``(shard, label, features, values)`` for each example."""
        for batch in batches:
            for text_slice in tokens.text_slices(batch["text"]):
                text_ids, *vectors = hashed_features(
                    batch["text"][text_slice], self.feature_bits
                )
                metadata = (
                    batch[name][text_slice].to_pylist() for name in ("shard", "label")
                )
                split_indices = tokens.run_starts(text_ids)[1:]
                yield from zip(
                    *metadata, *(np.split(vector, split_indices) for vector in vectors)
                )

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights, which are exactly 0 where ``abs(z)`` is at most the L1 penalty."""
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def hashed_features(
    texts: pa.Array, feature_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature vectors as (text index, feature, value) arrays, sorted by text.

    Features are word and word-shape unigrams and bigrams, a length bucket and a bias term. Each
    shape also encodes whether its word ends a bigram seen earlier in the text, so repetition is
    detected even for out-of-vocabulary words. An n-gram's value is the square root of its relative
    frequency, which gives long and short texts vectors of the same norm.
    """
    words = tokens.split_words(texts)
    text_ids = tokens.segment_ids(words.per_text)
    text_starts = tokens.run_starts(text_ids)

    def hash_bigrams(unigrams: np.ndarray) -> np.ndarray:
        previous = np.roll(unigrams, 1)
        previous[text_starts] = 0
        return tokens.combine_hashes(previous, unigrams)

    def pack_keys(
        row_ids: np.ndarray, hashes: np.ndarray, namespace: int
    ) -> np.ndarray:
        return row_ids << feature_bits | (
            tokens.combine_hashes(hashes, namespace) >> 64 - feature_bits
        ).view(np.int64)

    shapes = words.spellings
    for pattern, symbol in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    unigrams = words.hashes()
    bigrams = hash_bigrams(unigrams)
    is_repeat = np.ones(len(bigrams), np.uint64)
    is_repeat[
        np.unique(
            tokens.combine_hashes(bigrams, text_ids.view(np.uint64)), return_index=True
        )[1]
    ] = 0
    shapes = tokens.combine_hashes(
        tokens.hash_strings(shapes)[words.indices], is_repeat
    )

    namespaces = enumerate((unigrams, bigrams, shapes, hash_bigrams(shapes)))
    ngram_keys = np.concatenate(
        [pack_keys(text_ids, hashes, namespace) for namespace, hashes in namespaces]
    )
    ngram_keys, counts = np.unique(ngram_keys, return_counts=True)
    row_ids = np.arange(len(texts))
    length_buckets = np.log2(words.per_text + 1).astype(np.uint64)
    keys = np.concatenate(
        [
            ngram_keys,
            pack_keys(row_ids, length_buckets, 4),
            pack_keys(row_ids, length_buckets * 0, 5),
        ]
    )
    frequencies = counts / words.per_text[ngram_keys >> feature_bits]
    values = np.concatenate([np.sqrt(frequencies), np.ones(2 * len(texts))])

    order = np.argsort(keys, kind="stable")
    key_starts = tokens.run_starts(keys[order])
    keys = keys[order[key_starts]]
    return (
        keys >> feature_bits,
        keys & (1 << feature_bits) - 1,
        np.add.reduceat(values[order], key_starts),
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
