"""Tests for the quality classifier: weight updates, held-out accuracy and edge cases."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, make_df, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    with_extra_columns,
)
from viewrank.llm import queries
from viewrank.llm.quality import QualityTrainer, hashed_features

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_labelled_texts(count: int) -> tuple[list[str], list[tuple]]:
    """Return synthetic texts and labels, alternating corrupted (label 0) and clean (label 1) text."""
    rng = random.Random(6)
    corruptions = [
        lambda text: text.replace(" ", " | "),
        lambda text: f"{text.split()[0]} " * 40,
    ]
    texts = [
        (str if n % 2 else rng.choice(corruptions))(random_text(rng, 40))
        for n in range(count)
    ]
    return texts, [(n, n % 2) for n in range(count)]


def test_single_shard_matches_reference_ftrl_updates(spark):
    texts, labels = make_labelled_texts(30)
    trainer = QualityTrainer(feature_bits=8, passes=2)
    docs_df = make_docs_df(spark, texts)
    training_order = [
        doc_id for doc_id, _ in collect_rows(docs_df.orderBy(F.xxhash64("doc_id")))
    ]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i: int) -> float:
        if abs(z[i]) <= trainer.l1:
            return 0.0
        inverse_rate = (trainer.beta + math.sqrt(n[i])) / trainer.alpha
        return (math.copysign(trainer.l1, z[i]) - z[i]) / (inverse_rate + trainer.l2)

    for doc_id in training_order * trainer.passes:
        features = dict(zip(*hashed_features(pa.array([texts[doc_id]]), 8)[1:]))
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x for i, x in features.items())))
            - doc_id % 2
        )
        for i, x in features.items():
            sigma = (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / trainer.alpha
            z[i] += error * x - sigma * compute_weight(i)
            n[i] += (error * x) ** 2

    model = trainer.fit(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    assert model.weights == pytest.approx(
        [compute_weight(i) for i in range(256)], abs=1e-9
    )
    assert 0 < np.count_nonzero(model.weights) < 256


def test_shard_averaged_model_generalizes_and_handles_edge_case_rows(spark):
    texts, labels = make_labelled_texts(300)
    edge_case_labels = [(None, 1), (1, None), (9999, 0), labels[0]]
    docs_df = with_extra_columns(
        make_docs_df(spark, texts + EDGE_CASE_TEXTS), "label", "turn", "quality"
    )
    trainer = QualityTrainer(max_examples=180, examples_per_shard=50)
    model = trainer.fit(
        docs_df, make_df(spark, labels[:200] + edge_case_labels, LABELS_SCHEMA)
    )
    scores = dict(collect_rows(docs_df.select("doc_id", model.score(F.col("text")))))
    assert [(doc_id, round(scores[doc_id])) for doc_id in range(200, 300)] == labels[
        200:
    ]
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[300] == scores[301]


def test_scores_are_one_half_without_training_examples(spark):
    model = QualityTrainer(passes=1).fit(
        make_df(spark, [], DOCS_SCHEMA), make_df(spark, [], LABELS_SCHEMA)
    )
    assert_rows_equal(
        make_docs_df(spark, ["a", None]).select(model.score(F.col("text"))),
        [(0.5,)] * 2,
    )
    assert_rows_equal(
        make_df(spark, [], DOCS_SCHEMA).select(model.score(F.col("text"))), []
    )


def test_predicts_held_out_labels_for_both_classes(spark, sample):
    labels_df = queries.read_corpus_table(spark, sample, "labels")
    held_out_df = (
        queries.quality_scores(spark, sample)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        collect_rows(held_out_df.groupBy("quality").agg(F.avg("predicted")))
    )
    assert positive_rate_by_label[1] >= 0.98
    assert positive_rate_by_label[0] <= 0.1
