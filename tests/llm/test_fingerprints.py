"""Tests that fingerprints give unbiased Jaccard estimates, even when most bins are empty."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, make_df, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    jaccard,
    random_text,
    word_grams,
)
from viewrank.llm.fingerprints import Fingerprinter, to_hex


@pytest.mark.parametrize(
    ("method", "spread"), [(Fingerprinter(), 0.05), (Fingerprinter(bits=1), 0.08)]
)
@pytest.mark.parametrize("length", [12, 600])
def test_similarity_estimates_are_unbiased(spark, method, spread, length):
    rng = random.Random(14)
    prefixes = [random_text(rng, length) for _ in range(150)]
    pairs = [
        [f"{prefix} {random_text(rng, rng.randint(1, length // 2))}" for _ in "ab"]
        for prefix in prefixes
    ]
    pairs_df = make_df(spark, pairs, "one string, other string")
    estimate_col = method.similarity(
        *(method.fingerprint(F.col(name)) for name in pairs_df.columns)
    )
    errors = [
        estimate - jaccard(word_grams(left), word_grams(right))
        for left, right, estimate in collect_rows(pairs_df.select("*", estimate_col))
    ]
    assert abs(np.mean(errors)) < 0.015
    assert np.std(errors) < spread


def test_fingerprint_normalizes_text_and_handles_edge_cases(spark):
    fingerprinter = Fingerprinter()
    fingerprint_col = to_hex(fingerprinter.fingerprint(F.col("text")))
    fingerprints = dict(
        collect_rows(
            make_docs_df(spark, [*EDGE_CASE_TEXTS, " ONE\n"]).select(
                "text", fingerprint_col
            )
        )
    )
    assert {len(hex_digits) for hex_digits in fingerprints.values()} == {
        fingerprinter.bins * fingerprinter.bits // 4
    }
    assert fingerprints[None] == fingerprints[""] == fingerprints[" \t\r\n\n"]
    assert fingerprints["one"] == fingerprints[" ONE\n"]
    assert len(set(fingerprints.values())) == len(fingerprints) - 3
    assert_rows_equal(make_df(spark, [], DOCS_SCHEMA).select(fingerprint_col), [])


@pytest.mark.parametrize(
    "parameters", [{"bins": 100}, {"bits": 3}, {"bins": 8}, {"shingle": 0}]
)
def test_rejects_invalid_parameters(parameters):
    with pytest.raises(ValueError):
        Fingerprinter(**parameters)
