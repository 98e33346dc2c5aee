"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import pytest

from tests.helpers import assert_rows_equal, make_df, collect_rows
from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    replace_random_words,
    word_grams,
)
from viewrank.llm.banding import Banding, choose_banding
from viewrank.llm.jaccard_join import JaccardJoin
from viewrank.operators import joins


def make_near_duplicate_texts() -> list[str | None]:
    rng = random.Random(4)
    texts = [random_text(rng, 150)]
    for _ in range(20):
        texts.append(replace_random_words(rng, texts[-1], 2))
    base_text = random_text(rng, 200)
    texts += [base_text, base_text.upper(), base_text.replace(" ", "\n")] * 4
    texts += [
        replace_random_words(rng, base_text, rng.randint(1, 6)) for _ in range(60)
    ]
    # The first two texts share four of five n-grams, which is exactly the similarity threshold.
    texts += ["a b c d e f g h", "a b c d e f g h i", "ONE"]
    texts += [random_text(rng, 30) for _ in range(20)] + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    return texts


TEXTS = make_near_duplicate_texts()
NGRAM_SETS = dict(enumerate(map(word_grams, TEXTS)))
SIMILAR_PAIRS = corpus.find_similar_pairs(NGRAM_SETS, 0.8)


@pytest.mark.parametrize(
    ("block_grams", "broadcast_rows"),
    [(1_000_000, joins.MAX_BROADCAST_ROWS), (8_000, -1)],
    ids=["one block", "many blocks, no broadcast"],
)
def test_classes_and_link_counts_match_brute_force(
    spark, monkeypatch, block_grams, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    roots = corpus.find_component_roots(NGRAM_SETS, SIMILAR_PAIRS)
    degrees = Counter(sum(SIMILAR_PAIRS, ()))
    classes_df = JaccardJoin(block_grams=block_grams).classes(
        make_docs_df(spark, TEXTS)
    )
    assert_rows_equal(
        classes_df, [(doc_id, roots[doc_id], degrees[doc_id]) for doc_id in NGRAM_SETS]
    )


def test_representative_pairs_cover_all_similar_pairs(spark):
    pairs_df, membership_df = JaccardJoin(block_grams=20_000).pairs(
        make_docs_df(spark, TEXTS)
    )
    representatives = {
        doc_id: rep_id for doc_id, rep_id, _ in collect_rows(membership_df)
    }
    assert all(
        NGRAM_SETS[doc_id] == NGRAM_SETS[rep_id]
        for doc_id, rep_id in representatives.items()
    )
    expected_pairs = [
        (a, b)
        for a, b in SIMILAR_PAIRS
        if representatives[a] == a and representatives[b] == b
    ]
    assert_rows_equal(
        pairs_df,
        [
            (a, b, corpus.jaccard(NGRAM_SETS[a], NGRAM_SETS[b]))
            for a, b in expected_pairs
        ],
    )


def test_keeps_one_row_per_class_and_preserves_columns(spark):
    rows = [
        (3, "copy"),
        (2, "Copy"),
        (2, "Copy"),
        (5, None),
        (6, ""),
        (None, "unnamed"),
    ]
    extra_cols = ("class_id", "digest", "block")
    docs_df = corpus.with_extra_columns(make_df(spark, rows, DOCS_SCHEMA), *extra_cols)
    assert_rows_equal(
        JaccardJoin().keep_one_per_class(docs_df),
        [(2, "Copy", *extra_cols), (5, None, *extra_cols)],
    )


def test_empty_input_returns_no_classes(spark):
    assert_rows_equal(JaccardJoin().classes(make_df(spark, [], DOCS_SCHEMA)), [])


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.5, 0.9), (0.8, 0.9999), (0.95, 0.99)]
)
def test_banding_meets_target_recall_with_fewest_bands(threshold, recall):
    banding = choose_banding(threshold, recall, 192)
    assert banding.hashes <= 192
    assert Banding(banding.bands - 1, banding.rows).recall(threshold) < recall
    assert banding.recall(threshold) >= recall


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="needs"):
        choose_banding(0.01, 0.999, 100)
