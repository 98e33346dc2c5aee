"""Tests that q-gram filtering with banded alignment matches full alignment of every window."""

import random

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, make_df, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    with_extra_columns,
)
from viewrank.llm.decontamination import Decontaminator

ITEMS_SCHEMA = "item_id bigint, text string"


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in pattern:
        candidate_costs = np.minimum(
            costs + 1, np.r_[costs[0] + 1, costs[:-1] + (chars != char)]
        )
        costs = np.minimum.accumulate(candidate_costs - positions) + positions
    return costs.min()


def add_typos(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random character deletions, substitutions or insertions to ``text``."""
    for _ in range(num_edits):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "c", "d" + text[index]]) + text[index + 1 :]
        )
    return text


@pytest.mark.parametrize(("block_chars", "hits"), [(10_000, 250_000), (120, 40)])
def test_matches_brute_force_on_small_alphabet(spark, block_chars, hits):
    rng = random.Random(9)

    def random_string(length: int) -> str:
        return "".join(rng.choices("abcd", k=length))

    items = [random_string(length) for length in (9, 12, 17, 24, 25, 40, 60)] + [
        "ab" * 20
    ]
    texts = [
        random_string(rng.randint(0, 30))
        + add_typos(rng, item[offset:], edits)
        + random_string(rng.randint(0, 9))
        for item in items
        for offset in (0, 2)
        for edits in range(7)
    ]
    expected = []
    for item_id, item in enumerate(items[1:], 1):
        width = min(len(item), 24)
        windows = {
            item[start : start + width] for start in range(len(item) - width + 1)
        }
        min_distances = (
            min(substring_edit_distance(window, text) for window in windows)
            for text in texts
        )
        expected += [
            (doc_id, item_id, edits)
            for doc_id, edits in enumerate(min_distances)
            if edits <= width // 8
        ]

    batch_options = {"block_chars": block_chars, "hits_at_once": hits}
    decontaminator = Decontaminator(
        window=24, edits=3, q=4, min_chars=10, **batch_options
    )
    leaks_df = decontaminator.with_leaks(
        make_docs_df(spark, texts), make_df(spark, list(enumerate(items)), ITEMS_SCHEMA)
    )
    assert 30 < len(expected) < len(texts)
    assert_rows_equal(
        leaks_df.selectExpr("doc_id", "inline(leaks)").drop("start", "end"), expected
    )


def test_case_and_punctuation_are_ignored_and_spans_count_code_points(spark):
    rng = random.Random(10)
    item = "Große Straße " * 4 + random_text(rng, 15)
    uppercase_item = item.upper().replace(" ", "!!\n")
    midpoint = len(item) // 2
    texts = [
        f"\U0001f600 ... {item}",
        f"{random_text(rng, 9000)} {uppercase_item}",
        item[midpoint - 40 : midpoint],
    ]
    texts += [item[midpoint : midpoint + 40], *EDGE_CASE_TEXTS]
    items = [(1, f" {item}.")] * 2 + [
        (2, None),
        (3, ""),
        (4, "?!"),
        (None, "echo " * 30),
    ]
    docs = make_df(spark, list(enumerate(texts)), DOCS_SCHEMA).coalesce(1)
    leaks_df = Decontaminator().with_leaks(docs, make_df(spark, items, ITEMS_SCHEMA))
    leaks_by_doc = dict(collect_rows(leaks_df.drop("text")))
    assert leaks_by_doc.pop(0) == ((1, 6, 6 + len(item), 0),)
    assert leaks_by_doc.pop(1) == (
        (1, texts[1].index(uppercase_item), len(texts[1]), 0),
    )
    assert [leak[0] for leak in leaks_by_doc.pop(texts.index("echo " * 20_000))] == [
        None
    ]
    assert not any(leaks_by_doc.values())


def test_preserves_uncontaminated_rows_and_extra_columns(spark):
    item = random_text(random.Random(11), 20)
    rows = [(1, item), (2, "clean"), (2, "clean"), (None, None)]
    docs = with_extra_columns(make_df(spark, rows, DOCS_SCHEMA), "leaks", "item_id")
    all_rows = [(*row, "leaks", "item_id") for row in rows]
    benchmark_df = make_df(spark, [(1, item)], ITEMS_SCHEMA)
    decontaminator = Decontaminator()
    assert_rows_equal(decontaminator.drop_leaking(docs, benchmark_df), all_rows[1:])
    assert_rows_equal(
        decontaminator.drop_leaking(docs, make_df(spark, [], ITEMS_SCHEMA)), all_rows
    )
    assert_rows_equal(
        decontaminator.drop_leaking(make_df(spark, [], DOCS_SCHEMA), benchmark_df), []
    )


def test_rejects_parameters_with_vacuous_qgram_bound():
    with pytest.raises(ValueError):
        Decontaminator(window=50, edits=4, q=11)
