"""Tests for line deduplication against a brute-force all-pairs comparison."""

import random

import pytest

from tests.helpers import assert_rows_equal, get_executed_plan, make_df, collect_rows
from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    replace_random_words,
)
from viewrank.llm.lines import LineDeduplicator
from viewrank.operators import joins


def shingles(line: str) -> set[str]:
    return {line[i : i + 9] for i in range(max(len(line) - 9, 0) + 1)}


def deduplicate_brute_force(texts: list[str | None]) -> list[tuple]:
    lines = {
        (doc_id, line_number): line
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate((text or "").split("\n"))
    }
    trimmed = {line_id: line.strip(" \t\v\f\r") for line_id, line in lines.items()}
    shingle_sets = {
        line_id: shingles(line) for line_id, line in trimmed.items() if line
    }
    roots = corpus.find_component_roots(
        shingle_sets, corpus.find_similar_pairs(shingle_sets, 0.8)
    )
    cleaned = []
    for doc_id, text in enumerate(texts):
        doc_line_ids = [line_id for line_id in lines if line_id[0] == doc_id]
        retained_lines = [
            lines[line_id]
            for line_id in doc_line_ids
            if roots.get(line_id, line_id) == line_id
        ]
        cleaned.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(doc_line_ids) - len(retained_lines),
            )
        )
    return cleaned


@pytest.mark.parametrize(
    ("tile_lines", "broadcast_rows"),
    [(LineDeduplicator.tile_lines, joins.MAX_BROADCAST_ROWS), (3, -1)],
    ids=["one tile", "many tiles, no broadcast"],
)
def test_keeps_one_line_per_connected_component(
    spark, monkeypatch, tile_lines, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(2)
    # Build a near-duplicate chain with dissimilar endpoints, plus variants above and below the threshold.
    lines = [random_text(rng, 50)]
    for _ in range(25):
        lines.append(replace_random_words(rng, lines[-1], 1))
    base_line = random_text(rng, 60)
    lines += [base_line] * 3 + [
        replace_random_words(rng, base_line, rng.choice([1, 1, 5, 6]))
        for _ in range(40)
    ]
    lines += [random_text(rng, 12) for _ in range(40)] + [
        "Home",
        " Home\r",
        "home",
        "",
        "",
    ] * 8
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)
    ] + EDGE_CASE_TEXTS * 2

    cleaned_df = LineDeduplicator(tile_lines=tile_lines).clean(
        make_docs_df(spark, texts)
    )
    assert_rows_equal(cleaned_df, deduplicate_brute_force(texts))
    assert "Python" not in get_executed_plan(cleaned_df)


def test_detects_pairs_just_above_threshold_without_false_positives(spark):
    rng = random.Random(3)
    originals = [random_text(rng, 40) for _ in range(1200)]
    pairs = [(line, replace_random_words(rng, line, 2)) for line in originals]
    similarities = [
        corpus.jaccard(shingles(left), shingles(right)) for left, right in pairs
    ]
    cleaned_df = LineDeduplicator().clean(
        make_docs_df(spark, ["\n".join(pair) for pair in pairs])
    )
    detected_ids = {
        doc_id for doc_id, _, lines_removed in collect_rows(cleaned_df) if lines_removed
    }
    near_threshold_ids = {
        doc_id
        for doc_id, similarity in enumerate(similarities)
        if 0.8 <= similarity < 0.83
    }
    assert len(near_threshold_ids) > 150
    assert len(detected_ids & near_threshold_ids) >= 0.98 * len(near_threshold_ids)
    assert min(similarities[doc_id] for doc_id in detected_ids) >= 0.8


def test_recall_does_not_degrade_for_short_lines(spark):
    rng = random.Random(4)
    lengths, lines_per_length = range(12, 41), 300
    lines = [
        random_text(rng, 20)[: length - 1] + "s"
        for length in lengths
        for _ in range(lines_per_length)
    ]
    assert all(
        corpus.jaccard(shingles(line), shingles(f"{line}.")) >= 0.8 for line in lines
    )
    cleaned_df = LineDeduplicator().clean(
        make_docs_df(spark, [f"{line}\n{line}." for line in lines])
    )
    missed_lengths = [
        len(lines[doc_id])
        for doc_id, _, lines_removed in collect_rows(cleaned_df)
        if not lines_removed
    ]
    assert len(missed_lengths) <= 0.002 * len(lines)
    assert max(map(missed_lengths.count, lengths)) <= 0.03 * lines_per_length


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark):
    rows = [(2, "same\nown"), (2, "same\nown"), (1, "same"), (None, "unnamed")]
    extra_cols = ("line", "node", "lines_removed_at", "Raw")
    docs_df = corpus.with_extra_columns(
        make_df(spark, rows, DOCS_SCHEMA), *extra_cols, "lines_removed"
    )
    assert_rows_equal(
        LineDeduplicator().clean(docs_df),
        [(1, "same", *extra_cols, 0), (2, "own", *extra_cols, 1)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(LineDeduplicator().clean(make_df(spark, [], DOCS_SCHEMA)), [])
