"""Tests for source mixing: targets match iterative redistribution and order follows schedules."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, append_parquet_file, make_df, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_extra_columns, words
from viewrank.llm import curriculum, queries

SOURCED_DOCS_SCHEMA = "doc_id bigint, source string, text string"


def compute_expected_targets(sizes: dict, weights: dict) -> dict:
    capped_targets: dict = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if scale * uncapped_weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def test_source_mix_approximates_capped_targets_and_is_deterministic(spark, at):
    rng = random.Random(13)
    doc_counts = {"B": 600, "a": 3, "b": 60, "é": 200, None: 90}
    texts = [
        (source, "w " * rng.randint(1, 40))
        for source, n in doc_counts.items()
        for _ in range(n)
    ]
    texts += [("empty", None), *(("B", text) for text in EDGE_CASE_TEXTS[:5])]
    append_parquet_file(
        at("documents.parquet"),
        [(doc_id, *row) for doc_id, row in enumerate(texts)],
        SOURCED_DOCS_SCHEMA,
    )
    sizes = Counter()
    for source, text in texts:
        sizes[source] += len(words(text))
    targets = compute_expected_targets(
        sizes, dict(zip(["B", "a", "b", "empty", "é", None], [1, 2, 3] * 2))
    )

    mix_rows = collect_rows(queries.source_mix(spark, at("")))
    sampled_by_source = Counter()
    assert len(mix_rows) == len(texts)
    for doc_id, size, source_size, target, sampled_words, _ in mix_rows:
        source, text = texts[doc_id]
        assert (size, source_size) == (len(words(text)), sizes[source])
        assert target == pytest.approx(targets[source])
        assert sampled_words in (0, size, 2 * size, 3 * size)
        sampled_by_source[source] += sampled_words
    assert all(
        abs(sampled_by_source[source] - target) <= 20
        for source, target in targets.items()
    )
    assert sampled_by_source["b"] == 3 * sizes["b"]
    assert_rows_equal(queries.source_mix(spark, at("")), mix_rows)


def test_source_sampling_rates_follow_schedules(spark):
    knots_by_source = {"a": (3, 0), "b": (0, 0, 4), "c": (1,)}
    rows = [(doc_id, "abc"[doc_id % 3], "two words") for doc_id in range(900)]
    rows += [(0, "a", ""), (None, "a", "x")]
    docs = with_extra_columns(
        make_df(spark, rows, SOURCED_DOCS_SCHEMA), "size", "position"
    )
    sizes = curriculum.compute_doc_sizes(docs)
    schedules = curriculum.assign_schedules_round_robin(
        sizes, [*knots_by_source.values()]
    )
    targets = curriculum.compute_source_targets(sizes, schedules)
    ordered_df = curriculum.arrange_documents(
        docs, curriculum.plan_curriculum(sizes, targets)
    )
    ordered_rows = collect_rows(
        ordered_df.select("position", "source", "progress", "size")
    )

    assert [row[0] for row in ordered_rows] == list(range(1, len(ordered_rows) + 1))
    assert {row[-1] for row in ordered_rows} == {"size"}
    for cutoff in (0.2, 0.5, 0.8, 1.0):
        cumulative_counts = Counter(
            source for _, source, progress, _ in ordered_rows if progress <= cutoff
        )
        grid = np.linspace(0, cutoff, 2001)
        for source, knots in knots_by_source.items():
            area = np.trapezoid(
                np.interp(grid, np.linspace(0, 1, len(knots)), knots), grid
            )
            assert cumulative_counts[source] == pytest.approx(900 * area / 3.5, abs=1)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, None, "echo " * 20_000)], [(1, 20_000, 20_000, 20_000.0, 20_000, 1)]),
    ],
    ids=["no document", "one long document"],
)
def test_source_mix_handles_empty_and_single_document_input(spark, at, rows, expected):
    append_parquet_file(at("documents.parquet"), rows, SOURCED_DOCS_SCHEMA)
    assert_rows_equal(queries.source_mix(spark, at("")), expected)
