"""Tests for the text operator helpers: deduplication by ID, prefix sums and union-find."""

import random

from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import DOCS_SCHEMA, find_component_roots, with_extra_columns
from viewrank.llm.components import find_roots
from viewrank.llm.frames import deduplicate_by_doc_id, with_prefix_sums


def test_deduplicate_drops_null_ids_and_keeps_max_text_per_id(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (3, None), (None, "d")]
    extra_cols = ("count", "row", "odd.name")
    docs = with_extra_columns(make_df(spark, rows, DOCS_SCHEMA), *extra_cols)
    assert_rows_equal(
        deduplicate_by_doc_id(docs),
        [(*row, *extra_cols) for row in [(1, "b"), (2, "c"), (3, None)]],
    )


def test_prefix_sums_continue_across_ranges_and_reset_per_group(spark):
    rows = [(group, n) for group in ("hot", None) for n in range(300 if group else 5)]
    prefix_sums_df = with_prefix_sums(
        make_df(spark, rows, "g string, n bigint"), ["n"], [F.col("n")], ["g"]
    )
    assert_rows_equal(
        prefix_sums_df, [(group, n, n * (n - 1) // 2) for group, n in rows]
    )


def test_union_find_handles_long_chains_stars_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(900, 999))]
    edges += [(rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(150)]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    degenerate_edges = [(700, 700), (701, None), (None, None), edges[0]]
    roots_df = find_roots(
        make_df(spark, edges + degenerate_edges, "a bigint, b bigint")
    )
    assert_rows_equal(
        roots_df, [(node, root) for node, root in expected.items() if node != root]
    )
