"""Tests for line-level MinHash banding: shingle coverage, recall and intermediate row counts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows_equal,
    make_df,
    get_output_row_counts,
    collect_rows,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from viewrank.llm import char_shingles
from viewrank.llm.banding import Banding
from viewrank.session import overridden

BANDING = Banding(bands=9, rows=4)
ANSI_CONFIG_KEY = "spark.sql.ansi.enabled"


def compute_band_buckets(spark, lines: list[str]):
    lines_df = make_df(spark, list(enumerate(lines)), "id int, line string")
    return char_shingles.band_buckets(lines_df, ["id"], 9, BANDING)


def test_shingles_are_batched_before_aggregation(spark):
    line = random_text(random.Random(1), 2000)
    [row_count] = get_output_row_counts(compute_band_buckets(spark, [line]), "Generate")
    assert row_count < len(line) / 20


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_blockwise_minhash_matches_per_shingle_minhash(spark, ansi):
    rng = random.Random(2)
    lines = [
        random_text(rng, 60)[:length] for length in range(1, 120)
    ] + EDGE_CASE_TEXTS[1:]
    shingles = {
        (line_id, line[start : start + 9].encode("utf-32-be"))
        for line_id, line in enumerate(lines)
        for start in range(max(len(line) - 8, 1))
    }
    shingle_hash = F.hash("shingle").cast("long")
    minhashes = [
        F.min(F.pmod(shingle_hash * multiplier + 2**31, 2**32) - 2**31).cast("int")
        for multiplier in char_shingles.minhash_multipliers(BANDING.hashes)
    ]
    buckets = [
        F.xxhash64(*minhashes[band :: BANDING.bands]) for band in range(BANDING.bands)
    ]
    shingles_by_line = make_df(spark, list(shingles), "id int, shingle binary").groupBy(
        "id"
    )
    with overridden(spark, {ANSI_CONFIG_KEY: ansi}):
        assert_rows_equal(
            compute_band_buckets(spark, lines),
            collect_rows(shingles_by_line.agg(F.array(buckets))),
        )
        assert spark.conf.get(ANSI_CONFIG_KEY) == ansi


@pytest.mark.parametrize("size", [5, 30, 200])
def test_band_collisions_are_independent_at_threshold(spark, size):
    rng = random.Random(size)
    num_pairs = 10_000
    # Truncating a fifth of a line's shingles gives a Jaccard similarity of exactly 0.8.
    full_lines = [
        "".join(map(chr, rng.sample(range(33, 600), size + 8)))
        for _ in range(num_pairs)
    ]
    rows = sorted(
        collect_rows(
            compute_band_buckets(
                spark, full_lines + [line[: -size // 5] for line in full_lines]
            )
        )
    )
    buckets = np.array([line_buckets for _, line_buckets in rows])
    collisions = buckets[:num_pairs] == buckets[num_pairs:]
    assert collisions.mean(axis=0) == pytest.approx(0.8**BANDING.rows, abs=0.02)
    assert collisions.any(axis=1).mean() == pytest.approx(
        BANDING.recall(0.8), abs=0.003
    )
