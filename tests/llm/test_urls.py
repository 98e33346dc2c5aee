"""Tests for URL classification and its Bloom filter cascade. All hosts here are fake test data."""

import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, get_executed_plan, make_df
from tests.llm.corpus import with_extra_columns
from viewrank.llm import queries
from viewrank.llm.bloom_cascade import MAX_CASCADE_BYTES, build_cascades
from viewrank.llm.urls import classify_urls
from viewrank.sources.inputs import input_location

PAGES_SCHEMA = "page_id bigint, url string"


def keys(spark, *range_args: int):
    return spark.range(*range_args).select(
        "id", F.concat(F.lit("host"), "id").alias("key")
    )


def test_cascade_is_compact_and_exact_over_key_universe(spark):
    universe_df = keys(spark, 0, 60_000)
    [cascade] = build_cascades(universe_df, keys(spark, 0, 90_000, 7))
    assert len(cascade.levels) >= 4
    assert sum(len(level.bitmap) for level in cascade.levels) < 2 * 60_000 / 7
    assert universe_df.filter(
        cascade.contains(F.col("key")) != (F.col("id") % 7 == 0)
    ).isEmpty()


def test_oversized_blocklist_is_split_into_cascades_within_max_bytes(spark):
    universe_df = keys(spark, 0, 600)
    cascades = list(build_cascades(universe_df, keys(spark, 0, 600, 3), max_bytes=128))
    assert len(cascades) > 1
    assert all(
        sum(len(level.bitmap) for level in cascade.levels) <= 128
        for cascade in cascades
    )
    match_count = sum(
        cascade.contains(F.col("key")).cast("int") for cascade in cascades
    )
    assert universe_df.filter(
        match_count != (F.col("id") % 3 == 0).cast("int")
    ).isEmpty()


def test_rejects_max_bytes_too_small_for_one_key(spark):
    with pytest.raises(ValueError, match="at least"):
        list(build_cascades(keys(spark, 0, 100), keys(spark, 0, 50), max_bytes=10))


@pytest.mark.parametrize(
    "cascade_bytes", [MAX_CASCADE_BYTES, 80], ids=["one cascade", "several"]
)
def test_verdicts_are_independent_of_cascade_count(spark, cascade_bytes):
    pages_df = keys(spark, 0, 200).selectExpr(
        "id AS page_id", "'http://www.' || key AS url"
    )
    blocklist_df = keys(spark, 0, 200, 2).selectExpr("key AS domain")
    verdicts_df = classify_urls(
        pages_df, blocklist_df, cascade_bytes=cascade_bytes
    ).select("page_id", "verdict")
    assert_rows_equal(
        verdicts_df,
        [(page_id, "allow" if page_id % 2 else "block") for page_id in range(200)],
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    long_hostname = "a." * 50_000 + "bad.test"
    cases = {
        "http://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net#/": ("example.net", "", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://bad.example.org/fr/": ("bad.example.org", "/fr/", "org/fr/", "allow"),
        "https://www.bad.example.org/": ("www.bad.example.org", "/", None, "block"),
        "ftp://me@BAD.test.:21/a://b": ("me@bad.test.:21", "/a://b", None, "block"),
        "http://notbad.test/\n": ("notbad.test", "/\n", None, "allow"),
        "http://É.test": ("É.test", "", None, "allow"),
        f"http://{long_hostname}": (long_hostname, "", None, "block"),
        **dict.fromkeys([None, "", "bad.test/", "://"], ("", "", None, "allow")),
    }
    pages_df = make_df(spark, [(None, url) for url in cases] * 2, PAGES_SCHEMA)
    pages_df = with_extra_columns(pages_df, "host", "rule")
    blocklist_rows = [
        ("Bad.test",),
        ("bad.test",),
        ("bad.example.org",),
        ("unseen.test",),
        ("",),
        (None,),
    ]
    verdicts_df = classify_urls(
        pages_df, make_df(spark, blocklist_rows, "domain string"), queries.URL_RULES
    )
    assert_rows_equal(verdicts_df, [(None, *verdict) for verdict in cases.values()] * 2)


def test_handles_empty_inputs(spark):
    empty_blocklist_df = make_df(spark, [], "domain string")
    assert_rows_equal(
        classify_urls(make_df(spark, [], PAGES_SCHEMA), empty_blocklist_df), []
    )
    verdicts_df = classify_urls(
        make_df(spark, [(1, "x://a")], PAGES_SCHEMA), empty_blocklist_df
    )
    assert_rows_equal(verdicts_df, [(1, "a", "", None, "allow")])


def test_query_matches_reference_sql_without_join_or_shuffle(spark, sample):
    with duckdb.connect() as conn:
        conn.read_parquet(input_location(sample, "pages")).create_view("pages")
        expected = conn.sql(queries.URL_VERDICTS_SQL).fetchall()
    verdicts_df = queries.url_verdicts(spark, sample)
    assert (None, "block") in {row[-2:] for row in expected}
    assert_rows_equal(verdicts_df, expected)
    assert not re.search("Join|Exchange|Python", get_executed_plan(verdicts_df))
