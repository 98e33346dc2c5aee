"""Tests for secret scanning. All keys, passwords and tokens here are fake test data."""

import random
from hashlib import sha256
from itertools import islice, permutations

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, append_parquet_file, make_df, collect_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    with_extra_columns,
)
from viewrank.llm import queries, randomness, secret_scan
from viewrank.llm.secret_scan import find_secrets

NAME_PARTS = "get set user name request handler factory service create table session state".split()


def random_token(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices("".join(randomness.ENCODINGS[encoding]), k=length))


def random_identifier(rng: random.Random) -> str:
    parts = rng.sample(NAME_PARTS, 6)
    styles = [
        "".join(map(str.title, parts)),
        "_".join(parts),
        "/".join(parts) + "/2024",
    ]
    return rng.choice(styles)


def make_paths(
    count: int, num_segments: int, lengths: range, prefix: str = ""
) -> list[str]:
    """Return distinct benign paths that use only base64 characters."""
    candidates = (
        prefix + "/".join(segments)
        for segments in permutations(NAME_PARTS, num_segments)
    )
    paths = list(islice((path for path in candidates if len(path) in lengths), count))
    assert len(set(paths)) == count and randomness.infer_encoding(paths[0]) == "base64"
    return paths


def random_base64_keys(rng: random.Random, count: int, length: int) -> list[str]:
    tokens = iter(lambda: random_token(rng, "base64", length), None)
    return list(
        islice((t for t in tokens if randomness.infer_encoding(t) == "base64"), count)
    )


def get_flagged_doc_ids(spark, texts: list[str]) -> set[int]:
    findings = collect_rows(find_secrets(make_docs_df(spark, texts)))
    return {
        doc_id
        for doc_id, spans in findings
        if any(kind == "random" for kind, _, _ in spans)
    }


def test_pattern_matches_are_sorted_by_code_point_offset(spark, at):
    hex_token = "0a" * 12
    access_key = "AKIA" + "A1" * 8
    cases = {
        f"\U0001f600 API_Key' : '{hex_token}'": "assign:2:38,hex:14:38",
        f"{access_key} {access_key[:-1]} {hex_token[1:]}": "access:0:20",
        "token=abc password=hunter22;Secret:123456": "assign:10:27,assign:28:41",
        "token=token=abcdef \u017fecret=abcdef": "assign:0:18",
        "token=token:abcdef": "",
        **dict.fromkeys(EDGE_CASE_TEXTS, ""),
    }
    append_parquet_file(at("documents.parquet"), list(enumerate(cases)), DOCS_SCHEMA)
    kinds = ("assign", "access", "hex")
    expected = [
        (doc_id, *map(spans.count, kinds), sha256(spans.encode()).hexdigest(), spans)
        for doc_id, spans in enumerate(cases.values())
    ]
    assert_rows_equal(queries.secret_spans(spark, at("")), expected)


def test_detects_random_tokens_with_low_false_discovery_rate(spark):
    rng = random.Random(7)
    token_specs = [
        (encoding, length)
        for encoding in randomness.ENCODINGS
        for length in (32, 44, 200)
    ]
    keys = [random_token(rng, *spec) for spec in token_specs for _ in range(20)]
    benign_tokens = [random_identifier(rng) for _ in range(1500)]
    benign_tokens += [
        "pneumonoultramicroscopicsilicovolcanoconiosis",
        "3141592653589793238462",
        "-" * 40,
    ]
    flagged_ids = get_flagged_doc_ids(
        spark, [f"see {token}." for token in keys + benign_tokens]
    )
    assert sum(doc_id < len(keys) for doc_id in flagged_ids) >= 0.85 * len(keys)
    assert sum(doc_id >= len(keys) for doc_id in flagged_ids) <= 0.05 * len(flagged_ids)


def test_threshold_for_short_keys_is_stricter_among_many_benign_tokens(spark):
    rng = random.Random(8)
    keys = [random_token(rng, "base62", 20) for _ in range(60)]
    baseline_ids = get_flagged_doc_ids(spark, keys)
    assert (
        get_flagged_doc_ids(
            spark, keys + [f"TheTestSettingsSet{n:04d}" for n in range(3000)]
        )
        < baseline_ids
    )


def test_duplicate_tokens_do_not_affect_threshold(spark):
    rng = random.Random(9)
    keys = random_base64_keys(rng, 20, 40) + [
        random_token(rng, "base62", 20) for _ in range(60)
    ]
    benign_tokens = [*make_paths(1, 6, range(32, 48)), "TheTestSettingsState"]
    baseline_ids = get_flagged_doc_ids(spark, keys + benign_tokens)
    assert baseline_ids >= set(range(20))
    assert get_flagged_doc_ids(spark, keys + benign_tokens * 3000) == baseline_ids


@pytest.mark.parametrize(
    ("length", "lengths", "prefix"),
    [(40, range(32, 48), ""), (160, range(128, 200), "static/assets/" * 8)],
    ids=["40 characters", "160 characters"],
)
def test_detects_rare_keys_among_many_benign_tokens(spark, length, lengths, prefix):
    keys = random_base64_keys(random.Random(10), 5, length)
    benign_paths = make_paths(100_000, 6, lengths, prefix)
    pages = [
        " ".join(benign_paths[i : i + 100]) for i in range(0, len(benign_paths), 100)
    ]
    assert get_flagged_doc_ids(spark, keys + pages) == set(range(len(keys)))


@pytest.mark.parametrize(
    ("encoding", "length"), [("hex", 20), ("base32", 64), ("base64", 40)]
)
def test_weighted_null_distribution_matches_unweighted_sampling(encoding, length):
    num_samples = 200_000
    samples = randomness.sample_null_identifiers(
        encoding, length, 0, np.zeros(num_samples), np.random.default_rng(1)
    )
    deviations = randomness.run_randomness_tests(samples, encoding).departure()
    null_distribution = randomness.estimate_null_distribution(encoding, length, 1999)
    for quantile in (0.5, 0.01, 0.001, 0.0002):
        assert null_distribution.p_value(
            np.quantile(deviations, quantile)
        ) == pytest.approx(quantile, rel=0.4)


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_p_values_decrease_with_key_length_until_significant_at_any_corpus_size(
    encoding,
):
    p_values = [
        secret_scan._p_value(encoding, length, 2.0)
        for length in (32, 64, 128, 256, 512)
    ]
    assert all(
        p_longer < p_shorter / 100
        for p_shorter, p_longer in zip(p_values, p_values[1:])
    )
    assert (
        secret_scan._p_value(encoding, 512, secret_scan._MAX_DEVIATION) < 0.05 / 2**63
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = make_df(
        spark, [(None, "passwd=abcdef"), (1, None), (1, None)], DOCS_SCHEMA
    )
    findings_df = find_secrets(with_extra_columns(docs_df, "spans", "findings"))
    assert_rows_equal(findings_df, [(None, (("assign", 0, 13),)), (1, ()), (1, ())])
    assert_rows_equal(find_secrets(make_df(spark, [], DOCS_SCHEMA)), [])


@pytest.mark.parametrize("encoding", randomness.ENCODINGS)
def test_statistics_are_standardized_for_random_tokens(encoding):
    alphabet = "".join(randomness.ENCODINGS[encoding])
    assert randomness.infer_encoding(alphabet) == encoding
    symbols = np.random.default_rng(0).integers(len(alphabet), size=(20_000, 40))
    for statistic in randomness.run_randomness_tests(symbols, encoding):
        assert (statistic.mean(), statistic.std()) == pytest.approx((0, 1), abs=0.06)


@pytest.mark.parametrize(
    ("token", "test"),
    [
        ("7a7aa77a" * 8, "chi_squared"),
        ("0918273645" * 4 + "afbecd" * 4, "runs"),
        ("0f1e2d3c4b5a6978" * 4, "serial_correlation"),
    ],
)
def test_each_statistic_detects_its_target_pattern(token, test):
    statistics = randomness.run_randomness_tests(
        randomness.encode_token(token, "hex"), "hex"
    )
    assert abs(getattr(statistics, test)[0]) > 5
