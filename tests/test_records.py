"""Tests for payload parsing: typical inputs, plus fuzzing against a strict reference parser."""

import json
import random

import pytest

from tests import awkward, by_hand
from tests.helpers import assert_rows_equal, make_df
from viewrank.operators.records import (
    validate_records,
    validate_requests,
    decode_views,
    extract_ids,
)

BODY_AND_VALUE_SCHEMA = "body string, msg_value binary"

# All payloads and corruptions in this file are synthetic.
VALID_PAYLOADS = [
    '{"user_id":"u","video_id":"v","owner_id":"w"}',
    '{"user_id":"u","video_id":"timestamp","owner_id":":"}',
    '{"user_id":"u","video_id":"v 1","owner_id":"","timestamp":"2025-03-09T02:30:00.25Z"}',
    '{"user_id":"","video_id":"v","owner_id":"w","timestamp":"2024-02-29T23:59:59+05:30"}',
    '{ "video_id": 12, "user_id": "\\u00e9\\n", "more": [true, null], "timestamp": 1741500000 }',
]
CORRUPTION_TOKENS = [
    *"\"\\{}[],: \t\n\x00\x7f'-.019TZtu/",
    "\u00e9",
    "\u2028",
    "",
    "null",
    '"user_id":"x",',
]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(11)

    def corrupt(text: str) -> str:
        pos = rng.randrange(len(text) + 1)
        return (
            text[:pos]
            + rng.choice(CORRUPTION_TOKENS)
            + text[pos + rng.choice([0, 1, 1, 3]) :]
        )

    corrupted = [corrupt(rng.choice(VALID_PAYLOADS)) for _ in range(12_000)]
    ids = dict.fromkeys(by_hand.ID_FIELDS, "a")
    timestamped = [
        json.dumps(ids | {"timestamp": t}, separators=(",", ":"))
        for t in awkward.TIMESTAMP_STRINGS
    ]
    return sorted(
        {*VALID_PAYLOADS, *timestamped, *corrupted, *map(corrupt, corrupted[:4000])}
    )


def test_request_and_record_validation_on_typical_payloads(spark):
    cases = [
        ('{"user_id":"u1","video_id":"v1","owner_id":"u2"}', None, None),
        ('{"user_id":"u1","video_id":"v1","owner_id":"u1"}', None, "own_view"),
        ('{"user_id":"U1","video_id":"v1","owner_id":"u1"}', None, None),
        ('{"user_id":"u1","video_id":"v1"}', None, None),
        ('{"user_id":null,"video_id":"v1","owner_id":"u2"}', None, None),
        ('{"video_id":"v1"}', None, "no_ids"),
        ('{"user_id":"u1","owner_id":"u2","extra":1}', None, None),
        ('{"user_id":"u1"} and more', None, "unreadable"),
        ('{"user_id":7,"video_id":"v1","owner_id":"u2"}', "bad_id", None),
        ('{"user_id":"u1","timestamp":"2024-01-01"}', "bad_timestamp", None),
        ("[]", "not_object", "unreadable"),
        ("{bad", "malformed", "unreadable"),
    ]
    df = make_df(
        spark, [(text, text.encode()) for text, *_ in cases], BODY_AND_VALUE_SCHEMA
    )
    assert_rows_equal(
        validate_requests(df).select("body", "reason"), [row[:2] for row in cases]
    )
    assert_rows_equal(
        validate_records(df).select("body", "reason"), [row[::2] for row in cases]
    )


def test_request_validation_matches_reference_parser(spark, texts):
    validated_df = validate_requests(
        make_df(spark, [(text,) for text in texts], "body string")
    )
    expected = [(text, *by_hand.validate_request(text)) for text in texts]
    assert_rows_equal(
        validated_df.select("body", "reason"), [row[:2] for row in expected]
    )
    accepted = [(text, *ids) for text, reason, ids in expected if reason is None]
    assert_rows_equal(validated_df.filter("reason IS NULL").drop("reason"), accepted)


def test_record_ids_and_timestamps_match_reference_parser(spark, texts):
    payloads = {
        text.encode(): by_hand.parse_record_object(text.encode()) for text in texts
    }
    records_df = make_df(spark, [(value,) for value in payloads], "msg_value binary")
    assert_rows_equal(
        extract_ids(records_df),
        [
            (value, *by_hand.extract_string_ids(payload), payload is not None)
            for value, payload in payloads.items()
        ],
    )
    assert_rows_equal(
        decode_views(records_df, ["video_id"]),
        [
            (
                value,
                by_hand.get_field_text(payload, "video_id"),
                by_hand.parse_view_time(payload),
            )
            for value, payload in payloads.items()
        ],
    )


def test_numeric_ids_preserve_original_text(spark):
    numbers = [
        "1.50",
        "1e3",
        "1e999",
        "-0",
        "12345678901234567890.5",
        "12345678901234567891.5",
    ]
    template = '{{"note": "1 \\" 2", "more": {{"video_id": 3}}, "video_id": {}, "user_id": [4]}}'
    records_df = make_df(
        spark,
        [(template.format(number).encode(),) for number in numbers],
        "msg_value binary",
    )
    decoded_df = decode_views(records_df).select("video_id", "user_id")
    assert_rows_equal(decoded_df, [(number, "[4]") for number in numbers])


@pytest.mark.parametrize(
    ("member", "within_limits"),
    [
        ("1" * 1000, True),
        ("1" * 1001, False),
        *(("[" * n + "]" * n, n < 999) for n in (998, 1000)),
    ],
    ids=["1000 digits", "1001 digits", "999 levels", "1001 levels"],
)
def test_payloads_exceeding_parser_limits_are_rejected_with_reason(
    spark, member, within_limits
):
    body = f'{{"user_id": "u", "other": {member}}}'
    payload_df = make_df(spark, [(body, body.encode())], BODY_AND_VALUE_SCHEMA)
    assert validate_requests(payload_df).first().reason == (
        None if within_limits else "malformed"
    )
    assert validate_records(payload_df).first().reason == (
        None if within_limits else "unreadable"
    )
