"""Small edge-case input tables: confusable IDs, window boundaries, ties, nulls, invalid UTF-8.

All IDs and payloads here, including the deliberately corrupted ones, are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.by_hand import DAY, HOUR, MINUTE
from tests.helpers import make_arrow_table
from viewrank.sources.inputs import INPUT_SCHEMAS, input_location

TICK = timedelta(microseconds=1)

# The last two sort one way in UTF-8 and the other way in UTF-16.
STORABLE_VIDEO_IDS = [
    *("", "a", "A", " a", "a ", "7", "null", "\u00e9", "e\u0301", 'say "hi"', "x::y"),
    *(
        "line\nbreak",
        "back\\slash",
        "\U0001f3ac" * 255,
        "v10",
        "v9",
        "\uff5e",
        "\U0001f3ac",
    ),
]
VIDEO_IDS = [*STORABLE_VIDEO_IDS, "v" * 256]
USER_IDS = [None, "", "u", "U", "u ", "w", "x", "y"]

# Covers times before and at the Unix epoch, both Newfoundland DST transitions and a week boundary.
HOURS = [
    datetime(1969, 12, 31, 22),
    datetime(1969, 12, 31, 23),
    datetime(1970, 1, 1),
    *(datetime(2024, 11, 3, 3) + n * HOUR for n in range(3)),
    *(datetime(2025, 3, day, 12) for day in (1, 2, 4, 7)),
    *(datetime(2025, 3, 9, hour) for hour in (2, 3, 5, 6, 15, 16, 20, 21, 23)),
    datetime(2025, 3, 10),
]

TIMESTAMP_STRINGS = [
    *("2025-03-09T02:30:00Z", "2025-03-09t02:30:00z", "2025-03-09T23:59:59.999999999Z"),
    *(
        "2025-03-10T05:29:59.5+05:30",
        "2025-03-09T10:00:00-23:59",
        "2025-03-09T10:00:00-00:00",
    ),
    *(
        "1969-12-31T22:59:59.9999999Z",
        "2024-02-29T00:00:00Z",
        "2025-03-09",
        "2025-02-30",
    ),
    *(
        "2025-02-29T00:00:00Z",
        "2025-03-09T24:00:00Z",
        "2025-03-09T10:00:60Z",
        "soon",
        "",
    ),
    *(
        "2025-03-09T10:00:00",
        "2025-03-09 10:00:00Z",
        "2025-03-09T10:00:00+24:00",
        "now",
    ),
    *(
        "2025-03-09T10:00:00+0200",
        "2025-03-09T10:00:00.Z",
        "2025-03-09T10:00:00Z\n",
        "1741500000",
    ),
]

EDGE_CASE_PAYLOADS = [
    *(
        "",
        " ",
        "null",
        " null x",
        "nullx",
        "nul",
        "true",
        "-",
        "-7",
        "1e",
        '"text"',
        '"cut',
        "{",
    ),
    *(
        "{}",
        " \n{} \t",
        "\ufeff{}",
        "\x0c{}",
        "[]",
        "[1,",
        '[{"a":1,"a":2}]',
        "NaN",
        "by hand",
    ),
    '[{"user_id":"u","video_id":"a","owner_id":"w"}]',
    '{"user_id":"u","video_id":"a","owner_id":"w"} and more',
    '{"user_id":"u","video_id":"a"}{"owner_id":"u"}',
    '{"user_id":"u","video_id":"a"},7]',
    '{"user_id":"u","video_id":"a"}]',
    '{"user_id":"u","video_id":"a",}',
    "{'user_id':'u','video_id':'a'}",
    '{user_id:"u"}',
    '{"user_id":"u" /* note */}',
    '{"user_id":"u","score":NaN}',
    '{"user_id":"u","score":01}',
    '{"user_id":"u","note":"\\q"}',
    '{"user_id":"u\tv"}',
    '{"user_id":"\\u0075","owner_id":"u","video_id":"\\ud83c\\udfac"}',
    '{"\\u0075ser_id":"u","video_id":"nul\\u0000byte","timestamp":0}',
    '{"user_id":"w","owner_id":"u","user_id":"u"}',
    '{"user_id":7,"user_id":"u","video_id":"a","video_id":null}',
    '{"user_id":{"b":1,"a":[true]},"video_id":["q", "r"],"owner_id":"u","timestamp":1741500000}',
    '{"USER_ID":"u","Video_Id":"a"}',
    '{"player":{"user_id":"u","video_id":"a","video_id":"b"},"owner_id":"w"}',
    '{"user_id":"7","owner_id":7,"video_id":7,"timestamp":-1}',
    '{"user_id":false,"owner_id":"w","video_id":4.5,"timestamp":"2025-03-09"}',
    '{"user_id":"u","video_id":1.0,"timestamp":1741500000.5}',
    '{"user_id":"u","video_id":"a","timestamp":9223372036854775807}',
    '{"user_id":"u","video_id":"a","timestamp":true}',
    '{"user_id":"u","video_id":"a","timestamp":null}',
    *(
        json.dumps({"user_id": "u", "video_id": "a", "timestamp": text})
        for text in TIMESTAMP_STRINGS
    ),
]
INVALID_UTF8_PAYLOADS = [
    b"\xff\xfe{}",
    b'{"user_id":"\xff","video_id":"a","owner_id":"w"}',
]

EXPORTED_TIMES = [
    *("2025-03-09T02:00:00.000Z", "2025-03-09 02:00:00", "2025-03-09T04:00:00+02:00"),
    *(
        "2025-03-08 22:30:00-03:30",
        "2025-03-09T02:00:00.0009Z",
        "2025-03-09T03:00:00.1239",
    ),
    *(
        "1969-12-31T23:59:59.9999Z",
        "2025-03-09T25:00:00Z",
        "2025-02-30 00:00:00",
        "2025-03-09",
    ),
    *(" 2025-03-09 02:00:00", "09/03/2025 05:00", "", None),
]
EXPORTED_COUNTS = [
    *(
        "7",
        "0012",
        " 12 views",
        "+6",
        "-3",
        "12.7",
        "12e3",
        "0" * 30 + "5",
        "-9223372036854775808",
    ),
    *("9223372036854775808", "- 3", "~7", "\u0663", "NaN", "", None),
]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, deterministically for a given seed."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        return (
            choice(HOURS)
            + choice([0, 0, 1, 29, 30, 59]) * MINUTE
            - choice([0, 0, 1]) * TICK
        )

    def random_arrival_time() -> datetime:
        return datetime(
            2025, 3, choice([8, 9, 11]), choice([0, 1, 23]), choice([0, 59])
        )

    def random_window() -> tuple[datetime, datetime]:
        start = choice(HOURS) + choice([timedelta(0)] * 8 + [30 * MINUTE, TICK])
        return start, start + choice([1] * 8 + [2]) * HOUR

    def random_event() -> tuple:
        viewed_at = choice([random_timestamp()] * 9 + [None])
        on_time_arrival = viewed_at and max(viewed_at, datetime(2025, 3, 7))
        arrived_at = (
            on_time_arrival
            if on_time_arrival and rng.random() < 0.8
            else random_arrival_time() + DAY
        )
        return (
            choice(USER_IDS),
            choice([None, *VIDEO_IDS]),
            choice(USER_IDS),
            viewed_at,
            arrived_at,
        )

    def make_payloads() -> list[str]:
        field_names = ("user_id", "video_id", "owner_id", "timestamp")
        views = [
            (*random_event()[:3], f"{random_timestamp().isoformat()}Z")
            for _ in range(200)
        ]
        return EDGE_CASE_PAYLOADS + [
            json.dumps(dict(zip(field_names, view))) for view in views + views[:20]
        ]

    def make_topic_records() -> list[tuple]:
        values = [
            None,
            *INVALID_UTF8_PAYLOADS,
            *(text.encode() for text in make_payloads()),
        ]
        keys = [None, b"", b"a"]
        return [
            (n % 3, n // 3, random_arrival_time(), choice(keys), value)
            for n, value in enumerate(values)
        ]

    def random_count() -> int:
        return choice([-40, 0, 1, 1, 2, 2, 3, 3, 50, 2**33])

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def random_window_count() -> tuple:
        return *random_window(), choice(VIDEO_IDS), random_count()

    def random_export_row() -> tuple:
        timestamps = choice([EXPORTED_TIMES, EXPORTED_TIMES[:7]])
        return (
            maybe_null(choice(VIDEO_IDS[:4])),
            choice(timestamps),
            choice(timestamps),
            choice(EXPORTED_COUNTS),
        )

    events = [random_event() for _ in range(700)]
    hourly_counts = {
        (*random_window(), choice(VIDEO_IDS)): random_count() for _ in range(450)
    }
    updates = [
        (
            choice([1, 2, 9]),
            *random_window(),
            maybe_null(choice(VIDEO_IDS)),
            random_count(),
        )
        for _ in range(500)
    ]
    board_keys = [
        f"hourly::{start:%FT%T}.000Z::{end:%FT%T}.000Z"
        for start, end, _ in hourly_counts
    ]
    board_keys += [
        "hourly::",
        "hourly::trial",
        "hourly:x",
        "Hourly::x",
        "old::hourly::x",
        "",
    ] * 20
    board_entries = {
        (choice(board_keys), choice(VIDEO_IDS)): random_count() for _ in range(400)
    }
    sketch_items = [None, *VIDEO_IDS * 10, *(f"tail {n}" for n in range(400))]
    periods = ["Minute", "Hour", "Hour", "Day", "AllTime"] * 3 + [
        "Week",
        "hour",
        "Day ",
        "",
        None,
    ]
    k_values = [None, -1, 0, 1, 2, 3, 4, 7, 8, 1500, 2**31 - 1]
    return {
        "view_events": events + events[:50] + [events[0]] * 30,
        "view_requests": [
            (n, random_arrival_time(), body)
            for n, body in enumerate([None, *make_payloads()])
        ],
        "video_views": make_topic_records(),
        "filtered_views": make_topic_records(),
        "hourly_views": [(*key, value) for key, value in hourly_counts.items()],
        "videos": [
            (video_id, choice([None, 0, 5, 5, -1, 2**40]))
            for video_id in STORABLE_VIDEO_IDS[2:] + ["z"]
        ],
        "hourly_updates": updates + updates[:30],
        "count_feed": [
            (n, *map(maybe_null, random_window_count())) for n in range(600)
        ],
        "hourly_export": [(n, *random_export_row()) for n in range(400)],
        "board_entries": [(*key, value) for key, value in board_entries.items()],
        "sketch_adds": [
            (choice(sketch_items), choice([None, None, 0, -3, 1, 9]))
            for _ in range(1500)
        ],
        "topk_calls": [
            (
                n,
                random_timestamp() + choice([0, 0, 1, 9]) * HOUR,
                choice(k_values),
                choice(periods),
            )
            for n in range(200)
        ],
    }


def write_input_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            input_location(str(folder), name),
        )
    return str(folder)
