"""Tests that check queries on small inputs against hand-computed results, independent of SQL."""

from collections import Counter
from datetime import date
from hashlib import md5

import pytest

from tests import awkward, by_hand
from tests.by_hand import DAY, HOUR, MINUTE
from tests.helpers import assert_rows_equal, read_input_rows, make_timestamp
from viewrank.plans.catalog import all_queries


def at(time_of_day: str):
    return make_timestamp(time_of_day, "2025-03-09")


def hour(offset: int) -> tuple:
    return at("00:00") + offset * HOUR, at("01:00") + offset * HOUR


def make_board_key(start: str, end: str) -> tuple:
    return (f"hourly::2025-03-{start}:00.000Z::2025-03-{end}:00.000Z",)


TABLES = {
    "view_events": [
        ("u", "a", "o", at("05:29"), at("05:40")),
        ("u", "a", "o", at("05:29"), at("05:40")),
        ("u", "a", "o", at("05:30"), at("07:00")),
        ("u", None, "o", at("07:10"), at("07:05")),
        ("u", "a", None, None, at("07:59")),
        ("o", "a", "o", at("05:00"), at("05:00")),
    ],
    "hourly_views": [
        (*hour(15), "a", 100),
        *((*hour(16), video, count) for video, count in zip("abcd", (5, 3, 2, 2))),
        (*hour(20), "a", 0),
        (at("16:30"), at("17:30"), "e", 7),
        (*hour(24), "b", 200),
    ],
    "videos": [("a", 105), ("b", 300), ("c", 1), ("d", None), ("f", 4)],
    "count_feed": [
        (3, *hour(5), "a", 4),
        (2, *hour(5), "a", -4),
        (1, *hour(5), "a", None),
        (4, at("05:00"), at("07:00"), "a", 1),
    ],
    "hourly_export": [
        (1, "a", "2025-03-09T07:00:00+02:00", "2025-03-09 06:00:00", " 12.7 views"),
        (2, "a", "2025-02-30 05:00:00", "2025-03-09T06:00:00.000Z", "-003"),
        (3, None, None, "soon", "9" * 20),
    ],
    "board_entries": [
        *(("hourly::x", video, score) for video, score in zip("abcd", (1, 1, 9, -2))),
        ("Hourly::x", "a", 1),
    ],
    "sketch_adds": [("a", None), ("a", 5), ("", -2), (None, 9)],
    "topk_calls": [
        (1, at("05:00"), 1, "Hour"),
        (2, at("05:00"), 0, "hour"),
        (3, at("05:00"), None, "Day"),
        (4, at("05:00"), 3, "Week"),
    ],
}


def sketch_cells() -> list[tuple]:
    cells = Counter()
    for row in range(5):
        for item, weight in {"a": 6, "": -2}.items():
            cells[
                row, int(md5(f"42:{row}:{item}".encode()).hexdigest()[:15], 16) % 100
            ] += weight
    return [
        (row, bucket, cells[row, bucket]) for row in range(5) for bucket in range(100)
    ]


EXPECTED = {
    "batch_deltas": [
        (at("05:00"), "a", 2, 2),
        (at("07:00"), "a", 2, 4),
        (at("07:00"), "", 1, 1),
    ],
    # DST starts in St John's at 05:30 UTC on this day: local time jumps from 02:00 to 03:00.
    "local_hour_counts": [
        (at("04:30"), at("05:30"), "2025-03-09 01:00", "a", 2),
        (at("05:30"), at("06:30"), "2025-03-09 03:00", "a", 1),
        (at("06:30"), at("07:30"), "2025-03-09 04:00", "", 1),
    ],
    "lateness_profile": [(0, 3, 0.75), (2, 1, 1.0)],
    "trailing_hours_totals": [
        (at("16:00"), at("21:00"), *row)
        for row in [("a", 5, 2), ("b", 3, 1), ("c", 2, 1), ("d", 2, 1)]
    ],
    "window_weighted_sums": [
        (*hour(5), "2025-03-09T05:00:00.000Z-2025-03-09T06:00:00.000Z", "a", 0, 2),
        (
            at("05:00"),
            at("07:00"),
            "2025-03-09T05:00:00.000Z-2025-03-09T07:00:00.000Z",
            "a",
            1,
            4,
        ),
    ],
    "coerce_hourly_export": [
        (1, "a", *hour(5), 12, True),
        (2, "a", None, at("06:00"), -3, False),
        (3, None, None, None, None, False),
    ],
    "read_stored_boards": [("hourly::x", 4, ("c", "b", "a"))],
    "distinct_boards": [
        make_board_key("09T15:00", "09T16:00"),
        make_board_key("09T16:00", "09T17:00"),
        make_board_key("09T16:30", "09T17:30"),
        make_board_key("09T20:00", "09T21:00"),
        make_board_key("10T00:00", "10T01:00"),
    ],
    "leader_changes": [
        (at("15:00"), "a", 1, None),
        (at("16:00"), "a", 1, 1),
        (at("16:00"), "b", 2, None),
        (at("16:00"), "d", 3, None),
        (at("20:00"), "a", 1, None),
        (at("00:00") + DAY, "b", 1, None),
    ],
    "leader_streaks": [
        ("a", at("15:00"), at("17:00"), 2, 105),
        ("a", *hour(20), 1, 0),
        ("b", *hour(16), 1, 3),
        ("b", *hour(24), 1, 200),
        ("c", *hour(16), 1, 2),
        ("d", *hour(16), 1, 2),
    ],
    "all_time_leaders_by_day": [
        *(
            (date(2025, 3, 9), *row)
            for row in zip(range(1, 6), "aebdc", (105, 7, 3, 2, 2))
        ),
        *(
            (date(2025, 3, 10), *row)
            for row in zip(range(1, 6), "baedc", (203, 105, 7, 2, 2))
        ),
    ],
    "reconcile_totals": [
        ("b", 300, 203, 97, "total_ahead"),
        ("c", 1, 2, -1, "total_behind"),
        ("d", None, 2, None, "no_total"),
        ("e", None, 7, None, "no_total"),
        ("f", 4, None, None, "no_hours"),
    ],
    "sketch_cells": sketch_cells(),
    "refused_topk_calls": [
        (2, 0, "hour", "bad_k"),
        (3, None, "Day", "bad_k"),
        (4, 3, "Week", "bad_period"),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(spark, tmp_path, name):
    assert_rows_equal(
        all_queries()[name](spark, awkward.write_input_tables(tmp_path, TABLES)),
        EXPECTED[name],
    )


def test_top_videos_as_of_counts_views_within_each_window(spark, inputs):
    events = read_input_rows(inputs, "view_events")
    normalized = (
        (*(id_value or "" for id_value in event[:3]), event[3]) for event in events
    )
    views = [(video, ts) for user, video, owner, ts in normalized if user != owner]
    counts = Counter(("AllTime", "none", None, None, video) for video, _ in views)
    for period, length in {"Minute": MINUTE, "Hour": HOUR, "Day": DAY}.items():
        as_of = at("20:39")
        starts = {
            "tumbling": by_hand.floor_to_window(as_of, length),
            "sliding": as_of - length,
        }
        for window_type, start in starts.items():
            window_videos = (
                video for video, ts in views if ts and start <= ts < start + length
            )
            counts.update(
                (period, window_type, start, start + length, video)
                for video in window_videos
            )
    expected = [
        (*row[:2], row[4], *row[2:4], *row[5:])
        for row in by_hand.top_k_per_group(counts, 3)
    ]
    assert_rows_equal(all_queries()["top_videos_as_of"](spark, inputs), expected)
