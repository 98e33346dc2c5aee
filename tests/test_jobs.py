"""Tests that batch jobs quarantine invalid records and are idempotent across failures and reruns."""

import os

import pytest

from tests import awkward
from tests.by_hand import HOUR
from tests.helpers import (
    assert_rows_equal,
    append_parquet_file,
    collect_rows,
    run_sql,
    make_timestamp,
)
from tests.stops import run_with_injected_failures
from viewrank import schemas
from viewrank.jobs import archive, boards, hourly, rankings, totals
from viewrank.operators.audits import find_board_mismatches
from viewrank.plans import boards as board_plans
from viewrank.plans import counts as count_plans
from viewrank.plans import leaders as leader_plans
from viewrank.plans import tables as table_plans
from viewrank.plans.workspace import Workspace
from viewrank.sources.inputs import read_input
from viewrank.sources.layouts import BOARDS, TOTALS, WINDOW_COUNTS
from viewrank.sources.parquet import read_files
from viewrank.sources.tables import read_table

TABLES = awkward.tables()


@pytest.fixture
def work(spark, awkward_tables):
    return Workspace(spark, awkward_tables)


@pytest.fixture
def run(spark):
    """Return a runner that retries a job through injected write failures, then reruns it once."""

    def run_and_rerun(job, **kwargs):
        run_with_injected_failures(lambda: job(spark, **kwargs))
        return job(spark, **kwargs)

    return run_and_rerun


@pytest.fixture
def delivery(at):
    return {"quarantine": at("quarantine"), "delivery": "first"}


@pytest.fixture
def expected(awkward_tables):
    return lambda sql: run_sql(awkward_tables, sql)[1]


def test_reload_overwrites_table_and_quarantines_incomplete_rows(
    spark, work, run, delivery, expected
):
    table_path = work.copy("hourly_views", WINDOW_COUNTS)
    run(
        hourly.reload_hourly,
        feed=work.input("count_feed"),
        hourly=table_path,
        **delivery,
    )
    expected_sums = expected(count_plans.WINDOW_WEIGHTED_SUMS_SQL)
    assert_rows_equal(
        read_table(spark, table_path, WINDOW_COUNTS),
        [row[:2] + row[3:5] for row in expected_sums],
    )
    incomplete_rows = [row for row in TABLES["count_feed"] if None in row]
    assert_rows_equal(
        read_files(spark, delivery["quarantine"], schemas.COUNT_FEED), incomplete_rows
    )


def test_upserts_epochs_and_clears_staging_directory(
    spark, work, run, delivery, expected
):
    table_path = work.copy("hourly_views", WINDOW_COUNTS)
    run(
        hourly.upsert_epochs,
        updates=work.input("hourly_updates"),
        hourly=table_path,
        **delivery,
    )
    expected_rows = expected(table_plans.UPSERT_HOURLY_EPOCHS_SQL)
    assert_rows_equal(read_table(spark, table_path, WINDOW_COUNTS), expected_rows)
    incomplete_rows = [row for row in TABLES["hourly_updates"] if None in row]
    assert_rows_equal(
        read_files(spark, delivery["quarantine"], schemas.COUNT_UPDATES),
        incomplete_rows,
    )
    assert os.listdir(f"{table_path}/_stage") == []


def test_backfill_is_idempotent(spark, work, run, expected):
    table_path = work.copy("hourly_views", WINDOW_COUNTS)
    run(hourly.backfill_hourly, archive=work.input("view_events"), hourly=table_path)
    expected_rows = [row[:4] for row in expected(table_plans.BACKFILL_HOURLY_VIEWS_SQL)]
    assert_rows_equal(read_table(spark, table_path, WINDOW_COUNTS), expected_rows)


def test_feed_is_added_exactly_once(spark, work, run, delivery, expected):
    table_path = work.copy("videos", TOTALS)
    run(totals.add_feed, feed=work.input("count_feed"), totals=table_path, **delivery)
    assert_rows_equal(
        read_table(spark, table_path, TOTALS),
        expected(table_plans.ADD_FEED_TO_TOTALS_SQL),
    )
    invalid_rows = [
        row for row in TABLES["count_feed"] if None in row[3:] or len(row[3]) > 255
    ]
    assert_rows_equal(
        read_files(spark, delivery["quarantine"], schemas.COUNT_FEED), invalid_rows
    )


def test_each_delivery_of_cumulative_counts_applies_only_the_delta(spark, at, run):
    table_paths = {"hourly": at("hourly"), "totals": at("totals")}
    for delivery_id, count in {"first": 5, "second": 8, "corrected": 7}.items():
        update = (
            1,
            make_timestamp("05:00"),
            make_timestamp("05:00") + HOUR,
            "v",
            count,
        )
        updates_path = append_parquet_file(
            at(delivery_id), [update], schemas.COUNT_UPDATES
        )
        run(
            totals.advance_totals,
            updates=updates_path,
            delivery=delivery_id,
            **table_paths,
        )
        assert_rows_equal(read_table(spark, at("totals"), TOTALS), [("v", count)])

    totals.advance_totals(spark, updates=at("first"), delivery="first", **table_paths)
    assert_rows_equal(read_table(spark, at("totals"), TOTALS), [("v", 7)])
    assert_rows_equal(
        read_table(spark, at("hourly"), WINDOW_COUNTS).select("view_count"), [(7,)]
    )


def test_refresh_syncs_hourly_boards_and_preserves_other_boards(
    spark, at, work, run, awkward_tables
):
    boards_path = work.copy("board_entries", BOARDS)
    run(boards.refresh_boards, hourly=work.input("hourly_views"), boards=boards_path)
    entries_df = read_table(spark, boards_path, BOARDS)
    assert_rows_equal(
        find_board_mismatches(
            entries_df, read_input(spark, awkward_tables, "hourly_views")
        ),
        [],
    )

    empty_hourly_path = append_parquet_file(at("no windows"), [], schemas.WINDOW_COUNTS)
    run(boards.refresh_boards, hourly=empty_hourly_path, boards=boards_path)
    non_hourly_rows = [
        row for row in TABLES["board_entries"] if not row[0].startswith("hourly::")
    ]
    assert_rows_equal(read_table(spark, boards_path, BOARDS), non_hourly_rows)


def test_refresh_rejects_invalid_arguments_before_writing(spark, work):
    boards_path = work.copy("board_entries", BOARDS)
    with pytest.raises(ValueError, match="at least 1"):
        boards.refresh_boards(
            spark, hourly=work.input("hourly_views"), boards=boards_path, k=0
        )
    with pytest.raises(FileNotFoundError):
        boards.refresh_boards(spark, hourly=work.output("mistyped"), boards=boards_path)
    assert_rows_equal(read_table(spark, boards_path, BOARDS), TABLES["board_entries"])


def test_malformed_export_rows_are_quarantined_unchanged(
    spark, work, run, delivery, expected
):
    boards_path = work.copy("board_entries", BOARDS)
    run(
        boards.load_boards,
        export=work.input("hourly_export"),
        boards=boards_path,
        **delivery,
    )
    assert_rows_equal(
        read_table(spark, boards_path, BOARDS),
        expected(board_plans.REBUILD_BOARD_STORE_SQL),
    )
    malformed_ids = {
        row[0] for row in expected(board_plans.COERCE_HOURLY_EXPORT_SQL) if not row[-1]
    }
    malformed_rows = [row for row in TABLES["hourly_export"] if row[0] in malformed_ids]
    assert_rows_equal(
        read_files(spark, delivery["quarantine"], schemas.COUNT_EXPORT), malformed_rows
    )


def test_archive_is_republished_exactly_once(spark, at, work, run, delivery):
    run(
        archive.republish_archive,
        archive=work.input("view_events"),
        topic=at("topic"),
        **delivery,
    )
    null_timestamp_events = [
        event for event in TABLES["view_events"] if event[3] is None
    ]
    assert_rows_equal(
        read_files(spark, delivery["quarantine"], schemas.VIEW_EVENTS),
        null_timestamp_events,
    )
    records = collect_rows(read_files(spark, at("topic"), schemas.TOPIC_RECORDS))
    assert len({record[:2] for record in records}) == len(TABLES["view_events"]) - len(
        null_timestamp_events
    )
    assert len({(record[0], record[3]) for record in records}) == len(
        {r[3] for r in records}
    )


def test_reports_rejected_calls(spark, at, work, run, expected):
    input_paths = {
        "calls": work.input("topk_calls"),
        "archive": work.input("view_events"),
    }
    run(
        rankings.answer_call_log,
        **input_paths,
        refusals=at("refusals"),
        delivery="first",
    )
    schema = "call_id bigint, k int, period_name string, reason string"
    rejected_calls = expected(leader_plans.REFUSED_TOPK_CALLS_SQL)
    assert_rows_equal(read_files(spark, at("refusals"), schema), rejected_calls)
