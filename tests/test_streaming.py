"""Test that streaming jobs match batch results across micro-batches, failures and restarts."""

import json
import time as clock
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward, by_hand
from tests.by_hand import DAY, HOUR, WEEK
from tests.helpers import (
    assert_rows_equal,
    append_parquet_file,
    make_df,
    collect_rows,
    count_rows_on_disk,
    run_sql,
    make_timestamp,
)
from tests.stops import run_with_injected_failures
from viewrank import cli, schemas
from viewrank.operators.heavy_items import top_k_items
from viewrank.operators.sketch import SketchShape, Sketch, filter_valid_items
from viewrank.plans import streams
from viewrank.sources import layouts
from viewrank.sources.changes import Change
from viewrank.sources.inputs import input_location
from viewrank.sources.parquet import read_files
from viewrank.sources.tables import open_table, read_table
from viewrank.streaming import counters, intake, lateness, leaderboards, serving, system
from viewrank.streaming.runner import TriggerConfig, await_all_terminated

TABLES = awkward.tables()


def make_view_record(video_id: str, viewed_at) -> tuple:
    view = {
        "user_id": "u",
        "video_id": video_id,
        "timestamp": f"{viewed_at.isoformat()}Z",
    }
    return 0, 0, viewed_at, video_id.encode(), json.dumps(view).encode()


def make_request(
    request_id: int, time_of_day: str, user_id: str, video_id: str
) -> tuple:
    body = json.dumps({"user_id": user_id, "video_id": video_id, "owner_id": "o"})
    return request_id, make_timestamp(time_of_day), body


@pytest.fixture
def feed(spark, at):
    """Return a helper that runs a job on two input batches, injecting a failure at every write."""

    def run(
        job, source_param: str, rows: list[tuple], schema: str, **extra_kwargs
    ) -> None:
        job_kwargs = {
            source_param: at("in"),
            "checkpoint": at("checkpoint"),
            **extra_kwargs,
        }
        for batch in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):
            append_parquet_file(at("in"), batch, schema)
            run_with_injected_failures(
                lambda: await_all_terminated(job(spark, **job_kwargs))
            )

    return run


@pytest.fixture
def stored(spark, at, awkward_tables):
    """Return a helper that seeds a stored table from one of the edge-case datasets."""

    def seed_table(name: str, layout) -> str:
        df = read_files(spark, input_location(awkward_tables, name), layout.schema)
        open_table(spark, at(name), layout).overwrite(df)
        return at(name)

    return seed_table


def test_ingest_processes_each_request_exactly_once(spark, at, feed):
    requests = TABLES["view_requests"]
    outputs = {"topic": at("topic"), "quarantine": at("quarantine")}
    feed(intake.ingest_requests, "requests", requests, schemas.VIEW_REQUESTS, **outputs)

    validated = [
        (*request, by_hand.validate_request(request[2])[0]) for request in requests
    ]
    quarantined_df = read_files(
        spark, at("quarantine"), f"{schemas.VIEW_REQUESTS}, reason string"
    )
    assert_rows_equal(quarantined_df, [row for row in validated if row[-1]])
    published_df = read_files(spark, at("topic"), "msg_offset bigint")
    assert_rows_equal(published_df, [row[:1] for row in validated if not row[-1]])


def test_union_of_forwarded_and_dropped_records_equals_input(spark, at, feed):
    outputs = {"filtered_topic": at("filtered"), "audit_log": at("audit")}
    feed(
        intake.filter_self_views,
        "topic",
        TABLES["video_views"],
        schemas.TOPIC_RECORDS,
        **outputs,
    )
    forwarded_df, dropped_df = (
        read_files(spark, path, schemas.TOPIC_RECORDS) for path in outputs.values()
    )
    assert_rows_equal(forwarded_df.union(dropped_df), TABLES["video_views"])


def test_totals_count_each_view_exactly_once(spark, at, feed, stored):
    records = TABLES["filtered_views"]
    outputs = {
        "totals": stored("videos", layouts.TOTALS),
        "quarantine": at("quarantine"),
    }
    feed(counters.count_totals, "topic", records, schemas.TOPIC_RECORDS, **outputs)

    expected = by_hand.compute_updated_totals(TABLES["videos"], records)
    assert_rows_equal(
        read_table(spark, outputs["totals"], layouts.TOTALS), expected.items()
    )
    oversized = [
        (*row[:2], "id_too_long") for row in records if b"v" * 256 in (row[-1] or b"")
    ]
    quarantine_schema = "msg_partition int, msg_offset bigint, reason string"
    assert_rows_equal(read_files(spark, at("quarantine"), quarantine_schema), oversized)


def test_hourly_counts_recover_from_failures(spark, at, feed):
    views = sorted(
        by_hand.parse_timestamped_views(TABLES["filtered_views"]),
        key=lambda view: view[2],
    )
    records = [
        make_view_record(video_id, viewed_at) for _, video_id, viewed_at in views
    ]
    feed(
        counters.count_hourly,
        "topic",
        records,
        schemas.TOPIC_RECORDS,
        hourly=at("hourly"),
    )
    expected = by_hand.counts_to_rows(by_hand.count_tumbling_windows(views, HOUR))
    assert_rows_equal(read_table(spark, at("hourly"), layouts.WINDOW_COUNTS), expected)


def test_watermark_closes_window_one_hour_after_window_end(spark, at):
    batches = [
        ["05:10", "05:20"],
        ["06:59:59.999"],
        ["05:05"],
        ["07:00"],
        ["05:30", "06:01"],
    ]
    for event_times in batches:
        append_parquet_file(
            at("in"),
            [make_view_record("v", make_timestamp(t)) for t in event_times],
            schemas.TOPIC_RECORDS,
        )
    locations = {
        "topic": at("in"),
        "hourly": at("hourly"),
        "checkpoint": at("checkpoint"),
    }
    query = counters.count_hourly(spark, **locations, pace=TriggerConfig(max_files=1))
    await_all_terminated(query)

    counts_df = read_table(spark, at("hourly"), layouts.WINDOW_COUNTS)
    expected = [
        (make_timestamp("05:00"), 3),
        (make_timestamp("06:00"), 2),
        (make_timestamp("07:00"), 1),
    ]
    assert_rows_equal(counts_df.select("start_time", "view_count"), expected)
    state = query.lastProgress.stateOperators[0]
    assert (state.numRowsDroppedByWatermark, state.numRowsTotal) == (1, 2)


def test_period_counts_recover_from_failures(spark, at, feed):
    records = TABLES["filtered_views"]
    feed(
        counters.count_periods,
        "topic",
        records,
        schemas.TOPIC_RECORDS,
        counts=at("counts"),
    )
    expected = [
        (period, *row)
        for period, duration in {"Hour": HOUR, "Day": DAY, "Week": WEEK}.items()
        for row in by_hand.counts_to_rows(
            by_hand.count_tumbling_windows(
                by_hand.parse_timestamped_views(records), duration
            )
        )
    ]
    assert_rows_equal(read_table(spark, at("counts"), layouts.PERIOD_COUNTS), expected)


def test_window_leaders_are_independent_of_epoch_order(
    spark, at, feed, stored, awkward_tables
):
    outputs = {
        "hourly": stored("hourly_views", layouts.EPOCH_COUNTS),
        "leaders": at("leaders"),
    }
    updates = TABLES["hourly_updates"]
    feed(
        leaderboards.track_window_leaders,
        "updates",
        updates,
        schemas.COUNT_UPDATES,
        **outputs,
    )
    _, expected = run_sql(awkward_tables, streams.STREAM_LIVE_LEADERBOARDS_SQL)
    assert_rows_equal(
        read_table(spark, at("leaders"), layouts.WINDOW_LEADERS), expected
    )


def test_all_time_leaders_recover_from_failures(spark, at, feed, stored):
    records = (
        TABLES["filtered_views"]
        + [make_view_record("newcomer", make_timestamp("05:00"))] * 300
    )
    outputs = {"totals": stored("videos", layouts.TOTALS), "leaders": at("leaders")}
    feed(
        leaderboards.track_all_time_leaders,
        "topic",
        records,
        schemas.TOPIC_RECORDS,
        **outputs,
    )
    totals = by_hand.compute_updated_totals(TABLES["videos"], records)
    expected = by_hand.top_k_per_group(
        {(v,): n for v, n in totals.items() if n is not None}, 10
    )
    assert_rows_equal(
        read_table(spark, at("leaders"), layouts.ALL_TIME_LEADERS), expected
    )


def test_sliding_leaders_span_day_and_batch_boundaries(spark, at, feed):
    records = [make_view_record("evening", make_timestamp("23:50"))] * 3 + [
        make_view_record("early", make_timestamp("03:00"))
    ]
    records += [
        make_view_record(video_id, make_timestamp("00:10") + DAY)
        for video_id in ("a", "b", "c", "evening")
    ]
    outputs = {"minutes": at("minutes"), "leaders": at("leaders")}
    feed(
        leaderboards.track_sliding_leaders,
        "topic",
        records,
        schemas.TOPIC_RECORDS,
        **outputs,
    )
    expected = by_hand.top_k_per_group(
        by_hand.count_sliding_windows(by_hand.parse_timestamped_views(records)), 3
    )
    assert_rows_equal(
        read_table(spark, at("leaders"), layouts.WINDOW_LEADERS), expected
    )


def test_streaming_sketch_matches_batch_and_rejects_shape_change(spark, at, feed):
    outputs = {"sketch": at("sketch"), "leaders": at("leaders")}
    weighted_items = [("only early", 999), *TABLES["sketch_adds"]]
    feed(
        leaderboards.track_top_items,
        "items",
        weighted_items,
        schemas.WEIGHTED_ITEMS,
        **outputs,
    )

    valid_df = filter_valid_items(
        make_df(spark, weighted_items, schemas.WEIGHTED_ITEMS)
    )
    batch_sketch = Sketch.of(valid_df, SketchShape())
    streaming_sketch = Sketch.from_stored(
        read_table(spark, at("sketch"), layouts.SKETCH)
    )
    assert_rows_equal(streaming_sketch.cells, collect_rows(batch_sketch.cells))
    top_items_df = read_table(spark, at("leaders"), layouts.TOP_ITEMS)
    assert_rows_equal(
        top_items_df, collect_rows(top_k_items(batch_sketch, valid_df, 10))
    )

    with pytest.raises(StreamingQueryException, match="different parameters"):
        job = leaderboards.track_top_items
        mismatched_shape = SketchShape(width=64)
        feed(
            job,
            "items",
            weighted_items,
            schemas.WEIGHTED_ITEMS,
            shape=mismatched_shape,
            **outputs,
        )


@pytest.mark.parametrize(
    ("job", "output", "schema", "statement"),
    [
        (
            lateness.log_hourly_changes,
            "change_log",
            lateness.CHANGE_LOG,
            streams.STREAM_HOURLY_CHANGELOG_SQL,
        ),
        (
            lateness.report_late_views,
            "report",
            lateness.LATENESS_REPORT,
            streams.STREAM_LATE_VIEWS_SQL,
        ),
    ],
    ids=["change log", "late views"],
)
def test_restarts_preserve_watermark_and_log_each_delivery_once(
    spark, at, awkward_tables, job, output, schema, statement
):
    archive = input_location(awkward_tables, "view_events")
    locations = {"archive": archive, output: at("out"), "checkpoint": at("checkpoint")}
    run_with_injected_failures(
        lambda: job(
            spark, **locations, before=make_timestamp("00:00", "2025-03-10").date()
        )
    )
    run_with_injected_failures(lambda: job(spark, **locations, before=date.max))
    job(spark, **locations, before=date.max)
    columns, expected = run_sql(awkward_tables, statement)
    assert_rows_equal(read_files(spark, at("out"), schema).select(*columns), expected)


def test_watermark_persists_across_filtered_and_late_deliveries_without_rereading_report(
    spark, at, monkeypatch
):
    def read_files_spy(session, location: str, schema: str):
        if location.startswith(at("report")):
            rows_read.append(count_rows_on_disk(location))
        return read_files(session, location, schema)

    on_time = ("u", None, "o", make_timestamp("05:30:00.000999"))
    late = ("u", "v", "o", make_timestamp("03:59"))
    filtered_out = [(None, "v", None, make_timestamp("23:00")), ("u", "v", "o", None)]
    deliveries = [[on_time, on_time], filtered_out, [late], [late, on_time]]
    arrival_times = [make_timestamp("12:00") + day * DAY for day in range(4)]
    events = [
        (*event, arrival_time)
        for rows, arrival_time in zip(deliveries, arrival_times)
        for event in rows
    ]
    append_parquet_file(at("archive"), events, schemas.VIEW_EVENTS)
    rows_read = []
    monkeypatch.setattr(lateness, "read_files", read_files_spy)
    locations = {name: at(name) for name in ("archive", "report", "checkpoint")}
    lateness.report_late_views(spark, **locations, before=date.max)

    expected = [
        (arrival_times[0].date(), make_timestamp("05:00"), None, 2, 0),
        (
            arrival_times[2].date(),
            make_timestamp("03:00"),
            make_timestamp("04:30"),
            0,
            1,
        ),
        (
            arrival_times[3].date(),
            make_timestamp("03:00"),
            make_timestamp("04:30"),
            0,
            1,
        ),
        (
            arrival_times[3].date(),
            make_timestamp("05:00"),
            make_timestamp("04:30"),
            1,
            0,
        ),
    ]
    report_df = read_files(spark, at("report"), lateness.LATENESS_REPORT)
    assert_rows_equal(report_df.drop("latest_view"), expected)
    # The job reads the empty report at startup, then only the rows written for each delivery.
    assert rows_read == [0, 1, 0, 1, 2]


def test_counters_advance_independently(spark, at):
    stores = system.StoreLocations(at("out"))
    checkpoint = at("checkpoint")
    topic = append_parquet_file(
        at("in"),
        [make_view_record("v", make_timestamp("05:00"))] * 2,
        schemas.TOPIC_RECORDS,
    )
    system.filter_and_count(spark, topic=topic, output=at("out"), checkpoint=checkpoint)

    def read_counts():
        tables = {stores.totals: layouts.TOTALS, stores.hourly: layouts.WINDOW_COUNTS}
        return [
            collect_rows(read_table(spark, *table))[0][-1] for table in tables.items()
        ]

    make_df(
        spark, [make_view_record("v", make_timestamp("05:30"))], schemas.TOPIC_RECORDS
    ).write.parquet(f"{stores.filtered_topic}/another producer")
    totals_query = counters.count_totals(
        spark,
        topic=stores.filtered_topic,
        totals=stores.totals,
        quarantine=stores.oversized_ids,
        checkpoint=f"{checkpoint}/totals",
    )
    await_all_terminated(totals_query)
    assert read_counts() == [3, 2]
    system.filter_and_count(spark, topic=topic, output=at("out"), checkpoint=checkpoint)
    assert read_counts() == [3, 3]


def test_end_to_end_pipeline_recovers_from_failures(spark, at):
    first_batch = [
        make_request(1, "05:10", "u", "a"),
        make_request(2, "05:20", "o", "a"),
        (3, make_timestamp("05:30"), "{"),
    ]
    second_batch = [
        make_request(4, "05:50", "u", "b"),
        make_request(5, "06:10", "u", "a"),
    ]
    locations = {
        "requests": at("in"),
        "output": at("out"),
        "checkpoint": at("checkpoint"),
    }
    append_parquet_file(at("in"), first_batch, schemas.VIEW_REQUESTS)
    system.run_system(spark, **locations)
    append_parquet_file(at("in"), second_batch, schemas.VIEW_REQUESTS)
    leaderboards_df = run_with_injected_failures(
        lambda: system.run_system(spark, **locations)
    )
    five_am = make_timestamp("05:00")
    six_am = make_timestamp("06:00")
    expected = [
        (five_am, 1, "b", 1, 1),
        (five_am, 2, "a", 1, 2),
        (six_am, 1, "a", 1, 2),
    ]
    assert_rows_equal(leaderboards_df.drop("end_time"), expected)


def test_processing_time_trigger_keeps_consuming_new_records(spark, at):
    append_parquet_file(at("in"), [], schemas.TOPIC_RECORDS)
    locations = {name: at(name) for name in ("totals", "quarantine", "checkpoint")}
    query = counters.count_totals(
        spark, topic=at("in"), **locations, pace=TriggerConfig("100 milliseconds")
    )
    try:
        for total in (1, 2):
            append_parquet_file(
                at("in"),
                [make_view_record("v", make_timestamp("05:00"))],
                schemas.TOPIC_RECORDS,
            )
            clock.sleep(0.3)
            query.processAllAvailable()
            assert_rows_equal(
                read_table(spark, at("totals"), layouts.TOTALS), [("v", total)]
            )
    finally:
        query.stop()


def test_month_old_backlog_is_counted_once(spark, at):
    locations = {
        name: at(name) for name in ("topic", "totals", "quarantine", "checkpoint")
    }
    for days_old in (0, 30):
        append_parquet_file(
            at("topic"),
            [make_view_record("v", make_timestamp("05:00"))],
            schemas.TOPIC_RECORDS,
            days_old,
        )
        await_all_terminated(counters.count_totals(spark, **locations))
    await_all_terminated(counters.count_totals(spark, **locations))
    assert_rows_equal(read_table(spark, at("totals"), layouts.TOTALS), [("v", 2)])


def test_replay_defers_incomplete_day_and_rejects_new_rows_for_processed_day(spark, at):
    def append_and_replay(arrival_time) -> list[tuple]:
        append_parquet_file(
            at("archive"),
            [("u", "v", "o", arrival_time, arrival_time)],
            schemas.VIEW_EVENTS,
        )
        locations = {name: at(name) for name in ("archive", "report", "checkpoint")}
        lateness.report_late_views(spark, **locations)
        return collect_rows(read_files(spark, at("report"), "kept_views bigint"))

    assert (
        append_and_replay(make_timestamp("05:10"))
        == append_and_replay(make_timestamp("05:20"))
        == []
    )
    assert append_and_replay(make_timestamp("05:00") + DAY) == [(2,)]
    with pytest.raises(
        ValueError, match="1 rows were added to days that are already delivered"
    ):
        append_and_replay(make_timestamp("05:30"))


def test_single_view_batch_writes_one_hourly_row(spark, at):
    initial_rows = [
        (make_timestamp("05:00"), make_timestamp("06:00"), f"video {n}", 9)
        for n in range(5000)
    ]
    table = open_table(spark, at("hourly"), layouts.WINDOW_COUNTS)
    table.overwrite(make_df(spark, initial_rows, schemas.WINDOW_COUNTS))
    for _ in range(3):
        append_parquet_file(
            at("topic"),
            [make_view_record("video 0", make_timestamp("05:30"))],
            schemas.TOPIC_RECORDS,
        )
    locations = {name: at(name) for name in ("topic", "hourly", "checkpoint")}
    await_all_terminated(
        counters.count_hourly(spark, **locations, pace=TriggerConfig(max_files=1))
    )
    assert count_rows_on_disk(at("hourly")) == len(initial_rows) + 3
    assert_rows_equal(table.read(), [(*initial_rows[0][:3], 3), *initial_rows[1:]])


def test_second_delivery_updates_leaderboards_without_restart(spark, at):
    def wait_for_score(score: int) -> None:
        deadline = clock.monotonic() + 120
        while collect_rows(leaderboard_table.read().select("video_id", "score")) != [
            ("a", score)
        ]:
            assert not cli_future.done() and clock.monotonic() < deadline
            clock.sleep(0.2)

    leaderboard_table = open_table(spark, at("boards"), layouts.BOARDS)
    option_names = (
        "requests",
        "output",
        "checkpoint",
        "view-topic",
        "filtered-topic",
        "boards",
    )
    argv = ["run-system", "--every=100 milliseconds"]
    argv += [f"--{name}={at(name)}" for name in option_names]
    append_parquet_file(
        at("requests"), [make_request(1, "05:10", "u", "a")], schemas.VIEW_REQUESTS
    )
    with ThreadPoolExecutor() as pool:
        cli_future = pool.submit(cli.main, argv, spark)
        try:
            wait_for_score(1)
            run_ids = {query.runId for query in spark.streams.active}
            append_parquet_file(
                at("requests"),
                [make_request(2, "05:20", "u", "a")],
                schemas.VIEW_REQUESTS,
            )
            wait_for_score(2)
            assert len(run_ids) == 4 and run_ids == {
                query.runId for query in spark.streams.active
            }
        finally:
            for query in spark.streams.active:
                query.stop()
    assert read_files(spark, at("filtered-topic"), schemas.TOPIC_RECORDS).count() == 2


def test_calls_are_served_exactly_once_from_current_table_snapshot(spark, at):
    totals_table = open_table(spark, at("totals"), layouts.TOTALS)
    append_parquet_file(
        at("hourly"),
        [(make_timestamp("05:00"), make_timestamp("06:00"), "b", 4)],
        schemas.WINDOW_COUNTS,
    )
    names = ("calls", "hourly", "totals", "answers", "refusals", "checkpoint")
    for batch_id, other_period in enumerate(["Minute", "Day"]):
        totals_table.add(
            make_df(spark, [("a", 5)], schemas.TOTALS), Change("feed", batch_id)
        )
        requested_at = make_timestamp("05:30")
        calls = [
            (batch_id, requested_at, 2, "AllTime"),
            (10 + batch_id, requested_at, 1, other_period),
        ]
        append_parquet_file(at("calls"), calls, schemas.TOPK_CALLS)
        run_with_injected_failures(
            lambda: await_all_terminated(
                serving.serve_calls(spark, **{n: at(n) for n in names})
            )
        )
    responses_df = read_files(
        spark, at("answers"), "call_id bigint, video_id string, view_count bigint"
    )
    assert_rows_equal(responses_df, [(0, "a", 5), (1, "a", 10), (11, "b", 4)])
    rejected_df = read_files(spark, at("refusals"), "call_id bigint, reason string")
    assert_rows_equal(rejected_df, [(10, "period_not_offered")])
