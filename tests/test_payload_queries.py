"""Compare the queries that parse JSON payloads against a strict reference parser."""

import json
from collections import Counter

from tests import by_hand
from tests.by_hand import (
    DAY,
    HOUR,
    WEEK,
    validate_request,
    parse_record_object,
    extract_string_ids,
)
from tests.helpers import assert_rows_equal, read_input_rows, collect_rows
from viewrank.plans import intake, streams


def accepted_requests(inputs):
    validated = (
        (*metadata, *validate_request(body))
        for *metadata, body in read_input_rows(inputs, "view_requests")
    )
    return [
        (request_id, ts, *ids)
        for request_id, ts, reason, ids in validated
        if reason is None
    ]


def relayed_records(inputs):
    records = read_input_rows(inputs, "video_views")
    ids = (extract_string_ids(parse_record_object(record[-1])) for record in records)
    return [record for record, (user, _, owner) in zip(records, ids) if user != owner]


def expected_totals(inputs):
    return by_hand.compute_updated_totals(
        read_input_rows(inputs, "videos"), read_input_rows(inputs, "filtered_views")
    )


def assert_payloads_match_views(published_df):
    for key, value, user, owner, viewed_at in collect_rows(published_df):
        payload = json.loads(value)
        assert list(payload) == [*by_hand.ID_FIELDS, "timestamp"]
        assert [payload[name] for name in by_hand.ID_FIELDS] == [user, key, owner]
        assert by_hand.parse_rfc3339(payload["timestamp"]) == viewed_at


def test_ingest_publishes_accepted_requests_with_arrival_time(spark, inputs):
    published_df = intake.ingest_view_requests(spark, inputs)
    accepted = accepted_requests(inputs)
    expected = [
        (request_id, video, user, owner, ts)
        for request_id, ts, user, video, owner in accepted
    ]
    assert_rows_equal(published_df.drop("value_text"), expected)
    assert_payloads_match_views(published_df.drop("request_id"))


def test_republished_views_match_archive(spark, inputs):
    published_df = intake.republish_archived_views(spark, inputs)
    expected = [
        (video or "", user or "", owner or "", viewed_at)
        for user, video, owner, viewed_at, _ in read_input_rows(inputs, "view_events")
        if viewed_at
    ]
    assert_rows_equal(published_df.drop("value_text"), expected)
    assert_payloads_match_views(published_df)


def test_rejected_requests_report_first_validation_failure(spark, inputs):
    requests = read_input_rows(inputs, "view_requests")
    validated = [
        (request_id, validate_request(body)[0], body)
        for request_id, _, body in requests
    ]
    assert_rows_equal(
        intake.rejected_requests(spark, inputs), [row for row in validated if row[1]]
    )


def test_funnel_accounts_for_every_request(spark, inputs):
    outcomes_by_hour = {}
    for _, received_at, body in read_input_rows(inputs, "view_requests"):
        reason, ids = validate_request(body)
        outcome = "rejected" if reason else "self" if ids[0] == ids[2] else "counted"
        outcomes_by_hour.setdefault(
            by_hand.floor_to_window(received_at, HOUR), Counter()
        )[outcome] += 1
    expected = [
        (hour, counts.total(), counts["rejected"], counts["self"], counts["counted"])
        for hour, counts in outcomes_by_hour.items()
    ]
    assert_rows_equal(intake.ingest_funnel(spark, inputs), expected)


def test_relay_forwards_bytes_unchanged(spark, inputs):
    expected = [(*record[:2], *record[3:]) for record in relayed_records(inputs)]
    assert_rows_equal(intake.relay_filtered_views(spark, inputs), expected)


def test_audit_reports_reason_for_every_dropped_record(spark, inputs):
    expected = []
    for partition, offset, _, _, value in read_input_rows(inputs, "video_views"):
        payload = parse_record_object(value)
        user, video, owner = extract_string_ids(payload)
        reason = "unreadable" if payload is None else "own_view" if user else "no_ids"
        if user == owner:
            expected.append((partition, offset, user, video, reason))
    assert_rows_equal(intake.self_view_audit(spark, inputs), expected)


def test_decoding_returns_null_for_unparseable_fields(spark, inputs):
    expected = []
    for partition, offset, _, _, value in read_input_rows(inputs, "filtered_views"):
        payload = parse_record_object(value)
        ids = [
            by_hand.get_field_text(payload, name) for name in ("user_id", "video_id")
        ]
        expected.append((partition, offset, *ids, by_hand.parse_view_time(payload)))
    assert_rows_equal(intake.decode_filtered_views(spark, inputs), expected)


def test_key_audit_assigns_each_record_to_one_category(spark, inputs):
    counts_by_partition = {}
    for partition, _, _, key, value in read_input_rows(inputs, "video_views"):
        payload = parse_record_object(value)
        key_category = {
            extract_string_ids(payload)[1].encode(): "video",
            None: "none",
        }.get(key, "other")
        counts_by_partition.setdefault(partition, Counter())[
            "bad" if payload is None else key_category
        ] += 1
    expected = [
        (
            partition,
            counts.total(),
            counts["video"],
            counts["other"],
            counts["none"],
            counts["bad"],
        )
        for partition, counts in counts_by_partition.items()
    ]
    assert_rows_equal(intake.topic_key_audit(spark, inputs), expected)


def test_counter_adds_every_record_to_stored_totals(spark, inputs):
    totals = expected_totals(inputs)
    assert_rows_equal(streams.count_video_totals(spark, inputs), totals.items())


def test_all_time_leaders_include_stored_and_streamed_views(spark, inputs):
    totals = expected_totals(inputs)
    non_null_totals = {
        (video,): total for video, total in totals.items() if total is not None
    }
    assert_rows_equal(
        streams.stream_all_time_leaders(spark, inputs),
        by_hand.top_k_per_group(non_null_totals, 10),
    )


def test_aggregator_replaces_stored_counts_and_drops_only_late_views(spark, inputs):
    stored_counts = {
        tuple(key): count for *key, count in read_input_rows(inputs, "hourly_views")
    }
    views = by_hand.drop_late_views(
        by_hand.parse_timestamped_views(read_input_rows(inputs, "filtered_views"))
    )
    expected = {**stored_counts, **by_hand.count_tumbling_windows(views, HOUR)}
    assert_rows_equal(
        streams.aggregate_hourly_views(spark, inputs), by_hand.counts_to_rows(expected)
    )


def test_period_counts_include_late_views(spark, inputs):
    views = by_hand.parse_timestamped_views(read_input_rows(inputs, "filtered_views"))
    expected = [
        (period, *row)
        for period, duration in {"Hour": HOUR, "Day": DAY, "Week": WEEK}.items()
        for row in by_hand.counts_to_rows(
            by_hand.count_tumbling_windows(views, duration)
        )
    ]
    assert_rows_equal(streams.stream_period_counts(spark, inputs), expected)


def test_streaming_sliding_leaders_match_reference(spark, inputs):
    counts = by_hand.count_sliding_windows(
        by_hand.parse_timestamped_views(read_input_rows(inputs, "filtered_views"))
    )
    assert_rows_equal(
        streams.stream_sliding_leaders(spark, inputs),
        by_hand.top_k_per_group(counts, 3),
    )


def test_both_counters_consume_same_filtered_stream(spark, inputs):
    records = relayed_records(inputs)
    payloads = [
        (appended_at, parse_record_object(value))
        for _, _, appended_at, _, value in records
    ]
    views = [
        (ts, extract_string_ids(payload)[1], by_hand.parse_view_time(payload))
        for ts, payload in payloads
    ]
    on_time_counts = Counter(
        video for _, video, _ in by_hand.drop_late_views([v for v in views if v[2]])
    )
    totals = by_hand.compute_updated_totals([], records)
    expected = [
        (video, total, on_time_counts[video]) for video, total in totals.items()
    ]
    assert_rows_equal(streams.filter_and_feed_counters(spark, inputs), expected)


def test_pipeline_builds_leaderboards_from_requests(spark, inputs):
    accepted = accepted_requests(inputs)
    views = [(ts, video, ts) for _, ts, user, video, owner in accepted if user != owner]
    totals = Counter(video for _, video, _ in views if len(video) <= 255)
    leaderboards = by_hand.top_k_per_group(
        by_hand.count_tumbling_windows(views, HOUR), 3
    )
    expected = [(*row, totals.get(row[3])) for row in leaderboards]
    assert_rows_equal(streams.requests_to_leaderboards(spark, inputs), expected)


def test_continuous_pipeline_logs_daily_leaderboards_including_stored_counts(
    spark, inputs
):
    totals = dict(read_input_rows(inputs, "videos"))
    hourly_counts = {row[:3]: row[3] for row in read_input_rows(inputs, "hourly_views")}
    accepted = accepted_requests(inputs)
    views = [(ts, video, ts) for _, ts, user, video, owner in accepted if user != owner]
    expected = []
    for day in sorted(
        {ts.date() for _, ts, _ in read_input_rows(inputs, "view_requests")}
    ):
        daily_views = [view for view in views if view[0].date() == day]
        hourly_counts |= by_hand.count_tumbling_windows(daily_views, HOUR)
        for _, video, _ in daily_views:
            if len(video) <= 255 and totals.setdefault(video, 0) is not None:
                totals[video] += 1
        expected += [
            (day, start, end, rank, video, count, totals.get(video))
            for start, end, rank, video, count in by_hand.top_k_per_group(
                hourly_counts, 3
            )
            if start.date() == day
            and start == by_hand.floor_to_window(start, HOUR) == end - HOUR
        ]
    assert_rows_equal(streams.run_system_continuously(spark, inputs), expected)
