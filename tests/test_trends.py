"""Tests for the forecast on holdout hours and for the history operators on edge cases."""

import math
import statistics

import pytest

from tests import awkward, by_hand
from tests.by_hand import DAY, HOUR
from tests.helpers import (
    assert_rows_equal,
    make_df,
    read_input_rows,
    collect_rows,
    run_sql,
    make_timestamp,
)
from viewrank import schemas
from viewrank.operators.forecast import backtest
from viewrank.operators.popularity import fit_power_law
from viewrank.plans import trends


def read_clock_hour_counts(inputs) -> dict:
    return {
        (start, video): count
        for start, end, video, count in read_input_rows(inputs, "hourly_views")
        if start == by_hand.floor_to_window(start, HOUR) == end - HOUR
    }


def test_every_holdout_row_gets_a_finite_non_negative_prediction(spark, inputs):
    counts = read_clock_hour_counts(inputs)
    latest_hour = max((start for start, _ in counts), default=None)
    result_df = trends.forecast_hourly_views(spark, inputs)
    holdout_rows = [
        (*key, count) for key, count in counts.items() if key[0] > latest_hour - DAY
    ]
    assert_rows_equal(result_df.drop("predicted"), holdout_rows)
    assert all(0 <= row[-1] < math.inf for row in collect_rows(result_df))


def test_forecast_beats_previous_hour_baseline(spark, sample):
    counts = read_clock_hour_counts(sample)
    predictions = collect_rows(trends.forecast_hourly_views(spark, sample))
    actual = [math.log1p(count) for _, _, count, _ in predictions]
    forecast = [math.log1p(predicted) for *_, predicted in predictions]
    baseline = [
        math.log1p(counts.get((ts - HOUR, video), 0)) for ts, video, _, _ in predictions
    ]
    assert math.dist(forecast, actual) < 0.8 * math.dist(baseline, actual)


def test_predictions_are_deterministic_and_do_not_leak_future_data(spark, sample):
    rows = read_input_rows(sample, "hourly_views")
    cutoff = max(row[0] for row in rows) - 10 * HOUR
    perturbed_rows = [
        (*row[:3], row[3] * 50 + 1) if row[0] >= cutoff else row for row in rows
    ]

    def predict_through_cutoff(counts):
        results = collect_rows(backtest(make_df(spark, counts, schemas.WINDOW_COUNTS)))
        return {
            (ts, video): predicted
            for ts, video, _, predicted in results
            if ts <= cutoff
        }

    assert predict_through_cutoff(rows) == predict_through_cutoff(perturbed_rows)


@pytest.mark.parametrize("hours", [[0], [0, 1], [0, 30], [0, 1, 2, 30]])
def test_forecast_handles_little_or_no_training_data(spark, hours):
    rows = [
        (make_timestamp("00:00") + n * HOUR, make_timestamp("01:00") + n * HOUR, "v", 5)
        for n in hours
    ]
    predictions = collect_rows(backtest(make_df(spark, rows, schemas.WINDOW_COUNTS)))
    assert predictions and all(0 <= row[-1] < math.inf for row in predictions)


def test_board_depth_covers_a_leader_ranked_last_on_every_board(spark, tmp_path):
    hours = [make_timestamp("00:00") + n * HOUR for n in range(3)]
    rows = [(ts, ts + HOUR, f"{ts.hour}-{n}", 2) for ts in hours for n in range(1600)]
    rows += [(ts, ts + HOUR, "steady", 1) for ts in (*hours, hours[0] + DAY)]
    inputs = awkward.write_input_tables(tmp_path, {"hourly_views": rows})
    _, expected = run_sql(inputs, trends.BOARD_DEPTH_NEEDED_SQL)
    assert sorted(row[1:] for row in expected) == [(3, 1, 1), (3072, 11, 4803)]
    assert_rows_equal(trends.board_depth_needed(spark, inputs), expected)


def test_power_law_fit_handles_ties_spanning_multiple_chunks(spark):
    counts = [30_000 // rank or 1 for rank in range(1, 45_001)]
    counts_df = make_df(
        spark, [("day", count) for count in counts], "day string, view_count bigint"
    )
    x = [math.log(rank) for rank in range(1, 45_001)]
    y = [math.log(count) for count in counts]
    slope, intercept = statistics.linear_regression(x, y)
    expected = ("day", 45_000, -slope, intercept, statistics.correlation(x, y) ** 2)
    assert_rows_equal(fit_power_law(counts_df, ["day"]), [expected])
