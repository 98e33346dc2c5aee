"""Serve incoming top-k calls from the pre-aggregated count tables instead of raw views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewrank import schemas
from viewrank.operators.calls import (
    STORED_PERIODS,
    answer_calls_from_counts,
    validate_calls,
)
from viewrank.operators.checks import filter_valid, filter_rejected
from viewrank.sources import layouts
from viewrank.sources.changes import Change
from viewrank.sources.journal import Journal
from viewrank.sources.tables import existing_table
from viewrank.streaming.runner import AVAILABLE_NOW, TriggerConfig, start

ANSWERS_SCHEMA = f"call_id bigint, place int, {schemas.WINDOW_COUNTS}"


def serve_calls(
    spark: SparkSession,
    *,
    calls: str,
    hourly: str,
    totals: str,
    answers: str,
    refusals: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Answer each top-k call in a stream exactly once from the stored hourly counts and totals.

    Each batch sees the current state of the tables and reads only the requested hours. Calls with
    an invalid k or period, or for minute counts, which are not stored, are written to ``refusals``.
    """
    hourly_table = existing_table(spark, hourly, layouts.WINDOW_COUNTS)
    totals_table = existing_table(spark, totals, layouts.TOTALS)
    answer_sink = Journal(spark, answers)
    rejection_sink = Journal(spark, refusals)

    def process_batch(batch: DataFrame, change: Change) -> None:
        rejection_sink.append(filter_rejected(batch), change)
        results = answer_calls_from_counts(
            filter_valid(batch), hourly_table.read_matching, totals_table.read()
        )
        answer_sink.append(results, change)

    call_stream = pace.files(spark, calls, schemas.TOPK_CALLS)
    return start(
        validate_calls(call_stream, STORED_PERIODS), process_batch, checkpoint, pace
    )
