"""Ingestion jobs that publish requests as topic records and filter out self-views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewrank import schemas
from viewrank.operators.checks import filter_valid, filter_rejected
from viewrank.operators.records import (
    validate_records,
    validate_requests,
    encode_views,
    with_arrival_time,
)
from viewrank.sources.changes import Change
from viewrank.sources.journal import Journal
from viewrank.sources.topics import topic_sink
from viewrank.streaming.runner import AVAILABLE_NOW, TriggerConfig, cached, start


def ingest_requests(
    spark: SparkSession,
    *,
    requests: str,
    topic: str,
    quarantine: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Validate raw requests and publish them with their arrival timestamp, keyed by video.

    Rejected requests are written to ``quarantine`` with the rejection reason. File-backed topics
    use the request id as the record offset.
    """
    view_sink = topic_sink(spark, topic)
    quarantine_sink = Journal(spark, quarantine)
    request_stream = pace.files(spark, requests, schemas.VIEW_REQUESTS)

    def process_batch(batch: DataFrame, change: Change) -> None:
        with cached(batch):
            quarantine_sink.append(
                filter_rejected(batch).select(*request_stream.columns, "reason"), change
            )
            views = with_arrival_time(filter_valid(batch))
            view_sink.append(
                encode_views(views, F.col("request_id"), F.col("viewed_at")), change
            )

    rejected_body = F.when(F.col("reason").isNotNull(), F.col("body"))
    return start(
        validate_requests(request_stream).withColumn("body", rejected_body),
        process_batch,
        checkpoint,
        pace,
    )


def filter_self_views(
    spark: SparkSession,
    *,
    topic: str,
    filtered_topic: str,
    audit_log: str,
    checkpoint: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Forward all records except self-views to ``filtered_topic``, byte for byte.

    Every dropped record is written to ``audit_log`` with its ids and rejection reason.
    """
    filtered_sink = topic_sink(spark, filtered_topic)
    audit_sink = Journal(spark, audit_log)
    records = pace.topic(spark, topic)

    def process_batch(batch: DataFrame, change: Change) -> None:
        with cached(batch):
            audit_sink.append(filter_rejected(batch), change)
            filtered_sink.append(filter_valid(batch).select(*records.columns), change)

    return start(validate_records(records), process_batch, checkpoint, pace)
