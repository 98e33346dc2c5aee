"""Ingestion queries: requests, topics and the self-view filter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank import schemas
from viewrank.jobs.archive import republish_archive
from viewrank.operators.audits import count_key_mismatches, request_funnel
from viewrank.operators.checks import filter_rejected
from viewrank.operators.records import validate_records, validate_requests, decode_views
from viewrank.plans.workspace import Workspace
from viewrank.sources.inputs import read_input
from viewrank.sources.parquet import read_files
from viewrank.streaming.intake import filter_self_views, ingest_requests
from viewrank.streaming.runner import await_all_terminated

_POSITION = ("msg_partition", "msg_offset")
_PUBLISHED = ("key_text", "value_text", "user_id", "owner_id", "viewed_at")


def ingest_view_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the raw requests and decode the published records."""
    workspace = Workspace(spark, sf_dir)
    topic = workspace.output("view_topic")
    job = ingest_requests(
        spark,
        requests=workspace.input("view_requests"),
        topic=topic,
        quarantine=workspace.output("quarantine"),
        checkpoint=workspace.output("checkpoint"),
    )
    await_all_terminated(job)
    return _read_published_views(spark, topic).select(
        F.col("msg_offset").alias("request_id"), *_PUBLISHED
    )


def republish_archived_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill a view topic from the archive and decode the published records."""
    workspace = Workspace(spark, sf_dir)
    topic = workspace.output("view_topic")
    republish_archive(
        spark,
        archive=workspace.input("view_events"),
        topic=topic,
        quarantine=workspace.output("quarantine"),
        delivery="view_events",
    )
    return _read_published_views(spark, topic).select(*_PUBLISHED)


def relay_filtered_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the self-view filter on the view topic and return the forwarded records."""
    workspace = Workspace(spark, sf_dir)
    filtered_topic = workspace.output("filtered_topic")
    job = filter_self_views(
        spark,
        topic=workspace.input("video_views"),
        filtered_topic=filtered_topic,
        audit_log=workspace.output("audit_log"),
        checkpoint=workspace.output("checkpoint"),
    )
    await_all_terminated(job)
    return read_files(spark, filtered_topic, schemas.TOPIC_RECORDS).drop("appended_at")


def rejected_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the requests rejected at ingestion, with reasons, to help identify faulty clients."""
    validated = validate_requests(read_input(spark, sf_dir, "view_requests"))
    return filter_rejected(validated).select("request_id", "reason", "body")


def ingest_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each hour's requests into rejected requests, self-views and counted views."""
    return request_funnel(read_input(spark, sf_dir, "view_requests"))


def self_view_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the records the filter drops as true self-views, missing ids or malformed."""
    validated = validate_records(read_input(spark, sf_dir, "video_views"))
    return filter_rejected(validated).select(
        *_POSITION, "user_id", "video_id", "reason"
    )


def decode_filtered_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode the filtered topic into typed columns, with null for unparseable values."""
    id_cols = ["user_id", "video_id"]
    views = decode_views(read_input(spark, sf_dir, "filtered_views"), id_cols)
    return views.select(*_POSITION, *id_cols, "viewed_at")


def topic_key_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records that are not keyed by video id in each partition of the view topic."""
    return count_key_mismatches(read_input(spark, sf_dir, "video_views"))


def _read_published_views(spark: SparkSession, topic: str) -> DataFrame:
    text_cols = {
        f"{field}_text": F.col(f"msg_{field}").cast("string")
        for field in ("key", "value")
    }
    return decode_views(read_files(spark, topic, schemas.TOPIC_RECORDS)).withColumns(
        text_cols
    )
