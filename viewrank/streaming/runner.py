"""Run streaming queries that apply each micro-batch to storage exactly once."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewrank.session import fixed_partition_count, overridden
from viewrank.sources.changes import Change
from viewrank.sources.files import HadoopFileSystem
from viewrank.sources.parquet import stream_files
from viewrank.sources.scratch import scratch_scope
from viewrank.sources.topics import stream_topic

_STREAM_SETTINGS = {
    # No job chains stateful operators, so the watermark can apply in the very next batch.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # Nothing is emitted when a window closes, so state eviction can wait until new data arrives.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_MOUNTED_CHECKPOINT_SETTINGS = {
    # On a mounted file system the default manager spawns shell commands for every rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and batch size limits for a streaming job.

    If ``every`` is unset, the job processes all available data and stops; with an interval like
    ``"30 seconds"`` it keeps running. ``max_files`` limits the batch size for file sources, and
    ``max_records`` for Kafka.
    """

    every: str | None = None
    max_files: int | None = 10_000
    max_records: int | None = None

    def topic(self, spark: SparkSession, location: str) -> DataFrame:
        """Read a topic as a stream, starting from its earliest record."""
        return stream_topic(spark, location, self.max_files, self.max_records)

    def files(self, spark: SparkSession, location: str, schema: str) -> DataFrame:
        """Read Parquet files as a stream."""
        return stream_files(spark, location, schema, self.max_files)


AVAILABLE_NOW = TriggerConfig()
# Files within a delivery are unordered, so splitting them across batches could make views late.
AVAILABLE_NOW_UNLIMITED = TriggerConfig(max_files=None)
PROCESSING_TIME_UNLIMITED = TriggerConfig(every="0 seconds", max_files=None)

# A group of independent jobs, each with all arguments bound except ``pace``.
Tier = Sequence[Callable[..., StreamingQuery]]


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Change], None],
    checkpoint: str,
    pace: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` for each micro-batch.

    An error in the callback fails the batch, which is replayed on restart. Each ``Change`` uses the
    checkpoint's query id as its writer id, so a restart keeps the same writer, while a new
    checkpoint, whose batch ids start at 0 again, gets a new one.
    """
    spark = stream.sparkSession
    fs = HadoopFileSystem(spark, checkpoint)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        writer_id = json.loads(fs.read_text(f"{checkpoint}/metadata"))["id"]
        with scratch_scope():
            process_batch(batch, Change(writer_id, batch_id))

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    sink = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(apply_batch)
        .trigger(**trigger)
    )
    settings = _STREAM_SETTINGS | (
        _MOUNTED_CHECKPOINT_SETTINGS if fs.is_mounted else {}
    )
    if output_mode == "update":
        settings["spark.sql.shuffle.partitions"] = str(fixed_partition_count(spark))
    # A query copies the session's settings when it starts.
    with overridden(spark, settings):
        return sink.option("checkpointLocation", checkpoint).start()


@contextmanager
def running(pace: TriggerConfig, *tiers: Tier) -> Iterator[list[StreamingQuery]]:
    """Start tiers of jobs in dependency order, and stop all queries when the context exits."""
    queries: list[StreamingQuery] = []
    with ExitStack() as stack:
        for tier in tiers:
            if pace.every is None:
                # availableNow queries only see data present at startup, so wait for upstream jobs.
                await_all_terminated(*queries)
            for job in tier:
                queries.append(job(pace=pace))
                stack.callback(queries[-1].stop)
        yield queries


def process_all_available(queries: Sequence[StreamingQuery]) -> None:
    """Block until the queries, ordered upstream first, have processed all available data."""
    for query in queries:
        # The first call can return based on a source poll that began before the call.
        query.processAllAvailable()
        query.processAllAvailable()


def await_all_terminated(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch while it is written to multiple sinks, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
