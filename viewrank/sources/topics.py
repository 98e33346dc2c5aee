"""Topic sources and sinks: ``kafka://host:port[,host:port]/name`` or a file-backed directory.

Both read and write keyed records with the ``schemas.TOPIC_RECORDS`` schema. Kafka requires Spark's
``spark-sql-kafka`` package on the classpath.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank import schemas
from viewrank.sources.changes import Change
from viewrank.sources.connections import connection_settings
from viewrank.sources.journal import Journal
from viewrank.sources.parquet import stream_files

logger = logging.getLogger(__name__)

_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, accessed using the client properties in ``settings``."""

    servers: str
    name: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def at(
        cls, location: str, settings: Mapping[str, str] | None = None
    ) -> "KafkaTopic":
        """Parse a ``kafka://`` location into a topic."""
        servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
        if not servers or not name:
            raise ValueError(f"expected kafka://host:port/topic, got {location!r}")
        return cls(servers, name, settings or {})

    def client_options(self) -> dict[str, str]:
        """Return the options that Spark passes to its Kafka consumers and producers."""
        properties = {**self.settings, "bootstrap.servers": self.servers}
        return {f"kafka.{name}": value for name, value in properties.items()}

    def source_options(self, max_records: int | None = None) -> dict[str, str]:
        """Return the options for reading the topic from the earliest offset."""
        rate_limit = {"maxOffsetsPerTrigger": str(max_records)} if max_records else {}
        return {
            **self.client_options(),
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **rate_limit,
        }

    def append(self, records: DataFrame, change: Change) -> bool:
        """Publish the records. Delivery is at-least-once, as Kafka cannot detect a replay."""
        options = {**self.client_options(), "topic": self.name}
        to_kafka_columns(records).write.format("kafka").options(**options).save()
        logger.info("sent %s to the topic %s", change, self.name)
        return True


def from_kafka_columns(messages: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the topic record schema."""
    return messages.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def to_kafka_columns(records: DataFrame) -> DataFrame:
    """Select the key and value for Spark's Kafka sink; the broker assigns the other fields."""
    return records.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def stream_topic(
    spark: SparkSession,
    location: str,
    max_files: int | None = None,
    max_records: int | None = None,
) -> DataFrame:
    """Stream a topic from its earliest record.

    Batch size is limited by ``max_files`` for file-backed topics and ``max_records`` for Kafka.
    """
    if location.startswith(_KAFKA_SCHEME):
        topic = KafkaTopic.at(location, connection_settings(spark, "kafka"))
        options = topic.source_options(max_records)
        return from_kafka_columns(
            spark.readStream.format("kafka").options(**options).load()
        )
    return stream_files(spark, location, schemas.TOPIC_RECORDS, max_files)


def topic_sink(spark: SparkSession, location: str) -> KafkaTopic | Journal:
    """Return a Kafka or file-backed sink to ``append`` records to."""
    if location.startswith(_KAFKA_SCHEME):
        return KafkaTopic.at(location, connection_settings(spark, "kafka"))
    return Journal(spark, location)
