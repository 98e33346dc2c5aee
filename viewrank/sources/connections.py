"""JDBC and Kafka connection settings, kept out of URLs and command-line arguments.

They are stored in the session config: ``spark.viewrank.jdbc.<property>`` for a database's ``user``,
``password``, ``driver``, number of ``connections`` or any other property, and
``spark.viewrank.kafka.<property>`` for Kafka client properties.
"""

from pyspark.sql import SparkSession

from viewrank.sources.files import HadoopFileSystem

_CONF_PREFIX = "spark.viewrank."


def load_connection_settings(spark: SparkSession, path: str | None) -> None:
    """Load ``jdbc.<property>=value`` and ``kafka.<property>=value`` lines from an optional file."""
    lines = HadoopFileSystem(spark, path).read_text(path).splitlines() if path else []
    for line_number, line in enumerate(map(str.strip, lines), 1):
        if line and not line.startswith("#"):
            name, separator, value = line.partition("=")
            if not separator or not name.startswith(("jdbc.", "kafka.")):
                raise ValueError(
                    f"line {line_number} of {path} is no jdbc or kafka setting"
                )
            spark.conf.set(_CONF_PREFIX + name.strip(), value.strip())


def connection_settings(spark: SparkSession, connector: str) -> dict[str, str]:
    """Return the session's connection properties for ``jdbc`` or ``kafka``."""
    prefix = f"{_CONF_PREFIX}{connector}."
    settings = spark.conf.getAll.items()
    return {
        name.removeprefix(prefix): value
        for name, value in settings
        if name.startswith(prefix)
    }
