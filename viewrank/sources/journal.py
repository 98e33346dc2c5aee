"""Append-only Parquet datasets: quarantines, audit logs, change logs and file-based topics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from viewrank.sources.changes import Change
from viewrank.sources.files import HadoopFileSystem, stage
from viewrank.sources.parquet import write_files

logger = logging.getLogger(__name__)


class Journal:
    """A dataset with one directory per change. Read it with ``read_files`` or ``stream_files``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location
        self._files = HadoopFileSystem(spark, location)
        self._files.make_folder(location)

    def entry(self, change: Change) -> str:
        """Return the directory that holds a change's rows once they are committed."""
        return f"{self._location}/change-{change.writer}-{change.number:010d}"

    def append(self, df: DataFrame, change: Change) -> bool:
        """Append ``df`` unless ``change`` was already applied; return whether it was written.

        Entries are committed atomically and are immutable, so a stream reading the journal sees
        each row exactly once.
        """
        entry_path = self.entry(change)
        if self._files.exists(entry_path):
            logger.info("%s already holds %s", self._location, change)
            return False
        with stage(self._spark, self._location) as staging_dir:
            write_files(df, f"{staging_dir}/rows")
            self._files.publish(f"{staging_dir}/rows", entry_path)
        return True
