"""Distribute this package to the executors, for operators that run Python code there."""

import io
import zipfile
from contextvars import Context
from pathlib import Path

from pyspark.sql import SparkSession

from viewrank.sources.files import HadoopFileSystem
from viewrank.sources.scratch import scratch_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = "viewrank-tasks.zip"


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors without installing it, once per application."""
    if any(file.endswith(_ARCHIVE_NAME) for file in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    # Create the archive outside any scratch scope, since executors that start later also fetch it.
    archive_path = f"{Context().run(scratch_folder, spark, 'code')}/{_ARCHIVE_NAME}"
    HadoopFileSystem(spark, archive_path).publish_bytes(archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)
