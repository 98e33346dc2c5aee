"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from viewrank.session import is_local
from viewrank.sources.files import ManagedFolder
from viewrank.sources.parquet import write_files

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing :func:`scratch_scope` ends, or else until the application does.
    """
    folder = ManagedFolder(spark, _get_checkpoint_dir(spark), f"viewrank-{label}")
    scope = _scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.callback(folder.remove)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit so long-running jobs don't accumulate them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to a scratch directory and read it back.

    This truncates the lineage and gives Spark accurate size statistics, so a join broadcasts the
    result if it is below the session's broadcast threshold and shuffles it otherwise.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    write_files(df, path)
    return spark.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if is_local(spark):
        return tempfile.gettempdir()
    raise ValueError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
