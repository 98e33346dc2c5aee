"""Jobs for hourly leaderboards, which share a store with other jobs' leaderboards."""

from pyspark.sql import DataFrame, SparkSession

from viewrank import schemas
from viewrank.functions.keys import is_hourly_board
from viewrank.operators.boards import (
    top_k_per_board,
    validate_export,
    entries_from_counts,
    entries_from_lines,
)
from viewrank.operators.checks import filter_valid, filter_rejected
from viewrank.operators.ordering import validate_k
from viewrank.sources import layouts
from viewrank.sources.changes import Change
from viewrank.sources.journal import Journal
from viewrank.sources.parquet import read_files
from viewrank.sources.tables import open_folder_table, read_table


def read_boards(spark: SparkSession, *, boards: str, k: int = 3) -> DataFrame:
    """Return the top k entries of every hourly leaderboard in the store."""
    return top_k_per_board(
        read_table(spark, boards, layouts.BOARDS).filter(is_hourly_board()), k
    )


def refresh_boards(
    spark: SparkSession, *, hourly: str, boards: str, k: int = 3
) -> DataFrame:
    """Rebuild all hourly leaderboards from the hourly table and return the top k of each."""
    validate_k(k)
    counts_df = read_table(spark, hourly, layouts.WINDOW_COUNTS)
    replace_hourly_boards(spark, boards, entries_from_counts(counts_df))
    return read_boards(spark, boards=boards, k=k)


def load_boards(
    spark: SparkSession, *, export: str, boards: str, quarantine: str, delivery: str
) -> None:
    """Rebuild all hourly leaderboards from exported text lines, quarantining malformed ones."""
    checked_df = validate_export(read_files(spark, export, schemas.COUNT_EXPORT))
    raw_rejected_df = filter_rejected(checked_df).select("received.*", "reason")
    Journal(spark, quarantine).append(raw_rejected_df, Change(delivery))
    replace_hourly_boards(spark, boards, entries_from_lines(filter_valid(checked_df)))


def replace_hourly_boards(
    spark: SparkSession, boards: str, entries_df: DataFrame
) -> None:
    """Atomically replace all hourly leaderboards, leaving other leaderboards unchanged."""
    table = open_folder_table(spark, boards, layouts.BOARDS)
    table.replace_partitions(entries_df, emptied=[layouts.HOURLY_BOARDS])
