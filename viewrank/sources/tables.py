"""Open stored tables by location: a directory path or ``jdbc:<url>#<table>``."""

from pyspark.sql import DataFrame, SparkSession

from viewrank.sources.jdbc_table import JdbcTable
from viewrank.sources.layouts import TableLayout
from viewrank.sources.parquet_table import ParquetTable


def open_table(
    spark: SparkSession, location: str, layout: TableLayout
) -> ParquetTable | JdbcTable:
    """Open a table for ``read``, ``overwrite``, ``upsert`` or ``add``, creating it if missing."""
    table = _table_at(spark, location, layout)
    table.create()
    return table


def open_folder_table(
    spark: SparkSession, location: str, layout: TableLayout
) -> ParquetTable:
    """Like :func:`open_table`, for jobs that need partitions, which only Parquet tables support."""
    if location.startswith("jdbc:"):
        raise ValueError("this table has to be a folder")
    return open_table(spark, location, layout)


def existing_table(
    spark: SparkSession, location: str, layout: TableLayout
) -> ParquetTable | JdbcTable:
    """Open an existing table, or plain Parquet files with the same columns, for reading.

    Raises ``FileNotFoundError`` if the table is missing. Treating a mistyped location as an empty
    table could wipe downstream tables that are rebuilt from it.
    """
    table = _table_at(spark, location, layout)
    if not table.exists():
        raise FileNotFoundError(f"there is no table {location.rpartition('#')[2]}")
    return table


def read_table(spark: SparkSession, location: str, layout: TableLayout) -> DataFrame:
    """Read all rows of an :func:`existing_table`."""
    return existing_table(spark, location, layout).read()


def _table_at(
    spark: SparkSession, location: str, layout: TableLayout
) -> ParquetTable | JdbcTable:
    if location.startswith("jdbc:"):
        url, _, table_name = location.rpartition("#")
        if not url:
            raise ValueError("a database location must end in #<table>")
        return JdbcTable(spark, url, table_name, layout)
    return ParquetTable(spark, location, layout)
