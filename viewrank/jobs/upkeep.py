"""Table maintenance jobs: load data, read a table and list its unreferenced files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from viewrank.sources import layouts
from viewrank.sources.layouts import TableLayout, Partitioning
from viewrank.sources.parquet_table import ParquetTable
from viewrank.sources.tables import open_table, read_table


def load_table(
    spark: SparkSession,
    *,
    kind: str,
    source: str,
    table: str,
    partitioning: Partitioning | None = None,
) -> None:
    """Overwrite a table with data from plain Parquet files or another table.

    ``partitioning`` applies to new tables. Prefer hourly partitions for high-volume window counts.
    """
    layout = _get_layout(kind)
    if partitioning is not None:
        if not (partitioning.is_by_time and layout.partitioning.is_by_time):
            raise ValueError(
                "only tables of windows have a choice, between day and hour"
            )
        layout = replace(layout, partitioning=partitioning)
    source_df = read_table(spark, source, layout)
    open_table(spark, table, layout).overwrite(source_df)


def show_table(spark: SparkSession, *, kind: str, table: str) -> DataFrame:
    """Read the current contents of a stored table."""
    return read_table(spark, table, _get_layout(kind))


def list_leftovers(spark: SparkSession, *, kind: str, table: str) -> DataFrame:
    """List a table's unreferenced directories and version files for manual cleanup."""
    unused_paths = ParquetTable(spark, table, _get_layout(kind)).leftovers()
    return spark.createDataFrame(
        [(location,) for location in unused_paths], "location string"
    )


def _get_layout(kind: str) -> TableLayout:
    if kind not in layouts.LAYOUTS_BY_NAME:
        raise ValueError(
            f"unknown kind of table {kind!r}; there are: {', '.join(layouts.LAYOUTS_BY_NAME)}"
        )
    return layouts.LAYOUTS_BY_NAME[kind]
