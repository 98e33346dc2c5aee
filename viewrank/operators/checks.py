"""Validation helpers that tag rows with a rejection ``reason`` or null, so none is silently lost."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.schemas import MAX_STORED_ID_LENGTH


def with_rejection_reason(df: DataFrame, *reasons: Column) -> DataFrame:
    """Add a ``reason`` column holding the first rejection reason that applies to each row."""
    return df.withColumn("reason", F.coalesce(*reasons))


def missing_column_reason(columns: Sequence[str]) -> Column:
    """Return the reason ``no_<column>`` for the first of ``columns`` that is null."""
    return F.coalesce(*(F.when(F.col(name).isNull(), f"no_{name}") for name in columns))


def id_too_long() -> Column:
    """Return the reason ``id_too_long`` if ``video_id`` exceeds the totals table's length limit."""
    return F.when(F.length("video_id") > MAX_STORED_ID_LENGTH, "id_too_long")


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reason`` column."""
    return validated.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, each with its ``reason``."""
    return validated.filter(F.col("reason").isNotNull())


def select_with_pushdown_barrier(
    df: DataFrame, columns: Sequence[str], derived: Mapping[str, Column]
) -> DataFrame:
    """Select ``columns`` and add expensive ``derived`` ones, blocking predicate pushdown on those.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    re-parse the text for every reference. Filters on a generator's output are not pushed down.
    """
    fields = F.struct(*(column.alias(name) for name, column in derived.items()))
    return df.select(*columns, F.inline(F.array(fields)))
