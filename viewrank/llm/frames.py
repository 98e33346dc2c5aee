"""Shared DataFrame helpers for the text operators. None of them runs Python on executors."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.operators.joins import broadcast_if_small, join_null_safe
from viewrank.session import overridden
from viewrank.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no column in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files as soon as each action completes."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared storage, clean up its shuffle files and read it back."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df, label)


def small_or_shuffled(df: DataFrame) -> DataFrame:
    """Mark a materialized, narrow DataFrame for broadcast if its row count is small enough."""
    return broadcast_if_small(df, df.count())


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, for cross-document operators that need a unique key.

    Drops rows with a null id and keeps the row with the lexicographically greatest text per id.
    Duplicate detection reads only the id column, and full rows are shuffled only for duplicate ids.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    duplicate_ids = store(duplicate_ids, "repeated-ids")
    count = duplicate_ids.count()
    if not count:
        return valid_docs
    duplicate_ids = broadcast_if_small(duplicate_ids, count)
    row_struct = F.struct("*")
    max_row = F.max_by(
        row_struct, F.struct(text_or_empty(), F.to_json(row_struct))
    ).alias("row")
    deduplicated = (
        valid_docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_row)
    )
    unique_docs = valid_docs.join(
        duplicate_ids, valid_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    return unique_docs.unionByName(deduplicated.select("row.*"))


def with_prefix_sums(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_before``, the exclusive prefix sum of each value column within its group.

    Rows are range-partitioned and summed within each partition, then offset by the totals of
    preceding partitions, so large groups are spread across tasks. ``order_by`` must define a
    total ordering.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = store(partitioned, "ranges")

    def sum_preceding(value: Column, window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(frame), F.lit(0))

    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    partition_window = Window.partitionBy(*group_cols, "_range").orderBy(*order_by)
    offsets = partitioned.groupBy(*group_cols, "_range").agg(
        *(
            sum_preceding(F.sum(name), group_window).alias(f"_shift_{name}")
            for name in value_cols
        )
    )
    prefix_sums = (
        (F.col(f"_shift_{name}") + sum_preceding(F.col(name), partition_window)).alias(
            f"{name}_before"
        )
        for name in value_cols
    )
    return join_null_safe(partitioned, offsets, [*group_cols, "_range"]).select(
        *df.columns, *prefix_sums
    )
