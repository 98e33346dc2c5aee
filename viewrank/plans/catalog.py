"""Discover and run the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viewrank.plans import (
    boards,
    counts,
    intake,
    leaders,
    orderings,
    sketches,
    streams,
    tables,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    intake,
    counts,
    leaders,
    orderings,
    trends,
    tables,
    boards,
    sketches,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all predefined queries (the query modules' public functions), keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, *, name: str, inputs: str) -> DataFrame:
    """Run a predefined query on an input directory."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name!r}; there are: {', '.join(sorted(queries))}"
        )
    return queries[name](spark, inputs)
