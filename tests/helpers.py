"""Helpers for building test inputs and comparing results. All test timestamps are naive UTC."""

import math
import os
import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from viewrank.sources.inputs import INPUT_SCHEMAS, input_location

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_timestamp(time_of_day: str, day: str = "2024-01-01") -> datetime:
    return datetime.fromisoformat(f"{day}T{time_of_day}")


def make_arrow_table(rows, schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    arrays = {
        name: pa.array([row[index] for row in rows], _ARROW_TYPES[dtype])
        for index, (name, dtype) in enumerate(columns)
    }
    return pa.table(arrays)


def make_df(spark, rows, schema: str):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def append_parquet_file(folder: str, rows, schema: str, days_old: int = 0) -> str:
    """Add a Parquet file to ``folder`` with the latest mtime, unless backdated by ``days_old``."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    file_index = len(os.listdir(folder))
    temp_path = Path(folder, ".draft")
    pq.write_table(make_arrow_table(rows, schema), temp_path)
    os.utime(temp_path, (1_700_000_000 + file_index - days_old * 86_400,) * 2)
    temp_path.rename(Path(folder, f"{file_index:04d}.parquet"))
    return folder


def collect_rows(df) -> list[tuple]:
    return _table_to_tuples(df.toArrow())


def read_input_rows(folder: str, name: str) -> list[tuple]:
    return _table_to_tuples(pq.read_table(input_location(folder, name)))


def run_sql(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables in ``folder`` and return column names and rows."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            conn.read_parquet(input_location(folder, name)).create_view(name)
        result = conn.sql(query)
        return result.columns, _table_to_tuples(result.to_arrow_table())


def assert_rows_equal(df, expected) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    actual = collect_rows(df)
    expected = list(expected)
    if not any(dtype == "double" for _, dtype in df.dtypes):
        unexpected = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        assert not (unexpected or missing), (list(unexpected)[:5], list(missing)[:5])
        return
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        assert all(map(_is_close, left, right)), (left, right)


def get_executed_plan(df) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rpartition("\n+- == Initial Plan ==")[0] or plan


def get_output_row_counts(df, pattern: str) -> list[int]:
    """Execute ``df`` and return ``numOutputRows`` for each plan node matching ``pattern``."""

    def collect_counts(node) -> list[int]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return collect_counts(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return collect_counts(node.plan())
        children = node.children()
        child_counts = [
            count
            for n in range(children.size())
            for count in collect_counts(children.apply(n))
        ]
        matches = re.match(pattern, node.simpleString(100))
        return (
            [node.metrics().apply("numOutputRows").value(), *child_counts]
            if matches
            else child_counts
        )

    df.collect()
    return collect_counts(df._jdf.queryExecution().executedPlan())


def count_rows_on_disk(folder: str) -> int:
    """Count rows in all Parquet files under ``folder``, including files no longer in use."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*map(_column_to_list, table.columns)))


def _column_to_list(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        return column.to_numpy().tolist()
    if pa.types.is_nested(column.type):
        return list(map(_to_hashable, column.to_pylist()))
    return column.to_pylist()


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
