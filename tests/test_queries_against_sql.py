"""Compare each query's output against its DuckDB reference SQL, where defined."""

import inspect

import pytest

from tests.helpers import assert_rows_equal, run_sql
from viewrank.plans.catalog import all_queries


def queries_with_reference_sql():
    for name, query in all_queries().items():
        statement = getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
        if statement:
            yield pytest.param(query, statement, id=name)


@pytest.mark.parametrize(("query", "statement"), list(queries_with_reference_sql()))
def test_query_matches_reference_sql(spark, inputs, query, statement):
    columns, expected = run_sql(inputs, statement)
    result_df = query(spark, inputs)
    assert result_df.columns == columns
    assert_rows_equal(result_df, expected)
