"""Predefined queries over a directory containing one ``NAME.parquet`` per input.

Every query takes ``(spark, sf_dir)`` and returns a DataFrame. A query that modifies a table works
on a copy in the session's scratch directory, so the inputs are never modified. Where a result can
be expressed in SQL, a DuckDB reference query is defined alongside it and the tests compare the two.
"""
