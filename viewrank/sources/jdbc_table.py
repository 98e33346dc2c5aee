"""JDBC-backed count tables, for services that read from a relational database.

Executors load a batch into a staging table in parallel. The database then merges it and records
the change in one transaction, so failed batches roll back and replayed batches are skipped.
All statements use standard SQL. Timestamps are stored in UTC, in columns without a time zone.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from datetime import datetime
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from viewrank.functions import times
from viewrank.operators.joins import semi_join
from viewrank.sources.changes import Change
from viewrank.sources.connections import connection_settings
from viewrank.sources.layouts import TableLayout

_CHANGES_TABLE = "viewrank_changes"
_DRIVER_REGISTRY = "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"
_DEFAULT_CONNECTIONS = 8
_MIN_ROWS_PER_CONNECTION = 1000
# Transfer timestamps as TIMESTAMP_NTZ in UTC so that host time zones cannot shift them.
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TO_TIMESTAMP_NTZ = f"timestampadd(MICROSECOND, unix_micros({{0}}), {_EPOCH}) AS {{0}}"
_FROM_TIMESTAMP_NTZ = "CAST(concat(CAST({0} AS string), 'Z') AS timestamp) AS {0}"


class JdbcTable:
    """The table ``name`` in the database at ``url``, accessed with the session's JDBC settings."""

    def __init__(
        self, spark: SparkSession, url: str, name: str, layout: TableLayout
    ) -> None:
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
            raise ValueError(f"{name!r} is not a plain table name")
        self.layout = layout
        self._spark = spark
        self._url = url
        self._name = name
        self._properties = connection_settings(spark, "jdbc")
        self._connections = int(
            self._properties.pop("connections", _DEFAULT_CONNECTIONS)
        )
        self._columns = ", ".join(layout.types)
        self._text_keys = [
            column for column in layout.key if layout.types[column] == "string"
        ]

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self._has_table(self._name)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self._create(self._name, f"{self._definitions()}, PRIMARY KEY ({self._key()})")

    def read(self) -> DataFrame:
        """Read the full table in parallel, with one connection per key range."""
        return self._read([])

    def read_between(self, since: datetime | None, until: datetime | None) -> DataFrame:
        """Read windows starting in ``[since, until)``, pushing the filter down to the database."""
        predicates = [
            f"start_time {op} CAST('{times.to_utc(bound).replace(tzinfo=None)}' AS TIMESTAMP)"
            for op, bound in ((">=", since), ("<", until))
            if bound is not None
        ]
        return self._read(predicates)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read rows matching ``keys_df``, which must hold distinct full or partial keys."""
        return semi_join(self.read(), keys_df, keys_df.count())

    def overwrite(self, rows: DataFrame, change: Change | None = None) -> None:
        """Overwrite the table, unless ``change`` was already applied."""
        sql = f"INSERT INTO {self._name} ({self._columns}) SELECT {self._columns} FROM"
        self._apply(
            rows,
            change,
            lambda staging: [f"DELETE FROM {self._name}", f"{sql} {staging}"],
        )

    def upsert(self, rows: DataFrame, change: Change | None = None) -> None:
        """Insert new keys and update the values of existing ones."""
        self._apply(rows, change, lambda staging: [self._merge(staging, "s.{0}")])

    def add(self, increments_df: DataFrame, change: Change) -> None:
        """Insert new keys and increment existing values, unless ``change`` was already applied."""
        self._apply(
            increments_df,
            change,
            lambda staging: [self._merge(staging, "t.{0} + s.{0}")],
        )

    def _read(self, predicates: list[str]) -> DataFrame:
        reader = self._spark.read.option("fetchsize", 10_000).option(
            "preferTimestampNTZ", True
        )
        key_ranges = self._key_ranges(" AND ".join(predicates) or "1 = 1")
        df = reader.jdbc(
            self._url, self._name, predicates=key_ranges, properties=self._properties
        )
        return self.layout.conform(self._convert_times(df, _FROM_TIMESTAMP_NTZ))

    def _key_ranges(self, predicate: str) -> list[str]:
        """Build range predicates on the first key column to split matching rows about evenly."""
        column = self.layout.key[0]
        source = f"FROM {self._name} WHERE {predicate}"
        sorted_sql = f"SELECT {column} {source} ORDER BY {column}"
        numbered_sql = (
            f"SELECT {column}, ROW_NUMBER() OVER () - 1 AS n FROM ({sorted_sql}) o"
        )
        with self._transaction() as statement:
            (row_count,) = map(
                int, _fetch_first_column(statement, f"SELECT COUNT(*) {source}")
            )
            stride = max(
                _MIN_ROWS_PER_CONNECTION, math.ceil(row_count / self._connections)
            )
            sql = f"SELECT {column} FROM ({numbered_sql}) r WHERE n > 0 AND MOD(n, {stride}) = 0"
            bounds = (
                _fetch_first_column(statement, f"{sql} ORDER BY {column}")
                if row_count > stride
                else []
            )
        escaped = (
            bound.replace("'", "''")
            for bound in dict.fromkeys(bounds)
            if bound is not None
        )
        dtype = _to_sql_type(self.layout.types[column])
        clauses = [
            "1 = 0",
            *(f"{column} < CAST('{bound}' AS {dtype})" for bound in escaped),
            "1 = 1",
        ]
        return [
            f"{predicate} AND NOT ({lower}) AND {upper}"
            for lower, upper in pairwise(clauses)
        ]

    def _merge(self, staging_table: str, update_expr: str) -> str:
        # Some databases ignore trailing spaces. Comparing lengths makes ids that differ only by
        # trailing spaces fail with a key conflict there, instead of being silently merged.
        conditions = [f"s.{column} = t.{column}" for column in self.layout.key]
        conditions += [
            f"LENGTH(s.{column}) = LENGTH(t.{column})" for column in self._text_keys
        ]
        updates = ", ".join(
            f"{name} = {update_expr.format(name)}" for name in self.layout.values
        )
        insert_values = ", ".join(f"s.{column}" for column in self.layout.types)
        return (
            f"MERGE INTO {self._name} t USING {staging_table} s ON {' AND '.join(conditions)} "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({self._columns}) VALUES ({insert_values})"
        )

    def _apply(
        self,
        rows: DataFrame,
        change: Change | None,
        build_statements: Callable[[str], list[str]],
    ) -> None:
        if change is not None:
            self._create(
                _CHANGES_TABLE,
                "target VARCHAR(128), writer VARCHAR(128), change_no BIGINT, "
                "PRIMARY KEY (target, writer)",
            )
        with self._staged(rows) as staging_table, self._transaction() as statement:
            if change is None or self._note(statement, change):
                for sql in build_statements(staging_table):
                    statement.executeUpdate(sql)

    def _note(self, statement: JavaObject, change: Change) -> bool:
        source = f"FROM {_CHANGES_TABLE} WHERE target = '{self._name}' AND writer = '{change.writer}'"
        if _fetch_first_column(
            statement, f"SELECT 1 {source} AND change_no >= {change.number}"
        ):
            return False
        statement.executeUpdate(f"DELETE {source}")
        insert_values = f"'{self._name}', '{change.writer}', {change.number}"
        statement.executeUpdate(
            f"INSERT INTO {_CHANGES_TABLE} VALUES ({insert_values})"
        )
        return True

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        staged_df = self._convert_times(self.layout.conform(rows), _TO_TIMESTAMP_NTZ)
        writer = staged_df.repartition(self._connections, *self.layout.key).write
        exprs = [
            self._columns,
            *(f"LENGTH({name}) AS {name}_length" for name in self._text_keys),
        ]
        with self._own_table() as raw_table, self._own_table() as staging_table:
            writer.option("batchsize", 10_000).jdbc(
                self._url, raw_table, "append", self._properties
            )
            # Deduplicate, since a retried task may have inserted its rows twice.
            dedup_sql = f"SELECT DISTINCT {', '.join(exprs)} FROM {raw_table}"
            self._execute(
                f"INSERT INTO {staging_table} SELECT {self._columns} FROM ({dedup_sql}) d"
            )
            yield staging_table

    @contextmanager
    def _own_table(self) -> Iterator[str]:
        table = f"viewrank_stage_{uuid.uuid4().hex}"
        self._create(table, self._definitions())
        try:
            yield table
        finally:
            self._execute(f"DROP TABLE {table}")

    def _convert_times(self, df: DataFrame, template: str) -> DataFrame:
        dtypes = self.layout.types.items()
        return df.selectExpr(
            *(
                template.format(name) if dtype == "timestamp" else name
                for name, dtype in dtypes
            )
        )

    def _key(self) -> str:
        return ", ".join(self.layout.key)

    def _definitions(self) -> str:
        dtypes = self.layout.types.items()
        return ", ".join(f"{name} {_to_sql_type(dtype)}" for name, dtype in dtypes)

    def _create(self, table: str, definitions: str) -> None:
        if not self._has_table(table):
            self._execute(f"CREATE TABLE {table} ({definitions})")

    def _has_table(self, table: str) -> bool:
        with self._transaction() as statement:
            connection = statement.getConnection()
            metadata = connection.getMetaData()
            identifier = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            )
            return metadata.getTables(
                None, connection.getSchema(), identifier, None
            ).next()

    def _execute(self, sql: str) -> None:
        with self._transaction() as statement:
            statement.executeUpdate(sql)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        jvm = self._spark._jvm
        properties = getattr(jvm, "java.util.Properties")()
        properties.putAll(self._properties)
        if "driver" in self._properties:
            getattr(jvm, _DRIVER_REGISTRY).register(self._properties["driver"])
        driver_manager = getattr(jvm, "java.sql.DriverManager")
        with closing(driver_manager.getConnection(self._url, properties)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _to_sql_type(spark_type: str) -> str:
    return "VARCHAR(32000)" if spark_type == "string" else spark_type.upper()


def _fetch_first_column(statement: JavaObject, query: str) -> list[str | None]:
    with closing(statement.executeQuery(query)) as result_set:
        return [result_set.getString(1) for _ in iter(result_set.next, False)]
