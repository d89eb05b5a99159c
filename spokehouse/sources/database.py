"""Read and write relational database tables over JDBC.

JDBC converts timestamps using each JVM's time zone, which shifts values in a daylight-saving gap.
Timestamps are therefore transferred as strings in both directions and cast by the database.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, when

from spokehouse.concurrency import map_concurrently
from spokehouse.schema import TableSpec
from spokehouse.scratch import ScratchDirectory
from spokehouse.session import is_local

SETTINGS_PREFIX = "spark.spokehouse.jdbc."

# SQLSTATE codes for "no such table": PostgreSQL; MySQL, H2 and ODBC; Derby.
_TABLE_NOT_FOUND_SQL_STATES = {"42P01", "42S02", "42X05"}

# SQLSTATE that Derby raises after successfully shutting down or dropping a database.
_DATABASE_CLOSED_SQL_STATE = "08006"

# Number of buckets per pass of the key histogram used to partition a read.
_NUM_BUCKETS = 1024

# Fallback SQL type names, used when the JDBC dialect does not define its own mapping.
_JDBC_TYPE_MAPPING = {
    "double": "DOUBLE PRECISION",
    "string": "TEXT",
    "timestamp_ntz": "TIMESTAMP",
}

_TIMESTAMP_TEXT_TYPE = "CHAR(29)"


class IncompleteExportError(RuntimeError):
    """Raised when a database table does not contain the expected rows."""


@dataclass(frozen=True)
class TableConstraints:
    """A table's primary key, unique, foreign key and string length constraints."""

    primary_key: Sequence[str] = ()
    unique: Sequence[Sequence[str]] = ()
    references: Mapping[str, TableSpec] = field(default_factory=dict)
    lengths: Mapping[str, int] = field(default_factory=dict)


def _get_sql_state(error: Py4JJavaError) -> str | None:
    cause = error.java_exception
    while cause is not None:
        if "getSQLState" in dir(cause):
            return cause.getSQLState()
        cause = cause.getCause()
    return None


def _get_timestamp_columns(table: TableSpec) -> list[str]:
    return [
        name for name, sql_type in table.columns.items() if sql_type == "timestamp_ntz"
    ]


def _build_temp_table_spec(table: TableSpec) -> TableSpec:
    type_overrides = dict.fromkeys(_get_timestamp_columns(table), "string")
    return TableSpec(
        f"inbox_{uuid.uuid4().hex}",
        {"row_no": "bigint", **table.columns, **type_overrides},
    )


@dataclass(frozen=True)
class JdbcDatabase:
    """A database at a JDBC ``url``; ``options`` holds properties such as ``user`` and ``password``.

    A read or write opens at most ``connections`` connections per table.
    """

    spark: SparkSession
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_call: int = 10_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> JdbcDatabase:
        """The database that the session's ``spark.spokehouse.jdbc.url`` names.

        Every other setting with that prefix is a JDBC option, which keeps passwords in Spark's
        configuration and out of command lines. ``numPartitions`` gives the connections.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise ValueError(f"set {SETTINGS_PREFIX}url to name the database")
        url = options.pop("url")
        connections = options.pop("numPartitions", cls.connections)
        return cls(spark, url, options, int(connections))

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and read its result over a single connection."""
        return self._reader().option("query", sql).load()

    def exists(self, table: TableSpec) -> bool:
        """Return whether the table exists. Other errors, such as a failed login, are re-raised."""
        try:
            self._whole(table)
        except Py4JJavaError as error:
            if _get_sql_state(error) in _TABLE_NOT_FOUND_SQL_STATES:
                return False
            raise
        return True

    def count(self, table: TableSpec) -> int:
        """Return the table's row count, computed by the database."""
        return self.query(f"SELECT COUNT(*) AS n FROM {table.name}").collect()[0][0]

    def read(self, table: TableSpec, columns: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or a subset of its columns. A missing table is read as empty.

        If the first column is an integer key, the read is partitioned into key ranges with similar
        row counts. Otherwise it is partitioned by the minute of the first timestamp column, if any.
        """
        output_spec = table.without(
            *(set(table.columns) - set(columns or table.columns))
        )
        if not self.exists(table):
            return output_spec.empty(self.spark)
        db_dtypes = self._whole(table).dtypes
        if self._shifts_times and any(
            sql_type.startswith("timestamp") for _, sql_type in db_dtypes
        ):
            raise RuntimeError(
                f"Derby would shift the times of {table.name}; run the JVM in UTC"
            )
        quoted = {name.lower(): self._quoted([name]) for name, _ in db_dtypes}

        exprs = {name: quoted[name] for name in table.columns if name in quoted}
        ts_cols = [name for name in exprs if table.columns[name] == "timestamp_ntz"]
        for name in ts_cols:
            exprs[name] = (
                f"CAST({quoted[name]} AS {_TIMESTAMP_TEXT_TYPE}) AS {quoted[name]}"
            )
        predicates = None
        if table.columns[table.row_key] == "bigint":
            predicates = self._key_ranges(table, quoted[table.row_key])
        elif ts_cols:
            minute = (
                f"COALESCE(CAST({{fn MINUTE({quoted[ts_cols[0]]})}} AS INTEGER), 0)"
            )
            exprs["part_no"] = f"MOD({minute}, {self.connections}) AS part_no"
            predicates = [
                f"part_no = {partition_id}" for partition_id in range(self.connections)
            ]
        subquery = f"(SELECT {', '.join(exprs.values())} FROM {table.name}) listed"
        return output_spec.conform(
            self._reader().jdbc(self.url, subquery, predicates=predicates).toDF(*exprs)
        )

    def columns(self, table: TableSpec) -> list[str]:
        """Return the table's actual column names in the database, in lowercase."""
        return [name.lower() for name in self._whole(table).columns]

    def create(
        self, table: TableSpec, constraints: TableConstraints = TableConstraints()
    ) -> None:
        """Create the table with the given constraints if it does not exist."""
        if self.exists(table):
            return
        types = {
            name: self._column_type(sql_type)
            for name, sql_type in table.columns.items()
        }
        lengths = constraints.lengths
        types |= {
            name: f"VARCHAR({lengths[name]})" for name in types if name in lengths
        }
        clauses = [
            f"{self._quoted([name])} {sql_type}" for name, sql_type in types.items()
        ]
        if constraints.primary_key:
            clauses.append(f"PRIMARY KEY ({self._quoted(constraints.primary_key)})")
        # Derby ignores trailing spaces in comparisons, so add string lengths to its unique keys.
        derby_key_cols = {
            name for columns in constraints.unique for name in columns if self._is_derby
        }
        length_cols = {
            name: f"{name}_size"
            for name in sorted(derby_key_cols)
            if table.columns[name] == "string"
        }
        for name, length_col in length_cols.items():
            length_expr = f"LENGTH({self._quoted([name])})"
            clauses.append(
                f"{self._quoted([length_col])} INTEGER GENERATED ALWAYS AS ({length_expr})"
            )
        for columns in constraints.unique:
            unique_cols = [
                *columns,
                *(length_cols[name] for name in columns if name in length_cols),
            ]
            clauses.append(f"UNIQUE ({self._quoted(unique_cols)})")
        for name, parent in constraints.references.items():
            target = f"{parent.name} ({self._quoted([parent.row_key])})"
            clauses.append(f"FOREIGN KEY ({self._quoted([name])}) REFERENCES {target}")
        self.execute(f"CREATE TABLE {table.name} ({', '.join(clauses)})")

    def append(self, table: TableSpec, df: DataFrame) -> None:
        """Atomically insert rows by column name, creating the table if it does not exist."""
        self.append_together([(table, df)])

    def append_together(self, batches: Iterable[tuple[TableSpec, DataFrame]]) -> None:
        """Append to multiple tables, in the given order, in a single transaction.

        Spark writes each batch to a temp table, which the database then copies into the target.
        """
        with ExitStack() as stack:
            temp_writes, insert_statements = [], []
            for table, df in batches:
                temp_table = _build_temp_table_spec(table)
                self.create(table)
                self.create(temp_table)
                stack.callback(self.execute, f"DROP TABLE {temp_table.name}")
                temp_writes.append((temp_table, table.conform(df)))
                insert_statements.append(self._move(temp_table, table))
            map_concurrently(self.spark, lambda args: self._fill(*args), temp_writes)
            self.execute(*insert_statements)

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        with ExitStack() as stack:
            stack.callback(connection.close)
            connection.setAutoCommit(False)
            stack.callback(connection.rollback)
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    def _move(self, temp_table: TableSpec, table: TableSpec) -> str:
        """Build the INSERT that copies a temp table into ``table``, casting timestamp strings."""
        timestamp_type = self._column_type("timestamp_ntz")
        exprs = {name: self._quoted([name]) for name in table.columns}
        for name in _get_timestamp_columns(table):
            exprs[name] = (
                f"CAST(CAST({exprs[name]} AS {_TIMESTAMP_TEXT_TYPE}) AS {timestamp_type})"
            )
        return (
            f"INSERT INTO {table.name} ({self._quoted(table.columns)})"
            f" SELECT {', '.join(exprs.values())} FROM {temp_table.name}"
        )

    def _fill(self, temp_table: TableSpec, df: DataFrame) -> None:
        """Write each row to the temp table exactly once.

        Tasks commit independently, so a task retried after losing its executor post-commit inserts
        duplicates. All copies of those rows are deleted, and the rows are written again.
        """
        # Many databases cannot store NaN or infinity.
        double_cols = (
            name
            for name, sql_type in temp_table.columns.items()
            if sql_type == "double"
        )
        finite_exprs = {
            name: when(F.abs(name) < math.inf, col(name)) for name in double_cols
        }
        indexed_df = df.withColumns(
            {**finite_exprs, "row_no": monotonically_increasing_id()}
        )
        with ScratchDirectory(self.spark) as scratch:
            indexed_df, stats = scratch.measure(
                temp_table.conform(indexed_df), expected=F.count("*")
            )
            self._send(temp_table, indexed_df)
            if self.count(temp_table) > stats.expected:
                key_col = self._quoted(["row_no"])
                duplicates_sql = f"SELECT {key_col} FROM {temp_table.name} GROUP BY {key_col} HAVING COUNT(*) > 1"
                self.execute(
                    f"DELETE FROM {temp_table.name} WHERE {key_col} IN ({duplicates_sql})"
                )
                existing_df = scratch.materialize(self.read(temp_table, ["row_no"]))
                self._send(
                    temp_table, indexed_df.join(existing_df, "row_no", "left_anti")
                )
        if (actual_count := self.count(temp_table)) != stats.expected:
            raise IncompleteExportError(
                f"{actual_count} rows reached the database, not {stats.expected}"
            )

    def _send(self, temp_table: TableSpec, df: DataFrame) -> None:
        writer = df.write.options(
            batchsize=self.rows_per_call, numPartitions=self.connections
        )
        writer.options(**self.options).jdbc(self.url, temp_table.name, mode="append")

    @property
    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def _shifts_times(self) -> bool:
        """Whether this is Derby on a non-UTC JVM.

        Derby formats timestamps in the JVM time zone, so outside UTC it must store them as strings.
        """
        java_time = self.spark._jvm.java.time
        is_utc = (
            java_time.ZoneId.systemDefault()
            .normalized()
            .equals(java_time.ZoneOffset.UTC)
        )
        return self._is_derby and not is_utc

    def _quoted(self, names: Iterable[str]) -> str:
        return ", ".join(map(self._dialect.quoteIdentifier, names))

    def _column_type(self, sql_type: str) -> str:
        if sql_type == "timestamp_ntz" and self._shifts_times:
            return _TIMESTAMP_TEXT_TYPE
        spark_type = self.spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(
            sql_type
        )
        dialect_type = self._dialect.getJDBCType(spark_type)
        fallback_type = _JDBC_TYPE_MAPPING.get(sql_type, sql_type.upper())
        return (
            dialect_type.get().databaseTypeDefinition()
            if dialect_type.isDefined()
            else fallback_type
        )

    def _whole(self, table: TableSpec) -> DataFrame:
        return self._reader().option("dbtable", table.name).load()

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format("jdbc")
        reader = reader.options(
            url=self.url, fetchsize=self.rows_per_call, preferTimestampNTZ=True
        )
        return reader.options(**self.options)

    def _key_ranges(self, table: TableSpec, key_col: str) -> list[str]:
        """Build disjoint partition predicates that cover all rows and have similar row counts.

        Spark's built-in partitioning uses equal-width ranges, which sparse keys leave mostly empty.
        """
        stats_sql = (
            f"MIN({key_col}) AS low, MAX({key_col}) AS high, COUNT({key_col}) AS n"
        )
        low, high, total = self.query(
            f"SELECT {stats_sql} FROM {table.name}"
        ).collect()[0]
        rows_per_partition = math.ceil(total / self.connections)

        bounds, cumulative_rows = [], 0
        for min_key, _, row_count in (
            self._histogram(table, key_col, low, high, rows_per_partition)
            if total
            else ()
        ):
            if cumulative_rows >= rows_per_partition * (len(bounds) + 1):
                bounds.append(min_key)
            cumulative_rows += row_count
        if not bounds:
            return ["1 = 1"]
        inner_ranges = [
            f"{key_col} >= {start} AND {key_col} < {end}"
            for start, end in pairwise(bounds)
        ]
        return [
            f"({key_col} < {bounds[0]} OR {key_col} IS NULL)",
            *inner_ranges,
            f"{key_col} >= {bounds[-1]}",
        ]

    def _histogram(
        self, table: TableSpec, key_col: str, low: int, high: int, max_rows: int
    ) -> Iterator[Row]:
        """Yield (min key, max key, row count) for each histogram bucket, in key order.

        Buckets larger than ``max_rows`` are split recursively unless they hold a single key.
        """
        width = (high - low) // _NUM_BUCKETS + 1
        buckets = self.query(
            "SELECT MIN(k) AS low, MAX(k) AS high, COUNT(*) AS n"
            f" FROM (SELECT {key_col} AS k, {key_col} - MOD({key_col}, {width}) AS bucket FROM {table.name}"
            f" WHERE {key_col} BETWEEN {low} AND {high}) bucketed GROUP BY bucket"
        )
        for bucket in sorted(buckets.collect()):
            min_key, max_key, row_count = bucket
            if row_count > max_rows and min_key < max_key:
                yield from self._histogram(table, key_col, min_key, max_key, max_rows)
            else:
                yield bucket


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[JdbcDatabase]:
    """Yield an in-memory Derby database for trial runs, dropped when the ``with`` block exits."""
    if not is_local(spark):
        raise RuntimeError(
            "executors cannot reach an embedded database; name one by its JDBC URL"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:trips_{uuid.uuid4().hex}"
    database = JdbcDatabase(spark, url)
    replace(database, url=f"{url};create=true").query("VALUES 1")
    try:
        yield database
    finally:
        try:
            replace(database, url=f"{url};drop=true").query("VALUES 1")
        except Py4JJavaError as error:
            if _get_sql_state(error) != _DATABASE_CLOSED_SQL_STATE:
                raise


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[JdbcDatabase]:
    """Yield the database configured in the session, falling back to an embedded one."""
    if spark.conf.get(f"{SETTINGS_PREFIX}url", None):
        yield JdbcDatabase.from_settings(spark)
    else:
        with embedded_database(spark) as database:
            yield database
