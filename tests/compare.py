"""Compare Spark results with SQL run by DuckDB on the same data directory."""

from __future__ import annotations

import json
import math
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from spokehouse.schema import FLAT_TRIPS, TRIP_CSV, WAREHOUSE_TABLES

INPUT_TABLES = (TRIP_CSV, FLAT_TRIPS, *WAREHOUSE_TABLES)

DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir, f"{table.name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table.name)
    return connection


def select(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples in a deterministic order, nulls first."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return sorted(zip(*columns), key=_row_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def counted_work(spark: SparkSession, folder: Path) -> Iterator[Counter[str]]:
    """Collect task metrics for the jobs run in the block. The counter is populated on exit.

    It holds the rows ``read`` from files, the rows ``shuffled`` and the ``shuffled_bytes``, parsed
    from an event log in ``folder`` that covers only this block.
    """
    sc = spark.sparkContext._jsc.sc()
    log_name = uuid.uuid4().hex
    metrics = Counter()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf = conf.set("spark.eventLog.rolling.enabled", "false")
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        sc.applicationAttemptId(),
        spark._jvm.java.net.URI(folder.as_uri()),
        conf,
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / log_name).read_bytes().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["shuffled_bytes"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists hold the same rows in any order, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same schema and rows as the result of the query."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        spark_types = [
            DUCKDB_TO_SPARK_TYPES.get(str(sql_type), str(sql_type))
            for sql_type in result.types
        ]
        expected_dtypes = list(zip(result.columns, spark_types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
        assert_same_rows(collect_sorted_rows(df), result.fetchall())


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding errors cannot misalign the rows."""
    exact_values = [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ]
    float_values = [
        math.inf if math.isnan(v) else round(v, 7) for v in row if isinstance(v, float)
    ]
    return exact_values, float_values


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted
