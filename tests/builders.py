"""Helpers for building small test inputs. All trips, stations and files here are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from spokehouse import Warehouse
from spokehouse.schema import STAGING, TRIP_COLUMNS, TRIP_CSV, TableSpec
from tests.compare import INPUT_TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (2, 3, 4))
BASE_TIMESTAMP = datetime(2025, 1, 6, 8)


def make_arrow_table(table: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from rows keyed by column name; omitted columns are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, columns: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples, with ``columns`` as DDL such as ``"a int, b string"``."""
    table = TableSpec("rows", dict(column.split() for column in columns.split(",")))
    records = (dict(zip(table.columns, row)) for row in rows)
    return spark.createDataFrame(make_arrow_table(table, records), table.ddl)


def write_tables(data_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write the input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table, rows.get(table.name, []))
        # Parquet statistics exclude NaN, which makes DuckDB's filter pushdown return wrong results.
        pq.write_table(
            arrow_table, data_dir / f"{table.name}.parquet", write_statistics=False
        )
    return str(data_dir)


def trip(number: int, **changes: object) -> dict:
    """Build a valid staged trip from station A to station B, unique for each ``number``."""
    start = BASE_TIMESTAMP + timedelta(hours=number)
    defaults = {
        "src_row": number,
        "batch_date": FEBRUARY,
        "ride_id": f"R{number}",
        "rideable_type": "classic_bike",
        "started_at": start,
        "ended_at": start + timedelta(minutes=10),
        "start_station_name": "Alder St",
        "start_station_id": "A",
        "end_station_name": "Birch Ave",
        "end_station_id": "B",
        "start_lat": 44.30,
        "start_lng": -41.60,
        "end_lat": 44.31,
        "end_lng": -41.61,
        "member_casual": "member",
    }
    return {**defaults, **changes}


def make_staging_df(spark: SparkSession, *trips: Mapping) -> DataFrame:
    """Build a DataFrame of trips with the staging schema."""
    return spark.createDataFrame(make_arrow_table(STAGING, trips), STAGING.ddl)


def make_csv_lines(
    *trips: Mapping,
    columns: Sequence[str] = tuple(TRIP_COLUMNS),
    quoting: int = csv.QUOTE_MINIMAL,
) -> list[str]:
    """Return a header and one line per trip, serialized with Python's ``csv`` module."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", quoting=quoting)
    writer.writeheader()
    writer.writerows(trips)
    return buffer.getvalue().split("\r\n")[:-1]


def make_line_records(files: Mapping[str, Sequence[str]], step: int = 3) -> list[dict]:
    """Build rows for the raw CSV lines table. Line IDs are interleaved across files."""
    return [
        {
            "line_id": (line_index * len(files) - file_index) * step,
            "file_name": name,
            "line_text": text,
        }
        for file_index, (name, lines) in enumerate(files.items())
        for line_index, text in enumerate(lines)
    ]


def make_lines_df(
    spark: SparkSession, files: Mapping[str, Sequence[str]], step: int = 3
) -> DataFrame:
    """Build a DataFrame with one row per line of the given files."""
    return spark.createDataFrame(
        make_arrow_table(TRIP_CSV, make_line_records(files, step)), TRIP_CSV.ddl
    )


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Simulate a restart by opening the same files under a database that is not in the catalog."""
    return Warehouse(warehouse.spark, warehouse.location, f"{warehouse.database}_again")


@contextmanager
def stopping_at(
    table_name: str, *, after: int = 0, written: bool = False
) -> Iterator[None]:
    """Inject a failure into a write to ``table_name`` and expect the block to raise it.

    The first ``after`` writes succeed. The failure is raised just before the next write, or just
    after it if ``written`` is true.
    """
    original_write = Warehouse.write
    allowed_writes = iter(range(after))

    def write_or_fail(
        self: Warehouse, table: TableSpec, rows: DataFrame, load: int
    ) -> int:
        if table.name != table_name or next(allowed_writes, None) is not None:
            return original_write(self, table, rows, load)
        if written:
            original_write(self, table, rows, load)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(Warehouse, "write", write_or_fail)
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session configuration for the duration of the block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
