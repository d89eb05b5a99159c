"""Warehouse table schemas and length limits for their string columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


@dataclass(frozen=True)
class TableSpec:
    """A table definition: name, column SQL types, and SQL defaults for missing columns.

    A warehouse partitions the table by the ``partition_by`` columns and by the month of the
    ``monthly_by`` timestamp column, and buckets it by ``bucket_by``. ``is_bulky`` marks a table
    that receives nearly every trip in a load, so the warehouse minimizes the bytes it writes.
    """

    name: str
    columns: Mapping[str, str]
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    monthly_by: str | None = None
    bucket_by: str | None = None
    is_bulky: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def row_key(self) -> str:
        """The first column, which is the row identifier in staging, dimension and fact tables."""
        return next(iter(self.columns))

    def plus(self, **columns: str) -> TableSpec:
        """Return a copy of this spec with the given columns appended."""
        return replace(self, columns={**self.columns, **columns})

    def without(self, *names: str) -> TableSpec:
        """Return a copy of this spec with the given columns dropped."""
        remaining = {
            name: sql_type
            for name, sql_type in self.columns.items()
            if name not in names
        }
        bucket_by = self.bucket_by if self.bucket_by in remaining else None
        return replace(self, columns=remaining, bucket_by=bucket_by)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the table's columns by name. Missing ones get their default, or null."""
        input_columns = set(df.columns)
        exprs = {
            name: name if name in input_columns else self.defaults.get(name, "NULL")
            for name in self.columns
        }
        return df.selectExpr(
            *(
                f"CAST({expr} AS {self.columns[name]}) AS {name}"
                for name, expr in exprs.items()
            )
        )

    def row(self, spark: SparkSession, **values: object) -> DataFrame:
        """Create a single-row DataFrame from literal values."""
        literals = (lit(value).alias(name) for name, value in values.items())
        return self.conform(spark.range(1, numPartitions=1).select(*literals))

    def empty(self, spark: SparkSession) -> DataFrame:
        """Create an empty DataFrame in a form that lets the optimizer eliminate joins with it."""
        nulls = (
            f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in self.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")


TRIP_COLUMNS = {
    "ride_id": "string",
    "rideable_type": "string",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "start_station_name": "string",
    "start_station_id": "string",
    "end_station_name": "string",
    "end_station_id": "string",
    "start_lat": "double",
    "start_lng": "double",
    "end_lat": "double",
    "end_lng": "double",
    "member_casual": "string",
}
TRIP_TIMES = ("started_at", "ended_at")
TRIP_CODES = ("start_station_id", "end_station_id")
TRIP_COORDINATES = ("start_lat", "start_lng", "end_lat", "end_lng")

# Maximum length in characters of each trip string column, in staging and in both star schemas.
STAGING_MAX_LENGTHS = {
    "ride_id": 50,
    "rideable_type": 20,
    "start_station_name": 255,
    "start_station_id": 50,
    "end_station_name": 255,
    "end_station_id": 50,
    "member_casual": 20,
}
STAR_MAX_LENGTHS = {
    "code_keyed": {
        "ride_id": 50,
        "rideable_type": 50,
        "start_station_name": 100,
        "start_station_id": 50,
        "end_station_name": 100,
        "end_station_id": 50,
        "member_casual": 20,
    },
    "name_keyed": {
        "rideable_type": 50,
        "start_station_name": 168,
        "end_station_name": 168,
        "member_casual": 20,
    },
}

# Sentinel valid-to date for rows that are still current.
OPEN_END_DATE = "9999-12-31"

DIMENSION_KEYS = (
    "start_time_key",
    "end_time_key",
    "rider_key",
    "start_station_key",
    "end_station_key",
    "bike_key",
)

TRIP_CSV = TableSpec(
    "trip_csv", {"line_id": "bigint", "file_name": "string", "line_text": "string"}
)
FLAT_TRIPS = TableSpec("flat_trips", TRIP_COLUMNS)
STAGING = TableSpec(
    "stg_trips", {"src_row": "bigint", "batch_date": "date", **TRIP_COLUMNS}
)

FACT = TableSpec(
    "stored_fact",
    {
        "trip_key": "bigint",
        "ride_id": "string",
        **dict.fromkeys(DIMENSION_KEYS, "bigint"),
    },
    bucket_by="ride_id",
    is_bulky=True,
)
TIME = TableSpec(
    "stored_time",
    {
        "time_key": "bigint",
        "ts": "timestamp_ntz",
        "cal_day": "int",
        "iso_week": "int",
        "cal_month": "int",
        "cal_year": "int",
        "clock_hour": "int",
        "clock_minute": "int",
        "clock_second": "int",
    },
    monthly_by="ts",
)
STATION = TableSpec(
    "stored_station",
    {
        "station_key": "bigint",
        "station_code": "string",
        "station_name": "string",
        "longitude": "double",
        "latitude": "double",
    },
)
RIDER = TableSpec("stored_rider", {"rider_key": "bigint", "rider_type": "string"})
BIKE = TableSpec("stored_bike", {"bike_key": "bigint", "bike_type": "string"})

DIMENSION_TABLES = {"time": TIME, "station": STATION, "rider": RIDER, "bike": BIKE}
STAR_TABLES = {**DIMENSION_TABLES, "fact": FACT}

# Listed in load order; tables are dropped in reverse order.
WAREHOUSE_TABLES = (STAGING, *STAR_TABLES.values())
