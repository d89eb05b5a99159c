"""Read input tables stored as ``<table>.parquet`` files or directories in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.schema import TableSpec
from spokehouse.star import Star


def table_path(data_dir: str, table: TableSpec) -> str:
    """Return the table's path under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the fact table and its four dimension tables."""
    return Star.read(lambda table: read_table(spark, data_dir, table))
