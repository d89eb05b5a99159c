"""DataFrame helpers for preserving input columns and sizing shuffles and broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, struct

from spokehouse.scratch import ScratchDirectory

# Row limit for broadcasting a narrow table (a few numeric columns) to avoid shuffling the texts.
MAX_BROADCAST_ROWS = 500_000


def nest_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with ``temp_columns``."""
    aliased = (column.alias(name) for name, column in temp_columns.items())
    return rows.select(struct("*").alias("row"), *aliased)


def unnest_columns(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, adding or replacing ``result_columns``."""
    row = col("row")
    for name, column in result_columns.items():
        row = row.withField(f"`{name}`", column)
    return rows.select(row.alias("row")).select("row.*")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it is within the row limit."""
    materialized, metrics = scratch.measure(df, keys=count("*"))
    return (
        broadcast(materialized) if metrics.keys <= MAX_BROADCAST_ROWS else materialized
    )
