"""Top-N ranking of groups, overall or per key, with deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, count, desc, row_number


def descending_order(measure: str, *tiebreakers: str) -> list[Column]:
    """Build a sort order: ``measure`` descending, then ``tiebreakers`` ascending, nulls last."""
    return [desc(measure), *map(asc_nulls_last, tiebreakers)]


def count_top_groups(
    df: DataFrame, by: Sequence[str], count_col: str, top: int | None = None
) -> DataFrame:
    """Count rows per group as ``count_col``, largest first, limited to ``top`` groups if given."""
    counts = (
        df.groupBy(*by)
        .agg(count("*").alias(count_col))
        .orderBy(*descending_order(count_col, *by))
    )
    return counts if top is None else counts.limit(top)


def with_rank(
    df: DataFrame, order_by: Sequence[Column], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number, ``place``, to pre-aggregated rows, partitioned by ``within``."""
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("place", rank)
