"""Deduplicate by key using an explicit order, whereas ``dropDuplicates`` keeps an arbitrary row.

These functions use partial aggregation, so a key with millions of duplicates shuffles only one row
per input partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def _deduplicate_by_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in keys]
    selected_row = agg_func(struct(*value_columns), struct(*order_by)).alias("_winner")
    return (
        df.groupBy(*keys)
        .agg(selected_row, *aggregates)
        .select("*", "_winner.*")
        .drop("_winner")
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the first row for each key, plus any ``aggregates`` over all rows with that key."""
    return _deduplicate_by_key(min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return the last row for each key, plus any ``aggregates`` over all rows with that key."""
    return _deduplicate_by_key(max_by, df, keys, order_by, aggregates)
