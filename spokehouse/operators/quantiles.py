"""Exact quantiles per group. Spark's built-ins buffer all of a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from spokehouse.operators.joins import join_null_safe
from spokehouse.operators.totals import (
    DEFAULT_BLOCK_BITS,
    sum_of,
    with_preceding_aggregates,
)
from spokehouse.scratch import ScratchDirectory


def build_cumulative_frequencies(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    *,
    position: Column | None = None,
    block_bits: Sequence[int] = DEFAULT_BLOCK_BITS,
) -> DataFrame:
    """Build a cumulative frequency table with one row per group and distinct value.

    ``copies`` is the value's frequency, ``below`` the number of rows with a smaller value, and
    ``size`` the group's row count. Group the result by ``by`` and aggregate it with ``percentile``
    or ``median``. A non-integer ``value_col`` requires an integer ``position`` that is
    monotonically non-decreasing in the value.
    """
    scratch = ScratchDirectory(df.sparkSession)
    value_counts = scratch.materialize(
        df.groupBy(*by, value_col).agg(count("*").alias("copies"))
    )
    group_sizes = scratch.materialize(
        value_counts.groupBy(*by).agg(F.sum("copies").alias("size"))
    )
    cumulative_counts = with_preceding_aggregates(
        value_counts,
        {"below": sum_of("copies")},
        by=by,
        position=value_col if position is None else position,
        ties=[value_col],
        block_bits=block_bits,
    )
    return join_null_safe(cumulative_counts.fillna({"below": 0}), group_sizes, by)


def percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least ``percent`` percent of its group at or below it."""
    return expr(
        f"min({value_col}) FILTER (WHERE (below + copies) * 100 >= size * {percent})"
    )


def median(value_col: str) -> Column:
    """Return a group's median, averaging the two middle values if its row count is even."""
    upper_median = expr(f"min({value_col}) FILTER (WHERE (below + copies) * 2 > size)")
    return (percentile(value_col, 50) + upper_median) / 2
