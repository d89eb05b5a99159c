"""Gapless row numbers for tables too large for a single task, used to generate surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    monotonically_increasing_id,
)

from spokehouse.operators.totals import (
    DEFAULT_BLOCK_BITS,
    row_count,
    with_preceding_aggregates,
)
from spokehouse.scratch import ScratchDirectory

# Up to this many rows are numbered in a single window, which avoids the block aggregation passes.
MAX_SINGLE_BLOCK_ROWS = 2**12

# Maximum number of blocks aggregated in a single window; above it, another block level is added.
MAX_SINGLE_LEVEL_BLOCKS = 2**22

# The low bits of ``monotonically_increasing_id`` hold the row index within the partition; the high
# bits hold the partition id.
_ROW_BITS = 33


def choose_block_bits(
    num_rows: int, min_position: int | None, max_position: int | None
) -> Sequence[int]:
    """Choose the fewest block levels that are safe for the given row count and position range."""
    if num_rows <= MAX_SINGLE_BLOCK_ROWS:
        return ()
    return (
        DEFAULT_BLOCK_BITS[:1]
        if (max_position - min_position) >> DEFAULT_BLOCK_BITS[0]
        <= MAX_SINGLE_LEVEL_BLOCKS
        else DEFAULT_BLOCK_BITS
    )


def assign_row_numbers(
    df: DataFrame,
    output_column: str,
    scratch: ScratchDirectory,
    *,
    position: str,
    sections: Sequence[str] = (),
    after: int = 0,
) -> DataFrame:
    """Number rows from ``after + 1``, ordered by ``sections`` and then by ``position``.

    ``position`` is an integer column that is unique within a section and may have gaps. The row
    numbers do not depend on partitioning. The result reads from ``scratch``.
    """
    materialized, metrics = scratch.measure(
        df, rows_seen=count("*"), low=F.min(position), high=F.max(position)
    )
    block_bits = choose_block_bits(metrics.rows_seen, metrics.low, metrics.high)
    preceding_counts = with_preceding_aggregates(
        materialized,
        {output_column: row_count()},
        position=position,
        sections=sections,
        block_bits=block_bits,
    )
    return preceding_counts.withColumn(
        output_column, coalesce(output_column, lit(0)) + (after + 1)
    )


def assign_sorted_row_numbers(
    df: DataFrame,
    output_column: str,
    scratch: ScratchDirectory,
    *,
    order: Sequence[Column | str],
    after: int = 0,
) -> DataFrame:
    """Number rows from ``after + 1``, ordered by arbitrary columns, at the cost of a global sort.

    Each sorted partition numbers its own rows, offset by the row count of the preceding partitions,
    so the sort is the only shuffle of the rows. The result reads from ``scratch``.
    """
    sorted_df = df.orderBy(*order).withColumn(
        "_position", monotonically_increasing_id()
    )
    materialized = scratch.materialize(sorted_df)
    partition_id = f"int(shiftright(_position, {_ROW_BITS}))"
    row_index = f"_position % {2**_ROW_BITS}"
    partition_sizes = dict(materialized.groupBy(expr(partition_id)).count().collect())
    preceding_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    partition_offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=after + 1)
    )
    numbered_df = materialized.withColumn(
        output_column, expr(f"array({partition_offsets})[{partition_id}] + {row_index}")
    )
    return numbered_df.drop("_position")
