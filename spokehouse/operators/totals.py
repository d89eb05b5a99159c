"""Skew-resistant group and running aggregates that never collect a whole group in one task.

A window function is simpler, but sorts each group on a single core. These operators compute
partial aggregates first and then merge them, which only works for aggregates that can be applied
to their own results: sum, min and max.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

# Maximum number of salt buckets that one group is spread across.
NUM_SALT_BUCKETS = 4096

# Each block covers 2^14 positions and each parent block 2^25 blocks, leaving 2^25 parent blocks in
# 64 bits. With unique positions, no window partition exceeds 2^25 rows, regardless of the data.
DEFAULT_BLOCK_BITS = (14, 25)

# For microsecond timestamps: blocks of about 72 minutes, or roughly 7,300 per year.
TIMESTAMP_BLOCK_BITS = (32,)


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate over ``value`` with a function to merge two nullable partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def sum_of(value: Column | str) -> MergeableAggregate:
    """Return a mergeable sum of ``value``."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def min_of(value: Column | str) -> MergeableAggregate:
    """Return a mergeable minimum of ``value``."""
    return MergeableAggregate(value, F.min, least)


def max_of(value: Column | str) -> MergeableAggregate:
    """Return a mergeable maximum of ``value``."""
    return MergeableAggregate(value, F.max, greatest)


def row_count() -> MergeableAggregate:
    """Return a mergeable row count."""
    return sum_of(lit(1))


def _with_group_key(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Pack the grouping columns into one struct, so that a plain equi-join also matches nulls.

    A null-safe join would hash its keys differently from a window and need an extra shuffle.
    """
    return (df.withColumn("_group", struct(*by)), ["_group"]) if by else (df, [])


def _aggregate_by_key(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, MergeableAggregate]
) -> DataFrame:
    agg_exprs = (
        agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
    )
    return df.groupBy(*keys).agg(*agg_exprs)


def with_group_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, MergeableAggregate],
    *,
    by: Sequence[str],
    row_key: str,
) -> DataFrame:
    """Add each group's aggregates to its rows. Null keys form their own group.

    Groups are salted by ``row_key``, so the join for a hot key is spread across many tasks.
    """
    keyed, group_keys = _with_group_key(df, by)
    # Sorts compare a leading integer much faster than a struct.
    group_keys = ["_hash", *group_keys]
    salted_keys = [*group_keys, "_salt"]
    salted = keyed.withColumns(
        {"_hash": F.hash(*by), "_salt": pmod(xxhash64(row_key), lit(NUM_SALT_BUCKETS))}
    )
    group_window = Window.partitionBy(*group_keys)
    merged = _aggregate_by_key(salted, salted_keys, aggregates).withColumns(
        {
            name: agg.aggregate(name).over(group_window)
            for name, agg in aggregates.items()
        }
    )
    return salted.join(merged, salted_keys).drop(*salted_keys)


def with_preceding_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, MergeableAggregate],
    *,
    position: Column | str,
    by: Sequence[str] = (),
    sections: Sequence[str] = (),
    ties: Sequence[str] = (),
    from_tie: Sequence[str] = (),
    block_bits: Sequence[int] = DEFAULT_BLOCK_BITS,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each ``by`` group; null for the first row.

    Rows are ordered by ``sections`` (low-cardinality, non-null columns), then by the 64-bit integer
    ``position``, then by ``ties``. Positions that differ only in their lowest ``block_bits[0]``
    bits form a block. A window runs within each block, and the aggregates of the preceding blocks
    are computed recursively by the same method.

    For each column in ``from_tie``, also adds ``tied_<column>``: the previous row's value if that
    row has the same position, otherwise null.

    Block boundaries depend only on the values, so nothing is sampled and task retries are
    deterministic. ``df`` is read twice; materialize it first if it is expensive to compute.
    """
    order_by = [position, *ties]
    if not block_bits:
        return _prefix_scan(
            df, aggregates, by, sections, order_by, block_bits, from_tie
        )
    keyed, group_keys = _with_group_key(df, by)
    return _prefix_scan(
        keyed, aggregates, group_keys, sections, order_by, block_bits, from_tie
    ).drop(*group_keys)


def _prefix_scan(
    df: DataFrame,
    aggregates: Mapping[str, MergeableAggregate],
    group_keys: Sequence[str],
    sections: Sequence[str],
    order_by: Sequence[Column | str],
    block_bits: Sequence[int],
    from_tie: Sequence[str] = (),
) -> DataFrame:
    lag_exprs = {f"tied_{name}": lag(name) for name in from_tie}

    def window_exprs(
        partition_by: Sequence[str], *sort_keys: Column | str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*sort_keys)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        position = col(order_by[0]) if isinstance(order_by[0], str) else order_by[0]
        is_tied = lag(position).over(window) == position
        return {
            **{
                name: agg.aggregate(agg.value).over(preceding)
                for name, agg in aggregates.items()
            },
            **{
                name: when(is_tied, expr.over(window))
                for name, expr in lag_exprs.items()
            },
        }

    if not block_bits:
        return df.withColumns(window_exprs(group_keys, *sections, *order_by))

    block_col = f"_block{len(block_bits)}"
    block_keys = [block_col, *sections, *group_keys]
    carry_cols = {name: f"_carried_{name}" for name in aggregates}

    with_blocks = df.withColumn(block_col, shiftright(order_by[0], block_bits[0]))
    carry_aggs = {
        carry_cols[name]: replace(agg, value=name) for name, agg in aggregates.items()
    }
    block_totals = _aggregate_by_key(with_blocks, block_keys, aggregates)
    block_prefixes = _prefix_scan(
        block_totals, carry_aggs, group_keys, sections, [block_col], block_bits[1:]
    )
    merged_exprs = {
        name: agg.merge(col(name), col(carry_cols[name]))
        for name, agg in aggregates.items()
    }
    return (
        with_blocks.withColumns(window_exprs(block_keys, *order_by))
        .join(block_prefixes.select(*block_keys, *carry_cols.values()), block_keys)
        .select(
            *df.columns,
            *(expr.alias(name) for name, expr in merged_exprs.items()),
            *lag_exprs,
        )
    )
