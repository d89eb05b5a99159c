"""Skew-aware joins against a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc

from spokehouse.scratch import ScratchDirectory

# A key with more than MIN_HOT_KEY_ROWS rows is hot. At most HOT_KEYS of the hottest are broadcast.
MIN_HOT_KEY_ROWS = 2_000
HOT_KEYS = 20_000


class SkewAwareLookup:
    """A narrow, materialized lookup table with one row per key and the key's row count in ``uses``.

    The hottest keys use a broadcast join, so their rows are not shuffled. Every other key has at
    most ``MIN_HOT_KEY_ROWS`` rows, or ``1 / HOT_KEYS`` of all rows, and uses a regular join.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        scratch: ScratchDirectory,
        **metrics: Column,
    ) -> None:
        self.table, self.metrics = scratch.measure(
            table, most_uses=F.max("uses"), **metrics
        )
        self._keys = list(keys)

    def join(self, rows: DataFrame, **renames: str) -> DataFrame:
        """Inner join ``rows`` to the lookup table, after applying ``renames`` to the table."""
        join_keys = [renames.get(key, key) for key in self._keys]
        lookup_df = self.table.withColumnsRenamed(renames)
        if (self.metrics.most_uses or 0) <= MIN_HOT_KEY_ROWS:
            return rows.join(lookup_df, join_keys)
        hot_keys_df = self.table.filter(col("uses") > MIN_HOT_KEY_ROWS).orderBy(
            desc("uses"), *self._keys
        )
        broadcast_df = broadcast(
            hot_keys_df.limit(HOT_KEYS).withColumnsRenamed(renames)
        )
        return rows.join(broadcast_df, join_keys).unionByName(
            rows.join(broadcast_df, join_keys, "left_anti").join(lookup_df, join_keys)
        )


def build_aggregate_lookup(
    rows: DataFrame,
    keys: Sequence[str],
    scratch: ScratchDirectory,
    **aggregates: Column,
) -> SkewAwareLookup:
    """Build a lookup of each key's row count and ``aggregates``, to join back to the rows."""
    return SkewAwareLookup(_aggregate_by_key(rows, keys, aggregates), keys, scratch)


def build_duplicate_key_lookup(
    rows: DataFrame,
    keys: Sequence[str],
    scratch: ScratchDirectory,
    **aggregates: Column,
) -> SkewAwareLookup:
    """Build an aggregate lookup of duplicate keys only. If they are few, rows are shuffled once."""
    duplicate_keys_df = _aggregate_by_key(rows, keys, aggregates).filter("uses > 1")
    return SkewAwareLookup(duplicate_keys_df, keys, scratch, key_count=count("*"))


def _aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    aliased_aggregates = (
        aggregate.alias(name) for name, aggregate in aggregates.items()
    )
    return rows.groupBy(*keys).agg(count("*").alias("uses"), *aliased_aggregates)
