"""Warehouse tables that support upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from spokehouse.schema import TableSpec
from spokehouse.sources.warehouse import Warehouse


class KeyedTable:
    """A merge-on-read table with one current row per key, exposed as a SQL view of the same name.

    A load writes only the rows it changes, so its cost scales with batch size, not table size.
    Reads resolve each key to its latest change. Once there are more than ``compact_after`` loads
    they are compacted, which bounds the number of changes stored per key.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: TableSpec,
        keys: Sequence[str],
        compact_after: int = 24,
    ) -> None:
        self.warehouse = warehouse
        self.table = table
        self.keys = list(keys)
        self._compact_after = compact_after
        changelog_spec = table.plus(changed_in="bigint", is_removed="boolean")
        self._changes = replace(changelog_spec, name=f"{table.name}_changes")
        self._is_latest = (
            f"changed_in = max(changed_in) OVER (PARTITION BY {', '.join(keys)})"
        )

        warehouse.create(self._changes)
        warehouse.create_view(
            table.name,
            f"SELECT {', '.join(table.columns)}"
            f" FROM (SELECT *, {self._is_latest} AS is_latest"
            f" FROM {warehouse.database}.{self._changes.name}) WHERE is_latest AND NOT is_removed",
        )

    def read(
        self,
        *,
        before: int | None = None,
        matching: DataFrame | None = None,
        on: Column | None = None,
    ) -> DataFrame:
        """Return the current rows, or a snapshot from just ``before`` the given load.

        ``matching`` filters by key with a semi join ahead of the deduplication shuffle. ``on``
        overrides the join condition, and is only safe if a matching row still matches after any
        update.
        """
        changes_df = self.warehouse.read(self._changes, before=before)
        if matching is not None:
            changes_df = changes_df.join(
                matching, self.keys if on is None else on, "left_semi"
            )
        if len(self.warehouse.loads(self._changes)) > 1:
            changes_df = self._latest(changes_df)
        return changes_df.filter("NOT is_removed").select(*self.table.columns)

    def merge(
        self, df: DataFrame, load: int, *, remove_if: Column | None = None
    ) -> int:
        """Upsert one row per key, or delete the key where ``remove_if`` is true.

        Rerunning a load overwrites its changes. Returns the number of changed keys.
        """
        is_removed = lit(False) if remove_if is None else remove_if
        changes_df = df.withColumns({"changed_in": lit(load), "is_removed": is_removed})
        changed_count = self.warehouse.write(self._changes, changes_df, load)
        if len(self.warehouse.loads(self._changes)) > self._compact_after:
            self._compact(before=load)
        return changed_count

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.withColumn("_is_latest", expr(self._is_latest)).filter(
            "_is_latest"
        )

    def _compact(self, before: int) -> None:
        """Compact completed loads into one. The latest stays separate because it may be retried."""

        def compact_changes(changes_df: DataFrame) -> DataFrame:
            compacted_df = self._latest(changes_df.filter(col("load_id") < before))
            compacted_df = compacted_df.filter("NOT is_removed").select(
                *changes_df.columns
            )
            latest_df = changes_df.filter(col("load_id") >= before)
            return compacted_df.withColumn("load_id", lit(before - 1)).unionByName(
                latest_df
            )

        self.warehouse.update(self._changes, compact_changes)
