"""External Parquet tables in Spark's catalog, written one load at a time."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from spokehouse import filesystem
from spokehouse.metrics import WriteMetrics
from spokehouse.schema import TableSpec
from spokehouse.scratch import COMPACT_PARQUET_OPTIONS

# Up to this many buckets, each task of a large load can write a file per bucket without
# producing small files.
_SMALL_BUCKET_COUNT = 16


def to_sql_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_day_filter(table: TableSpec, days: Collection[date | None]) -> str:
    """Build a SQL predicate on ``days`` that enables partition pruning on a monthly table.

    ``None`` selects rows with a null timestamp.
    """
    if not days:
        return "false"
    months = {str(day.year * 100 + day.month if day else 0) for day in days}
    date_literals = ", ".join(["NULL", *(f"DATE '{day}'" for day in days if day)])
    day_predicate = f"{table.monthly_by} IS NULL OR to_date({table.monthly_by}) IN ({date_literals})"
    return f"month_no IN ({', '.join(sorted(months))}) AND ({day_predicate})"


@dataclass(frozen=True)
class LoadPartitionedTable:
    """The external table ``name`` at ``folder``, partitioned by ``load_id`` and ``attempt``.

    Rewriting a load adds a new attempt, then drops the previous one from the catalog. Files are
    never overwritten, so a crash cannot lose both attempts.
    """

    spark: SparkSession
    table: TableSpec
    name: str
    folder: str
    buckets: int

    def create(self) -> None:
        """Register the table in the catalog if it does not exist."""
        # Dynamic mode writes a partition to a staging directory, then moves it into place whole.
        options = {"partitionOverwriteMode": "dynamic"}
        if self.table.is_bulky:
            options |= COMPACT_PARQUET_OPTIONS
        options_sql = ", ".join(
            f"{to_sql_literal(name)} {to_sql_literal(value)}"
            for name, value in options.items()
        )
        bucket_col = self.table.bucket_by
        bucket_clause = (
            f"CLUSTERED BY ({bucket_col}) INTO {self.buckets} BUCKETS"
            if bucket_col
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self._layout.ddl}) USING parquet"
            f" OPTIONS ({options_sql}) {bucket_clause}"
            f" PARTITIONED BY ({', '.join(self._partitions)}) LOCATION {to_sql_literal(self.folder)}"
        )

    def recover(self) -> None:
        """Recover partitions written by earlier applications and drop superseded attempts."""
        self.spark.catalog.recoverPartitions(self.name)
        for load_id, attempts in self.attempts().items():
            self._forget(load_id, attempts[:-1])

    def attempts(self) -> dict[int, list[int]]:
        """Map each load ID to its attempt numbers, both in ascending order."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        matches = (
            re.match(r"load_id=(\d+)/attempt=(\d+)", name) for (name,) in partitions
        )
        attempts_by_load = defaultdict(list)
        for load_id, attempt in sorted(
            {(int(match[1]), int(match[2])) for match in matches}
        ):
            attempts_by_load[load_id].append(attempt)
        return dict(attempts_by_load)

    def write_load(self, df: DataFrame, load_id: int) -> int:
        """Write ``df`` as a load, replacing any previous attempts, and return the row count."""
        previous_attempts = self.attempts().get(load_id, [])
        attempt = max(previous_attempts, default=-1) + 1
        key_col = self.table.row_key
        has_surrogate_key = key_col.endswith("_key") and key_col in df.columns
        max_key = F.max(col(key_col).cast("bigint") if has_surrogate_key else lit(0))
        if not self.table.is_bulky or self.buckets > _SMALL_BUCKET_COUNT:
            df = self._by_bucket(df)
        write_metrics = WriteMetrics(df, written=count("*"), highest=max_key)
        # Add the partition column last so Spark sees it is constant and skips sorting by it.
        self._insert(write_metrics.rows.withColumn("load_id", lit(load_id)), attempt)

        attempt_query = f"SELECT * FROM {self.name} WHERE load_id = {load_id} AND attempt = {attempt}"
        stats = write_metrics.result(lambda: self.spark.sql(attempt_query))
        if has_surrogate_key and stats.highest is not None:
            filesystem.touch(
                self.spark, f"{self._notes(load_id, attempt, key_col)}/{stats.highest}"
            )
        if previous_attempts and not stats.written:
            empty_partition = {
                **dict.fromkeys(self._partitions, 0),
                "load_id": load_id,
                "attempt": attempt,
            }
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD {_format_partition_spec(**empty_partition)}"
            )
        self._forget(load_id, previous_attempts)
        return stats.written

    def noted_key(self, load_id: int, column: str) -> int | None:
        """Return the maximum surrogate key recorded in the marker file of a load's latest attempt.

        Returns ``None`` if there is no marker, for example after an interrupted write or a rewrite.
        """
        marker_dir = self._notes(load_id, self.attempts()[load_id][-1], column)
        if not filesystem.exists(self.spark, marker_dir):
            return None
        return max(
            map(int, filesystem.list_directory(self.spark, marker_dir)), default=None
        )

    def write_loads(self, df: DataFrame) -> None:
        """Populate an empty table from a DataFrame that already has a ``load_id`` column."""
        self._insert(self._by_bucket(df), 0)

    @property
    def _partitions(self) -> dict[str, str]:
        table_partitions = {
            name: self.table.columns[name] for name in self.table.partition_by
        }
        month_partition = {"month_no": "int"} if self.table.monthly_by else {}
        return {
            "load_id": "bigint",
            "attempt": "int",
            **table_partitions,
            **month_partition,
        }

    @property
    def _layout(self) -> TableSpec:
        return self.table.without(*self._partitions).plus(**self._partitions)

    def _notes(self, load_id: int, attempt: int, column: str) -> str:
        return f"{self.folder}/_highest/{column}-{load_id}-{attempt}"

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        """Rebalance by the bucket column so that tasks do not each write a file to every bucket.

        Spark splits any skewed partitions.
        """
        bucket_col = self.table.bucket_by
        return (
            df.hint("rebalance", self.buckets, bucket_col)
            if bucket_col in df.columns
            else df
        )

    def _insert(self, df: DataFrame, attempt: int) -> None:
        if ts_col := self.table.monthly_by:
            df = df.withColumn(
                "month_no", expr(f"nvl(year({ts_col}) * 100 + month({ts_col}), 0)")
            )
        output_df = self._layout.conform(df.withColumn("attempt", lit(attempt)))
        output_df.write.insertInto(self.name, overwrite=True)
        if df.sparkSession is not self.spark:
            # A micro-batch writes through a cloned session, so refresh the table in this one.
            self.spark.catalog.refreshTable(self.name)

    def _forget(self, load_id: int, attempts: list[int]) -> None:
        for attempt in attempts:
            # Spark's built-in catalog requires a full partition spec to drop a partition.
            partial_spec = _format_partition_spec(load_id=load_id, attempt=attempt)
            for (path,) in self.spark.sql(
                f"SHOW PARTITIONS {self.name} {partial_spec}"
            ).collect():
                values = dict(
                    map(unquote, segment.split("=")) for segment in path.split("/")
                )
                self.spark.sql(
                    f"ALTER TABLE {self.name} DROP IF EXISTS {_format_partition_spec(**values)}"
                )


def _format_partition_spec(**values: object) -> str:
    assignments = (
        f"{name} = {to_sql_literal(str(value))}" for name, value in values.items()
    )
    return f"PARTITION ({', '.join(assignments)})"
