"""A single-writer warehouse: one database of Parquet tables in the Spark catalog.

Two mechanisms take the place of transactions.

*Loads.* Every table is partitioned by load. A job reads the output of earlier loads and overwrites
only its own partition, so retrying it after a failure cannot create duplicates.

*Revisions.* Readers query a table through a view. A full rewrite populates a new table, records it
in ``table_revisions`` and then repoints the view, so readers never see a mix of old and new data.

A ``Warehouse`` deletes only the directories it created. Obsolete directories from earlier runs are
left in place, and ``leftovers`` lists them.
"""

from __future__ import annotations

import atexit
import hashlib
import itertools
import logging
import re
import threading
from collections.abc import Callable, Collection
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc, lit

from spokehouse import filesystem
from spokehouse.schema import TableSpec
from spokehouse.scratch import ScratchDirectory
from spokehouse.sources.catalog import (
    LoadPartitionedTable,
    build_day_filter,
    to_sql_literal,
)

log = logging.getLogger(__name__)

# Load ID for rows that predate the first load: imported, or written by a full overwrite.
BASE_LOAD = 0
FIRST_LOAD = 1

REVISIONS = TableSpec(
    "table_revisions", {"table_name": "string", "revision": "int", "change": "string"}
)
_DROPPED = "dropped"

# Number of hash buckets for ride IDs in a new warehouse. Defaults to one per core.
BUCKETS_SETTING = "spark.spokehouse.buckets"
_BUCKETS_MARKER_PREFIX = "_buckets="


class Warehouse:
    """The tables under ``location``, registered in Spark SQL as ``<database>.<table>``.

    A persistent metastore is not required. With a session-scoped catalog such as Spark's default,
    tables whose files exist under ``location`` are re-registered on first use.
    """

    def __init__(
        self, spark: SparkSession, location: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.location = filesystem.qualify_path(spark, str(location))
        digest = hashlib.sha256(self.location.encode()).hexdigest()
        self.database = database or f"trips_{digest[:16]}"
        self._create_database()
        self.buckets = self._fix_buckets()

        self._lock = threading.RLock()
        self._opened: dict[str, LoadPartitionedTable] = {}
        self._made: dict[tuple[str, int], filesystem.OwnedDirectory] = {}
        self._history: list[Row] = []
        if self.exists(REVISIONS):
            self._history = sorted(
                self.read(REVISIONS).collect(), key=lambda row: row.revision
            )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, application-scoped warehouse in the shared checkpoint directory."""
        warehouse = cls(spark, ScratchDirectory(spark).folder)
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(warehouse._drop_own_database)
        return warehouse

    def create(self, *tables: TableSpec) -> None:
        """Create the tables if they do not exist, leaving existing ones unchanged."""
        for table in tables:
            self._open(table)

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a view in this warehouse's database."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS {query}")

    def exists(self, table: TableSpec) -> bool:
        """Return whether the table exists, including if an earlier application created it."""
        return table.name in self._opened or filesystem.exists(
            self.spark, self.folder(table)
        )

    def folder(self, table: TableSpec) -> str:
        """Return the directory of the table's current revision."""
        return self._storage(table, self._revision(table.name)).folder

    def drop(self, *tables: TableSpec) -> None:
        """Drop the tables and their rows in the given order, ignoring any that do not exist."""
        for table in tables:
            existed = self.exists(table)
            self.spark.sql(f"DROP VIEW IF EXISTS {self.database}.{table.name}")
            self._opened.pop(table.name, None)
            self._retire(table, keep=())
            if existed or self._revision(table.name):
                self._record(table, self._unused_revision(table), _DROPPED)

    def loads(self, table: TableSpec) -> list[int]:
        """Return the IDs of the loads that wrote rows to the table, oldest first."""
        return list(self._open(table).attempts()) if self.exists(table) else []

    def next_load(self, table: TableSpec) -> int:
        """Return the table's next load ID."""
        return max(self.loads(table), default=BASE_LOAD) + 1

    def times_dropped(self, table: TableSpec) -> int:
        """Return the table's drop count, which distinguishes a recreated table from earlier ones."""
        changes = [
            entry.change for entry in self._history if entry.table_name == table.name
        ]
        return changes.count(_DROPPED)

    def read(
        self,
        table: TableSpec,
        *,
        load: int | None = None,
        before: int | None = None,
        days: Collection[date | None] | None = None,
        with_load_no: bool = False,
    ) -> DataFrame:
        """Read all rows, the rows of one ``load``, or the rows of all loads ``before`` a given one.

        A table partitioned by month can be filtered by ``days``. A missing table reads as empty;
        any other read error is raised. ``with_load_no`` adds each row's load ID as a column.
        """
        load_ids = [
            load_id
            for load_id in self.loads(table)
            if load in (None, load_id) and (before is None or load_id < before)
        ]
        if not load_ids:
            return (table.plus(load_no="bigint") if with_load_no else table).empty(
                self.spark
            )
        columns = (
            [*table.columns, "load_id AS load_no"] if with_load_no else table.columns
        )
        # The partition filter lets the planner estimate table size from its files instead of
        # assuming the worst case, and isolates the DataFrame from later loads.
        return self.spark.sql(
            f"SELECT {', '.join(columns)} FROM {self._open(table).name}"
            f" WHERE load_id BETWEEN {load_ids[0]} AND {load_ids[-1]}"
            f" AND {'true' if days is None else build_day_filter(table, days)}"
        )

    def last_key(
        self, table: TableSpec, *, before: int, column: str | None = None
    ) -> int:
        """Return the maximum key written ``before`` a load, or 0. New keys continue from it.

        Keys increase across loads, so only the latest load with a key matters. Its rows are scanned
        only if it did not record its maximum key.
        """
        column = column or table.row_key
        for load in reversed(self.loads(table)):
            if load < before:
                if (
                    recorded_key := self._open(table).noted_key(load, column)
                ) is not None:
                    return recorded_key
                keys_df = self.read(table, load=load).select(column).dropna()
                if max_row := keys_df.orderBy(desc(column)).first():
                    return max_row[column]
        return 0

    def write(self, table: TableSpec, df: DataFrame, load: int) -> int:
        """Overwrite one load's partition with ``df`` and return the row count."""
        row_count = self._open(table).write_load(df, load)
        log.info("%s: %d rows in load %d", table.name, row_count, load)
        return row_count

    def append(self, table: TableSpec, df: DataFrame) -> int:
        """Append ``df`` to the table as a new load and return the row count."""
        return self.write(table, df, self.next_load(table))

    def replace(self, table: TableSpec, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the same table."""
        self._swap(table, df.withColumn("load_id", lit(BASE_LOAD)), change=None)

    def update(
        self,
        table: TableSpec,
        transform: Callable[[DataFrame], DataFrame],
        *,
        once: str | None = None,
    ) -> None:
        """Update or delete rows across all loads; ``transform`` must preserve ``load_id``.

        ``once`` is an idempotency key: the change it names is applied only once, even if retried.
        """
        current_df = self.spark.table(self._open(table).name).drop("attempt")
        if once is None or once not in self._changes(table):
            self._swap(table, transform(current_df), once)

    def leftovers(self) -> list[str]:
        """List obsolete table directories for an operator to archive or delete."""
        names = filesystem.list_directory(self.spark, self.location)
        matches = filter(None, (re.fullmatch(r"(\w+)_r(\d+)", name) for name in names))
        obsolete = (
            match for match in matches if int(match[2]) < self._revision(match[1])
        )
        return [f"{self.location}/{match[0]}" for match in obsolete]

    def _create_database(self) -> None:
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(f"not a valid database name: {self.database!r}")
        location = to_sql_literal(self.location)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
        )
        actual_location = unquote(
            self.spark.catalog.getDatabase(self.database).locationUri
        )
        if filesystem.qualify_path(self.spark, actual_location) != self.location:
            raise ValueError(
                f"database {self.database} already exists at {actual_location}"
            )

    def _fix_buckets(self) -> int:
        """Return the bucket count, pinned on first use by a marker file stored with the data."""
        names = filesystem.list_directory(self.spark, self.location)
        for name in names:
            if name.startswith(_BUCKETS_MARKER_PREFIX):
                return int(name.removeprefix(_BUCKETS_MARKER_PREFIX))
        if any(re.fullmatch(r"stored_\w+_r\d+", name) for name in names):
            raise ValueError(
                f"the tables at {self.location} have no buckets; adopt them elsewhere"
            )
        num_cores = self.spark.sparkContext.defaultParallelism
        num_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(num_cores)))
        filesystem.touch(
            self.spark, f"{self.location}/{_BUCKETS_MARKER_PREFIX}{num_buckets}"
        )
        return num_buckets

    def _drop_own_database(self) -> None:
        if SparkSession.getActiveSession():
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.database} CASCADE")

    def _storage(self, table: TableSpec, revision: int) -> LoadPartitionedTable:
        name = f"{table.name}_r{revision}"
        path = f"{self.location}/{name}"
        return LoadPartitionedTable(
            self.spark, table, f"{self.database}.{name}", path, self.buckets
        )

    def _open(self, table: TableSpec) -> LoadPartitionedTable:
        with self._lock:
            if table.name not in self._opened:
                self._publish(self._attach(table, self._revision(table.name)))
            return self._opened[table.name]

    def _attach(self, table: TableSpec, revision: int) -> LoadPartitionedTable:
        storage = self._storage(table, revision)
        if filesystem.exists(self.spark, storage.folder):
            storage.create()
            storage.recover()
        else:
            self._made[table.name, revision] = filesystem.OwnedDirectory(
                self.spark, storage.folder
            )
            storage.create()
        return storage

    def _publish(self, storage: LoadPartitionedTable) -> None:
        table = storage.table
        query = f"SELECT {', '.join(table.columns)} FROM {storage.name}"
        self.create_view(table.name, f"{query} WHERE load_id >= {BASE_LOAD}")
        self._opened[table.name] = storage

    def _retire(self, table: TableSpec, keep: tuple[int, ...]) -> None:
        for entry in self.spark.sql(f"SHOW TABLES IN {self.database}").collect():
            match = re.fullmatch(rf"{table.name}_r(\d+)", entry.tableName)
            if match and int(match[1]) not in keep:
                self.spark.sql(
                    f"DROP TABLE IF EXISTS {self.database}.{entry.tableName}"
                )
                if owned_dir := self._made.pop((table.name, int(match[1])), None):
                    owned_dir.remove()

    def _swap(self, table: TableSpec, df: DataFrame, change: str | None) -> None:
        old_revision = self._revision(table.name)
        new_revision = self._unused_revision(table)
        storage = self._attach(table, new_revision)
        storage.write_loads(df)
        self._opened.pop(table.name, None)
        self._record(table, new_revision, change)
        self._publish(storage)
        # Retain the previous revision for in-flight readers.
        self._retire(table, keep=(old_revision, new_revision))

    def _record(self, table: TableSpec, revision: int, change: str | None) -> None:
        entry = Row(table_name=table.name, revision=revision, change=change)
        with self._lock:
            self.append(REVISIONS, REVISIONS.row(self.spark, **entry.asDict()))
            self._history.append(entry)

    def _revision(self, table_name: str) -> int:
        entries = (entry for entry in self._history if entry.table_name == table_name)
        return max((entry.revision for entry in entries), default=0)

    def _unused_revision(self, table: TableSpec) -> int:
        """Return the next revision number, skipping any with files left by an interrupted run."""
        revision = self._revision(table.name) + 1
        while filesystem.exists(self.spark, self._storage(table, revision).folder):
            revision += 1
        return revision

    def _changes(self, table: TableSpec) -> set[str | None]:
        """Return the names of the changes applied since the table was last dropped."""
        changes = [
            entry.change for entry in self._history if entry.table_name == table.name
        ]
        return set(
            itertools.takewhile(lambda change: change != _DROPPED, reversed(changes))
        )
