"""Entry point for the warehouse ETL: extract, transform and load, tracked in a load ledger."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, lit

from spokehouse.concurrency import run_concurrently
from spokehouse.functions.digests import content_digest
from spokehouse.functions.nulls import nan_to_null
from spokehouse.functions.parsing import ParseOptions
from spokehouse.operators.numbering import assign_sorted_row_numbers
from spokehouse.plans import maintenance, withdrawal
from spokehouse.plans.batches import JOURNAL_COLUMNS, Batch, unseen_batches
from spokehouse.plans.designs import CODE_KEYED, DESIGNS, UNIQUE_RIDE_ID, StarDesign
from spokehouse.plans.dimensions import PURGED_MEMBERS, extend_dimensions
from spokehouse.plans.extract import (
    EXTRACTED_FILES,
    REJECTED_LINES,
    STAGED_TRIPS,
    new_delivery,
    stage_files,
)
from spokehouse.plans.facts import REJECTED_TRIPS, WITHDRAWN_FACTS, load_facts
from spokehouse.plans.withdrawal import RESTORED_FACTS, RollbackResult
from spokehouse.schema import STAGING, TRIP_COLUMNS, TableSpec
from spokehouse.scratch import ScratchDirectory
from spokehouse.sources.warehouse import BASE_LOAD, Warehouse
from spokehouse.star import Star
from spokehouse.trips import map_coordinates

log = logging.getLogger(__name__)

LEDGER = TableSpec(
    "load_ledger",
    {
        "load_no": "bigint",
        "design": "string",
        "source": "string",
        "batch_date": "date",
        "staged_rows": "bigint",
        "new_riders": "bigint",
        "new_bikes": "bigint",
        "new_times": "bigint",
        "new_stations": "bigint",
        "new_facts": "bigint",
        "total_facts": "bigint",
    },
)
STAGED_BATCHES = TableSpec("staged_batches", {"load_no": "bigint", **JOURNAL_COLUMNS})


class BatchRollbackError(ValueError):
    """Raised when a batch's facts or their replacements cannot be identified for rollback."""


@dataclass(frozen=True)
class LedgerEntry:
    """Row counts for one load. A stage's counts are None until that stage completes.

    ``source`` is ``files``, ``batch`` (typed trips), ``unstaged``, the name of a fully loaded
    table, or ``withdrawal`` (a batch rollback, where ``new_facts`` counts the restored facts).
    """

    load_no: int
    design: str
    source: str
    batch_date: date | None
    staged_rows: int
    new_riders: int | None = None
    new_bikes: int | None = None
    new_times: int | None = None
    new_stations: int | None = None
    new_facts: int | None = None
    total_facts: int | None = None

    @property
    def is_transformed(self) -> bool:
        """Whether this load's dimension members have been written."""
        return self.new_times is not None

    @property
    def is_loaded(self) -> bool:
        """Whether this load's trips have been written to the fact table."""
        return self.new_facts is not None

    @property
    def is_withdrawal(self) -> bool:
        """Whether this load rolls back the earlier loads of its batch date."""
        return self.source == "withdrawal" and self.batch_date is not None


class Loader:
    """Loads trips into a warehouse using one star schema design, creating any missing tables.

    A stage is committed only once it is recorded in the ledger, so after a failure or in another
    application a new ``Loader`` resumes each load at its first incomplete stage. The loader must be
    the only writer of loads to its tables; import existing rows with
    ``maintenance.bootstrap_tables``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        design: StarDesign | None = None,
        notation: ParseOptions = ParseOptions(),
    ) -> None:
        """``design`` defaults to the design of earlier loads, or ``CODE_KEYED`` if there are none.

        ``notation`` specifies how timestamps and missing values are formatted in input files.
        """
        rows = sorted(warehouse.read(LEDGER).collect())
        self._entries = {row.load_no: LedgerEntry(**row.asDict()) for row in rows}
        self.warehouse = warehouse
        self.notation = notation
        self.design = design or (DESIGNS[rows[0].design] if rows else CODE_KEYED)
        if rows and rows[0].design != self.design.name:
            raise ValueError(
                f"the warehouse was loaded as {rows[0].design}, not {design.name}"
            )

    @property
    def tables(self) -> list[TableSpec]:
        """All tables written by a load, in write order."""
        staging_tables = [STAGED_TRIPS, REJECTED_LINES, EXTRACTED_FILES, STAGED_BATCHES]
        return [*staging_tables, *self.design.tables.values(), REJECTED_TRIPS, LEDGER]

    def star(self) -> Star:
        """Read the current state of the star schema."""
        return Star.read(self.warehouse.read, self.design.tables)

    def traced_facts(self) -> DataFrame:
        """Return the loaded facts with the ``source`` and ``batch_date`` of their original load.

        ``restored`` flags facts that replaced a rolled-back fact. Compacted facts are all
        attributed to the latest of the merged loads.
        """
        loads = self.warehouse.read(LEDGER).selectExpr(
            "load_no AS origin", "source", "batch_date"
        )
        facts = withdrawal.read_facts_with_lineage(self.warehouse).join(loads, "origin")
        return facts.withColumn("restored", expr("origin <> load_no")).drop(
            "origin", "load_no"
        )

    def create(self) -> None:
        """Create any missing tables."""
        self.warehouse.create(*self.tables)

    def reset(self) -> None:
        """Drop all tables (facts, then dimensions, then staging) and recreate them."""
        maintenance.reset(self.warehouse, self.tables)
        self.warehouse.drop(PURGED_MEMBERS, maintenance.REPOINTED_FACTS)
        self.warehouse.drop(WITHDRAWN_FACTS, RESTORED_FACTS)
        self._entries.clear()

    def compact(self) -> None:
        """Complete pending loads, then compact the small files accumulated in each table."""
        self.finish()
        next_load_no = self._begin()
        for table in self.tables:
            maintenance.compact(self.warehouse, table, before=next_load_no)

    def run(self, lines: DataFrame, batch_date: date | None = None) -> None:
        """Extract, transform and load CSV lines into the fact table."""
        run_concurrently(
            self.warehouse.spark, self.create, partial(self.extract, lines, batch_date)
        )
        self.finish()

    def run_batches(self, staged_trips: DataFrame) -> None:
        """Load typed trips into the fact table, one ``batch_date`` at a time.

        Previously ingested rows are skipped, or raise ``BatchChangedError`` if they have changed. A
        batch's facts do not depend on later dimension members, so the next batch is staged and
        transformed while they load.
        """

        def stage_and_transform(batch: Batch) -> None:
            self._stage(batch, self._begin())
            self.transform()

        self.finish()
        with unseen_batches(STAGING.conform(staged_trips), self._journal()) as batches:
            for batch in batches:
                run_concurrently(
                    self.warehouse.spark, self.load, partial(stage_and_transform, batch)
                )
        self.load()

    def extract(self, lines: DataFrame, batch_date: date | None = None) -> None:
        """Stage files not yet extracted as one load dated ``batch_date`` (default: today)."""
        load_no = self._begin()
        batch_date = batch_date or date.today()
        staged_rows = stage_files(
            self.warehouse, lines, load_no, batch_date, self.notation
        )
        if staged_rows is not None:
            self._save(
                LedgerEntry(load_no, self.design.name, "files", batch_date, staged_rows)
            )

    def stage(self, trips: DataFrame, batch_date: date) -> None:
        """Stage typed trips as the batch for ``batch_date``.

        If nothing depends on the batch yet, resubmitting it overwrites its staged rows and restarts
        the load. Otherwise identical rows are a no-op, rows with a later ``src_row`` become a new
        load, and changed rows raise ``BatchChangedError``.
        """
        journal = self._journal()
        load_no = self._replaceable_load(batch_date)
        if load_no:
            journal = journal.filter(f"load_no <> {load_no}")
        batch_trips = STAGING.conform(trips.withColumn("batch_date", lit(batch_date)))
        with unseen_batches(batch_trips, journal) as batches:
            for batch in batches:
                if load_no and self._entries[load_no].is_transformed:
                    # Reset the ledger first, so a failure cannot leave new rows with stale members.
                    self._save(replace(self._entries[load_no], new_times=None))
                self._stage(batch, load_no or self._begin())

    def transform(self) -> None:
        """Extend the dimensions for every staged load that is not yet transformed."""
        for entry in list(self._entries.values()):
            if not entry.is_transformed:
                self._save(
                    self._transform(entry, self._staged(entry), entry.batch_date)
                )

    def load(self) -> None:
        """Write the facts of every transformed load that is not yet loaded."""
        for entry in list(self._entries.values()):
            if entry.is_withdrawal and not entry.is_loaded:
                self._save(self._withdraw(entry))
            elif entry.is_transformed and not entry.is_loaded:
                self._save(self._load(entry, self._staged(entry)))

    def finish(self) -> None:
        """Run the remaining transform and load stages of all pending loads."""
        self.transform()
        self.load()

    def discard_unfinished(self) -> None:
        """Discard loads that have no facts yet, so that corrected files can be resubmitted."""
        for entry in reversed(list(self._entries.values())):
            if not entry.is_loaded and not entry.is_withdrawal:
                del self._entries[entry.load_no]
                self._clear(entry.load_no)

    def load_trips(self, trips: DataFrame) -> LedgerEntry:
        """Load externally staged trips as a single load, without copying them to staging."""
        self.finish()
        entry = self._load_unstaged(
            STAGING.conform(trips), self._begin(), load_time=None
        )
        return self._save(entry)

    def load_table(self, trips: DataFrame, name: str) -> None:
        """Load a full table as one load, unless the same rows were already loaded under ``name``.

        If there is no ``src_row`` column, arrival order is derived by sorting on the 13 trip
        columns, with nulls last and NaN treated as null.
        """
        self.finish()
        spark = self.warehouse.spark
        digest = trips.agg(content_digest(*trips.columns)).first()[0]
        digest_matches = self._journal().filter(col("digest") == digest).collect()
        if any(self._entries[row.load_no].source == name for row in digest_matches):
            return
        load_no = self._begin()
        with ScratchDirectory(spark, dense=True) as scratch:
            if "src_row" not in trips.columns:
                sort_order = [asc_nulls_last(column) for column in TRIP_COLUMNS]
                normalized_trips = map_coordinates(trips, nan_to_null)
                trips = assign_sorted_row_numbers(
                    normalized_trips, "src_row", scratch, order=sort_order
                )
            entry = self._load_unstaged(STAGING.conform(trips), load_no, load_time=None)
        journal_row = STAGED_BATCHES.row(spark, load_no=load_no, digest=digest)
        self.warehouse.write(STAGED_BATCHES, journal_row, load_no)
        self._save(replace(entry, source=name))

    def withdraw(self, batch_date: date) -> RollbackResult:
        """Roll back a batch from staging and the fact table, restoring rides found in other loads.

        Dimension members and other facts keep their surrogate keys, and keys are never reused.
        Rolling back a date that is not loaded is a no-op, and a rolled-back date can be reloaded.
        The design must have one fact per ride. Roll back before compacting or purging: if the batch
        was compacted with others, or its replacement facts reference purged members, the rollback
        fails before anything is modified.
        """
        if self.design.unique_keys != (UNIQUE_RIDE_ID,):
            raise BatchRollbackError(
                f"a {self.design.name} star does not know facts by ride id alone"
            )
        self.finish()
        warehouse, load_no = self.warehouse, self._begin()
        if not (rollback_loads := self._standing_loads(batch_date, before=load_no)):
            return RollbackResult()
        for entry in map(self._entries.get, rollback_loads):
            facts = warehouse.read(self.design.fact, load=entry.load_no)
            if (self._staged(entry).count(), facts.count()) != (
                entry.staged_rows,
                entry.new_facts,
            ):
                raise BatchRollbackError(
                    f"the batch of {batch_date} was compacted with others"
                )

        batch_dates = warehouse.read(LEDGER).select("load_no", "batch_date")
        withdrawal.prepare(warehouse, self.design, rollback_loads, batch_dates, load_no)
        entry = LedgerEntry(
            load_no, self.design.name, "withdrawal", batch_date, staged_rows=0
        )
        self._save(
            replace(entry, new_riders=0, new_bikes=0, new_times=0, new_stations=0)
        )
        self.load()
        return withdrawal.outcome(warehouse, load_no)

    def load_files_directly(
        self, lines: DataFrame, load_time: datetime | None = None
    ) -> None:
        """Load the well-formed lines of new files, bypassing staging.

        Unparseable timestamps and numbers are treated as null. Since there is no staged row to
        reference, each line that does not become a fact is stored in full in ``refused_lines``.
        """
        self.finish()
        warehouse, load_no = self.warehouse, self._begin()
        with new_delivery(
            warehouse, lines, load_no, self.notation, lenient=True
        ) as delivery:
            if not delivery.file_count:
                return
            entry = self._load_unstaged(delivery.trips, load_no, load_time)
            rejections = warehouse.read(REJECTED_TRIPS, load=load_no).select(
                "src_row", "outcome"
            )
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.write(
                    REJECTED_LINES, delivery.refused_lines(rejections), load_no
                ),
                lambda: warehouse.write(EXTRACTED_FILES, delivery.files, load_no),
            )
        self._save(entry)

    def _begin(self) -> int:
        """Return the next load number, after clearing any uncommitted data written under it."""
        load_no = max(self._entries, default=BASE_LOAD) + 1
        self._clear(load_no)
        return load_no

    def _clear(self, load_no: int) -> None:
        self._empty(load_no, RESTORED_FACTS, WITHDRAWN_FACTS, *reversed(self.tables))

    def _empty(self, load_no: int, *tables: TableSpec) -> None:
        for table in tables:
            if load_no in self.warehouse.loads(table):
                self.warehouse.write(table, table.empty(self.warehouse.spark), load_no)

    def _standing_loads(self, batch_date: date, before: int) -> list[int]:
        """Return the load numbers for ``batch_date`` since its most recent rollback."""
        active_loads = []
        for entry in self._entries.values():
            if entry.batch_date == batch_date and entry.load_no < before:
                active_loads = (
                    [] if entry.is_withdrawal else [*active_loads, entry.load_no]
                )
        return active_loads

    def _withdraw(self, entry: LedgerEntry) -> LedgerEntry:
        withdrawal.apply_rollback(self.warehouse, entry.load_no)
        for load_no in self._standing_loads(entry.batch_date, before=entry.load_no):
            self._empty(load_no, REJECTED_TRIPS, STAGED_TRIPS, STAGED_BATCHES)
        removed, restored = withdrawal.outcome(self.warehouse, entry.load_no)
        previous_total = self._entries[entry.load_no - 1].total_facts
        return replace(
            entry, new_facts=restored, total_facts=previous_total - removed + restored
        )

    def _stage(self, batch: Batch, load_no: int) -> None:
        journal_row = batch.journal_row(STAGED_BATCHES, load_no=load_no)
        staged_rows, _ = run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.write(STAGED_TRIPS, batch.trips, load_no),
            lambda: self.warehouse.write(STAGED_BATCHES, journal_row, load_no),
        )
        self._save(
            LedgerEntry(
                load_no, self.design.name, "batch", batch.batch_date, staged_rows
            )
        )

    def _journal(self) -> DataFrame:
        """Read the journal rows of batches that are committed in the ledger."""
        return self.warehouse.read(
            STAGED_BATCHES, before=max(self._entries, default=BASE_LOAD) + 1
        )

    def _replaceable_load(self, batch_date: date) -> int | None:
        """Return the batch's latest load number if it has no facts and no dependent later load."""
        entries = self._entries.values()
        batch_entries = [
            e for e in entries if (e.source, e.batch_date) == ("batch", batch_date)
        ]
        if not batch_entries or batch_entries[-1].is_loaded:
            return None
        load_no = batch_entries[-1].load_no
        return (
            None
            if any(e.is_transformed for e in entries if e.load_no > load_no)
            else load_no
        )

    def _staged(self, entry: LedgerEntry) -> DataFrame:
        return self.warehouse.read(STAGED_TRIPS, load=entry.load_no)

    def _load_unstaged(
        self, trips: DataFrame, load_no: int, load_time: datetime | None
    ) -> LedgerEntry:
        entry = LedgerEntry(load_no, self.design.name, "unstaged", None, staged_rows=0)
        transform = partial(self._transform, entry, trips, load_time)
        entry, staged_rows = run_concurrently(
            self.warehouse.spark, transform, trips.count
        )
        return self._load(replace(entry, staged_rows=staged_rows), trips)

    def _transform(
        self, entry: LedgerEntry, trips: DataFrame, load_time: date | datetime | None
    ) -> LedgerEntry:
        inserted_counts = extend_dimensions(
            self.warehouse, self.design, trips, entry.load_no, load_time=load_time
        )
        return replace(
            entry,
            new_riders=inserted_counts["rider"],
            new_bikes=inserted_counts["bike"],
            new_times=inserted_counts["time"],
            new_stations=inserted_counts["station"],
        )

    def _load(self, entry: LedgerEntry, trips: DataFrame) -> LedgerEntry:
        inserted_count = load_facts(self.warehouse, self.design, trips, entry.load_no)
        previous_entry = self._entries.get(entry.load_no - 1)
        if previous_entry:
            previous_total = previous_entry.total_facts
        else:
            previous_total = self.warehouse.read(
                self.design.fact, before=entry.load_no
            ).count()
        return replace(
            entry, new_facts=inserted_count, total_facts=previous_total + inserted_count
        )

    def _save(self, entry: LedgerEntry) -> LedgerEntry:
        row = LEDGER.row(self.warehouse.spark, **asdict(entry))
        self.warehouse.write(LEDGER, row, entry.load_no)
        self._entries[entry.load_no] = entry
        log.info("%s", entry)
        return entry
