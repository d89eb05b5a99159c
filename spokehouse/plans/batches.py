"""Process a staging table incrementally in batches, each row exactly once and in date order.

A job's journal records the processed row range and its digest for each date. Late-arriving rows
for the same date form a new batch. Redelivered rows must be unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lag, struct

from spokehouse.functions.digests import content_digest
from spokehouse.schema import TableSpec
from spokehouse.scratch import ScratchDirectory
from spokehouse.sources.warehouse import Warehouse

JOURNAL_COLUMNS = {"batch_date": "date", "last_row": "bigint", "digest": "bigint"}


class BatchChangedError(ValueError):
    """Raised when an already processed batch is redelivered with different contents."""


@dataclass(frozen=True)
class Batch:
    """The unprocessed trips for one date, with their journal metadata."""

    batch_date: date
    last_row: int
    digest: int
    trips: DataFrame

    def journal_row(self, journal: TableSpec, **extra_fields: object) -> DataFrame:
        """Build this batch's row for a table that has the ``JOURNAL_COLUMNS``."""
        fields = {name: getattr(self, name) for name in JOURNAL_COLUMNS}
        return journal.row(self.trips.sparkSession, **fields, **extra_fields)


def journal_aggregates(staged: DataFrame) -> list[Column]:
    """Return the aggregate expressions that a journal records for each ``batch_date``."""
    return [F.max("src_row").alias("last_row"), content_digest(*staged.columns)]


def get_unprocessed_rows(staged: DataFrame, journal: DataFrame) -> DataFrame:
    """Return the staged rows beyond the journal's high-water mark for their date.

    Raises ``BatchChangedError`` if the other rows overlap a recorded batch without matching it
    exactly.
    """
    if journal.isEmpty():
        return staged
    prev_last_row = lag("last_row").over(
        Window.partitionBy("batch_date").orderBy("last_row")
    )
    batch_ranges = journal.select(
        struct(*JOURNAL_COLUMNS, prev_last_row.alias("after")).alias("noted")
    )
    in_batch_range = expr(
        "batch_date = noted.batch_date AND src_row <= noted.last_row"
        " AND (src_row > noted.after) IS NOT FALSE"
    )
    # The journal has only one row per load, so it is small enough to broadcast.
    joined = staged.join(broadcast(batch_ranges), in_batch_range, "left")

    redelivered = (
        joined.filter("noted IS NOT NULL")
        .groupBy("noted")
        .agg(content_digest(*staged.columns))
    )
    if mismatch := redelivered.filter("digest <> noted.digest").first():
        raise BatchChangedError(
            f"the batch of {mismatch.noted.batch_date} is not the one taken before"
        )
    return joined.filter("noted IS NULL").drop("noted")


@contextmanager
def unseen_batches(staged: DataFrame, journal: DataFrame) -> Iterator[list[Batch]]:
    """Yield a list of unprocessed batches, one per date, oldest first.

    Multiple batches are first materialized, partitioned by date, so the number of staging scans
    does not grow with the number of batches.
    """
    unprocessed = get_unprocessed_rows(staged, journal)
    batch_stats = sorted(
        unprocessed.groupBy("batch_date").agg(*journal_aggregates(staged)).collect()
    )
    with ScratchDirectory(staged.sparkSession, dense=True) as scratch:
        if len(batch_stats) > 1:
            unprocessed = scratch.materialize(unprocessed, "batch_date").select(
                *staged.columns
            )
        yield [
            Batch(*row, unprocessed.filter(col("batch_date") == row.batch_date))
            for row in batch_stats
        ]


def process_pending_batches(
    warehouse: Warehouse,
    staged: DataFrame,
    job_name: str,
    process_batch: Callable[[Batch, int], object],
) -> None:
    """Call ``process_batch`` with each of the job's pending batches and its load number.

    Completed batches are recorded in ``<job_name>_batches``. An interrupted batch is retried, so
    ``process_batch`` must be idempotent: it may read only earlier loads and write only its own.
    """
    journal = TableSpec(f"{job_name}_batches", JOURNAL_COLUMNS)
    completed = warehouse.read(journal)
    latest_date = completed.agg(F.max("batch_date")).first()[0]
    with unseen_batches(staged, completed) as batches:
        for load_no, batch in enumerate(batches, warehouse.next_load(journal)):
            if latest_date and batch.batch_date < latest_date:
                raise ValueError(
                    f"{job_name} has applied batches after {batch.batch_date} already"
                )
            process_batch(batch, load_no)
            warehouse.write(journal, batch.journal_row(journal), load_no)
