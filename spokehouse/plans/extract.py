"""Extract: ingest CSV files into the warehouse, each exactly once.

A file is identified by its name and content digest, so a known name with different content is new.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_date, expr, lit, min_by

from spokehouse.concurrency import run_concurrently
from spokehouse.functions import geo
from spokehouse.functions.parsing import ParseOptions
from spokehouse.operators.numbering import assign_sorted_row_numbers
from spokehouse.schema import FLAT_TRIPS, STAGING, TRIP_COLUMNS, TableSpec
from spokehouse.scratch import ScratchDirectory
from spokehouse.sources.trip_csv import (
    parse_file_headers,
    parse_text_records,
    cast_records,
)
from spokehouse.sources.warehouse import Warehouse
from spokehouse.trips import map_coordinates

log = logging.getLogger(__name__)

STAGED_TRIPS = replace(STAGING, is_bulky=True).plus(file_name="string")
IMPORTED_TRIPS = FLAT_TRIPS.plus(file_name="string")

REJECTED_LINES = TableSpec(
    "refused_lines",
    {
        "file_name": "string",
        "line_id": "bigint",
        "line_text": "string",
        "defect": "string",
    },
)
EXTRACTED_FILES = TableSpec(
    "extracted_files", {"file_name": "string", "digest": "bigint", "last_row": "bigint"}
)
FILE_IMPORT_RESULTS = TableSpec(
    "flat_import_files",
    {
        "file_name": "string",
        "is_accepted": "boolean",
        "bad_lines": "bigint",
        "first_bad_line": "bigint",
        "defect": "string",
        "digest": "bigint",
    },
)

_FILE_KEY_COLUMNS = ["file_name", "digest"]

# Maximum number of files per load to order with a single unpartitioned window.
MAX_BROADCAST_FILES = 1_000_000
_ROW_NUMBER_LIMIT = 2**62


@dataclass(frozen=True)
class ParsedFiles:
    """Parsed lines from files that the warehouse has not yet ingested.

    ``records`` has the typed trip columns, ``file_name``, ``line_id``, ``src_row`` (arrival order),
    and, for invalid rows, ``defect`` and ``line_text``. ``files`` has the ``extracted_files`` rows.
    """

    file_count: int
    files: DataFrame
    records: DataFrame
    lines: DataFrame
    scratch: ScratchDirectory

    @property
    def trips(self) -> DataFrame:
        """The valid records."""
        return self.records.filter("defect IS NULL")

    @property
    def defective(self) -> DataFrame:
        """The invalid records, in the ``refused_lines`` schema."""
        return self.records.filter("defect IS NOT NULL").select(*REJECTED_LINES.columns)

    def refused_lines(self, reasons: DataFrame) -> DataFrame:
        """Return the invalid records plus the source lines of trips whose ``src_row`` is in ``reasons``."""
        line_locations = self.trips.select("src_row", "file_name", "line_id")
        rejected = line_locations.join(reasons.toDF("src_row", "defect"), "src_row")
        with_text = self.lines.join(
            self.scratch.materialize(rejected), ["file_name", "line_id"]
        )
        return self.defective.unionByName(REJECTED_LINES.conform(with_text))


@contextmanager
def new_delivery(
    warehouse: Warehouse,
    lines: DataFrame,
    load: int,
    notation: ParseOptions,
    *,
    lenient: bool = False,
) -> Iterator[ParsedFiles]:
    """Parse and materialize the files in ``lines`` that were not extracted before ``load``.

    ``src_row`` is ordered by file name, then line, and continues from earlier loads. Each file is
    allocated a range as wide as its line ID span, which avoids shuffling the lines. If there are
    too many files or the IDs are too sparse, the lines are sorted and numbered instead.
    """
    extracted = warehouse.read(EXTRACTED_FILES, before=load)
    row_offset = warehouse.last_key(EXTRACTED_FILES, before=load, column="last_row")
    with ScratchDirectory(warehouse.spark, dense=True) as scratch:
        headers, metrics = scratch.measure(
            parse_file_headers(lines).join(extracted, _FILE_KEY_COLUMNS, "left_anti"),
            files=count("*"),
            width=expr("coalesce(sum(double(last_id) - double(header_id)), 0)"),
        )
        if (
            metrics.files <= MAX_BROADCAST_FILES
            and row_offset + metrics.width < _ROW_NUMBER_LIMIT
        ):
            cumulative_width = expr("sum(last_id - header_id)").over(
                Window.orderBy("file_name")
            )
            files = headers.withColumn("last_row", cumulative_width + row_offset)
            records = parse_text_records(lines, files, notation)
            records = records.withColumn(
                "src_row", expr("last_row - (last_id - line_id)")
            )
        else:
            sort_columns = ["file_name", "line_id"]
            records = parse_text_records(lines, headers, notation)
            records = assign_sorted_row_numbers(
                records, "src_row", scratch, order=sort_columns, after=row_offset
            )
            last_rows = records.groupBy("file_name").agg(
                F.max("src_row").alias("last_row")
            )
            files = headers.join(last_rows, "file_name", "left")

        records = cast_records(records, notation, lenient=lenient)
        records = records.withColumn(
            "line_text", expr("if(defect IS NULL, NULL, line_text)")
        )
        records = records.select("src_row", *TRIP_COLUMNS, *REJECTED_LINES.columns)
        yield ParsedFiles(
            metrics.files, files, scratch.materialize(records), lines, scratch
        )


def stage_files(
    warehouse: Warehouse,
    lines: DataFrame,
    load: int,
    batch_date: date | None = None,
    notation: ParseOptions = ParseOptions(),
) -> int | None:
    """Write the valid lines of new files to staging under ``load``, typed but not cleaned.

    Invalid data lines go to ``refused_lines`` with the rejection reason. Returns the number of
    staged rows, or None if every file was already extracted.
    """
    batch_date_col = current_date() if batch_date is None else lit(batch_date)
    with new_delivery(warehouse, lines, load, notation) as parsed:
        trips = parsed.trips.withColumn("batch_date", batch_date_col)
        staged_count, _, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.write(STAGED_TRIPS, trips, load),
            lambda: warehouse.write(REJECTED_LINES, parsed.defective, load),
            lambda: warehouse.write(EXTRACTED_FILES, parsed.files, load),
        )
    return staged_count if parsed.file_count else None


def import_files_atomically(
    warehouse: Warehouse,
    lines: DataFrame,
    notation: ParseOptions = ParseOptions(),
    *,
    to_degrees: bool = True,
) -> int:
    """Append files to the flat trip table, importing each file atomically.

    A bad header or any invalid line rejects the whole file; ``flat_import_files`` records why, and
    a corrected file can be resubmitted. Accepted files are never imported twice. All their rows
    become visible together, in one load. Returns the number of imported rows.
    """
    load = warehouse.next_load(FILE_IMPORT_RESULTS)
    imported = warehouse.read(FILE_IMPORT_RESULTS).filter("is_accepted")
    with ScratchDirectory(warehouse.spark) as scratch:
        headers = scratch.materialize(
            parse_file_headers(lines).join(imported, _FILE_KEY_COLUMNS, "left_anti")
        )
        records = cast_records(parse_text_records(lines, headers, notation), notation)
        records = scratch.materialize(
            records.select("line_id", "defect", *IMPORTED_TRIPS.columns)
        )
        import_results, metrics = scratch.measure(
            _build_import_results(headers, records),
            refused=expr("count_if(NOT is_accepted)"),
        )
        trips = records.join(
            import_results.filter("is_accepted"), "file_name", "left_semi"
        )
        if to_degrees:
            trips = map_coordinates(trips, geo.to_degrees)
        row_count = warehouse.write(IMPORTED_TRIPS, trips, load)
        # Write the results last: until they are committed, a restart reuses the same load number.
        warehouse.write(FILE_IMPORT_RESULTS, import_results, load)
    if metrics.refused:
        log.info(
            "%d files were refused; %s says why",
            metrics.refused,
            FILE_IMPORT_RESULTS.name,
        )
    return row_count


def _build_import_results(headers: DataFrame, records: DataFrame) -> DataFrame:
    errors_by_file = (
        records.filter("defect IS NOT NULL")
        .groupBy("file_name")
        .agg(
            count("*").alias("bad_lines"),
            F.min("line_id").alias("first_bad_line"),
            min_by("defect", "line_id").alias("defect"),
        )
    )
    return headers.join(errors_by_file, "file_name", "left").selectExpr(
        "file_name",
        "layout IS NOT NULL AND defect IS NULL AS is_accepted",
        "coalesce(bad_lines, 0) AS bad_lines",
        "first_bad_line",
        "if(layout IS NULL, 'bad_header', defect) AS defect",
        "digest",
    )
