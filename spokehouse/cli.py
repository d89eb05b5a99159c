"""Command-line interface to load, validate, query and export a trip warehouse."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.parsing import MISSING_TOKENS, TIME_FORMATS, ParseOptions
from spokehouse.operators.constraints import ConstraintViolation, enforce_constraints
from spokehouse.plans import (
    database_staging,
    database_star,
    exports,
    extract,
    facts,
    maintenance,
)
from spokehouse.plans.batches import BatchChangedError
from spokehouse.plans.consolidation import consolidate_sources
from spokehouse.plans.designs import DESIGNS, NAME_KEYED
from spokehouse.plans.loader import LEDGER, BatchRollbackError, Loader
from spokehouse.quality import inspection
from spokehouse.registry import QUERIES
from spokehouse.reports import demand
from spokehouse.schema import STAGING
from spokehouse.session import build_session
from spokehouse.sources.database import JdbcDatabase
from spokehouse.sources.files import read_lines, write_csv
from spokehouse.sources.folder import read_table
from spokehouse.sources.warehouse import Warehouse
from spokehouse.streaming.loads import ingest_files

ARGUMENTS = {
    "location": {"help": "the warehouse's folder"},
    "files": {"help": "a trip CSV file, a glob or a folder"},
    "path": {"help": "a Parquet file or folder of staged trips"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "a query, as shown by 'list'",
    },
    "data_dir": {"help": "a folder with the input tables as <table>.parquet"},
    "date": {
        "type": date.fromisoformat,
        "help": "a batch's date, as the ledger shows it",
    },
    "ride_ids": {"nargs": "+"},
    "statement": {"help": "Spark SQL in which the tables go by their plain names"},
    "--design": {
        "choices": DESIGNS,
        "help": "the kind of star; fixed by the first load",
    },
    "--batch-date": {
        "type": date.fromisoformat,
        "help": "the date of the load; today if omitted",
    },
    "--time-format": {
        "action": "append",
        "help": "such as 'M/d/yyyy H:mm'; may be repeated",
    },
    "--missing": {
        "action": "append",
        "help": "a field that stands for no value; may be repeated",
    },
    "--table": {"default": STAGING.name, "help": "the database's staging table"},
    "--merge": {
        "action": "store_true",
        "help": "add by business key to tables with other rows",
    },
    "--every": {"help": "keep running and look this often, such as '1 minute'"},
    "--keep-scale": {
        "action": "store_true",
        "help": "leave millionths of a degree as they are",
    },
    "--output": {
        "help": "write the result to this new folder instead of showing its first rows"
    },
    "--format": {"choices": ("parquet", "csv"), "default": "parquet"},
    "--rows": {"type": int, "default": 100, "help": "how many rows to show"},
}
_RESULT_ARGS = ("--output", "--format", "--rows")
_FILE_ARGS = ("files", "--time-format", "--missing")


class CommandContext(argparse.Namespace):
    """Parsed arguments of one invocation, with a lazily created session, warehouse and loader."""

    design = time_format = missing = None

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session."""
        return SparkSession.getActiveSession() or build_session(self.master)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse at the given location."""
        return Warehouse(self.spark, self.location, self.database)

    @cached_property
    def loader(self) -> Loader:
        """The warehouse's loader."""
        return Loader(self.warehouse, DESIGNS.get(self.design), self.notation)

    @property
    def notation(self) -> ParseOptions:
        """The timestamp formats and missing-value tokens of the input files."""
        return ParseOptions(
            self.time_format or TIME_FORMATS, self.missing or MISSING_TOKENS
        )

    @property
    def lines(self) -> DataFrame:
        """The raw lines of the input files."""
        return read_lines(self.spark, self.files)

    def deliver(self, result_df: DataFrame) -> None:
        """Show the result, or write it to ``--output`` if given."""
        if not self.output:
            result_df.show(self.rows, truncate=False)
        elif self.format == "csv":
            write_csv(result_df, self.output)
        else:
            result_df.write.parquet(self.output)

    def show_ledger(self) -> None:
        """Show the most recent entries in the load ledger."""
        self.warehouse.read(LEDGER).orderBy("load_no", ascending=False).show(5)


Command = Callable[[CommandContext], None]
COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def command(name: str, *arguments: str) -> Callable[[Command], Command]:
    """Register a subcommand with the named ``ARGUMENTS``; the handler's docstring is its help."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, arguments
        return handler

    return register


@command("create", "location", "--design")
def _create(call: CommandContext) -> None:
    """Create any missing tables."""
    call.loader.create()


@command("reset", "location")
def _reset(call: CommandContext) -> None:
    """Drop and recreate the staging, star schema and ledger tables."""
    call.loader.reset()
    _list_orphaned_dirs(call)


@command("leftovers", "location")
def _list_orphaned_dirs(call: CommandContext) -> None:
    """List directories orphaned by dropped or rewritten tables."""
    for directory in call.warehouse.leftovers():
        print(f"no longer used: {directory}")


@command("run", "location", *_FILE_ARGS, "--design", "--batch-date")
def _run(call: CommandContext) -> None:
    """Extract, transform and load new CSV files, and resume any interrupted load."""
    call.loader.run(call.lines, call.batch_date)
    call.show_ledger()


@command("extract", "location", *_FILE_ARGS, "--design", "--batch-date")
def _extract(call: CommandContext) -> None:
    """Stage new CSV files."""
    call.loader.extract(call.lines, call.batch_date)
    call.show_ledger()


@command("transform", "location")
def _transform(call: CommandContext) -> None:
    """Add new dimension members from the staged data."""
    call.loader.transform()
    call.show_ledger()


@command("load", "location")
def _load(call: CommandContext) -> None:
    """Write fact rows for the transformed batches."""
    call.loader.load()
    call.show_ledger()


@command("discard", "location")
def _discard(call: CommandContext) -> None:
    """Roll back unfinished loads so that corrected files can be resubmitted."""
    call.loader.discard_unfinished()
    call.show_ledger()


@command("withdraw", "location", "date")
def _withdraw(call: CommandContext) -> None:
    """Roll back a loaded batch, keeping rides that also appear in other batches."""
    removed_count, restored_count = call.loader.withdraw(call.date)
    print(f"{removed_count} facts removed, {restored_count} restored")


@command("consolidate", "location", "data_dir")
def _consolidate(call: CommandContext) -> None:
    """Merge a data directory's star schema, flat table, staging and CSV lines into one warehouse."""
    consolidate_sources(call.warehouse, partial(read_table, call.spark, call.data_dir))
    call.show_ledger()


@command("watch", "location", *_FILE_ARGS, "--every")
def _watch(call: CommandContext) -> None:
    """Stage CSV files as they arrive in a directory."""
    ingest_files(
        call.files, call.warehouse, call.every, call.notation
    ).awaitTermination()


@command("load-batches", "location", "path", "--design")
def _load_batches(call: CommandContext) -> None:
    """Load typed trips from Parquet, one batch date at a time."""
    call.loader.run_batches(call.spark.read.parquet(call.path))
    call.show_ledger()


@command("stage-database", *_FILE_ARGS, "--table", *_RESULT_ARGS)
def _stage_database(call: CommandContext) -> None:
    """Append new CSV files to a staging table in the database, and show the rejected lines."""
    database = JdbcDatabase.from_settings(call.spark)
    rejected_df = database_staging.stage_in_database(
        call.lines, database, call.table, call.notation
    )
    call.deliver(rejected_df)


@command("load-database", "location", "--design", "--table")
def _load_database(call: CommandContext) -> None:
    """Load from the staging table of the database configured by spark.spokehouse.jdbc settings."""
    database_staging.load_from_database(
        call.loader, JdbcDatabase.from_settings(call.spark), call.table
    )
    call.show_ledger()


@command("load-direct", "location", *_FILE_ARGS)
def _load_direct(call: CommandContext) -> None:
    """Load CSV files, without staging, into a star schema that keys stations by name."""
    Loader(call.warehouse, NAME_KEYED, call.notation).load_files_directly(call.lines)
    call.show_ledger()


@command("import-flat", "location", *_FILE_ARGS, "--keep-scale")
def _import_flat(call: CommandContext) -> None:
    """Import CSV files into the flat trip table, atomically per file."""
    to_degrees = not call.keep_scale
    extract.import_files_atomically(
        call.warehouse, call.lines, call.notation, to_degrees=to_degrees
    )
    call.warehouse.read(extract.FILE_IMPORT_RESULTS).orderBy("is_accepted").show(
        truncate=False
    )


@command("rescale", "location")
def _rescale(call: CommandContext) -> None:
    """Convert the flat table's coordinates from microdegrees to degrees, at most once."""
    maintenance.rescale_flat_table(call.warehouse)


@command("tidy", "location")
def _tidy(call: CommandContext) -> None:
    """Resume interrupted loads, deduplicate dimension members and purge unused ones."""
    call.loader.finish()
    maintenance.deduplicate_members(call.warehouse, call.loader.design)
    purged_df = maintenance.purge_members(call.warehouse, call.loader.design)
    purged_df.groupBy("dimension").count().show()


@command("compact", "location")
def _compact(call: CommandContext) -> None:
    """Compact the small files left by completed loads in the staging and star schema tables."""
    call.loader.compact()


@command("check", "location")
def _check(call: CommandContext) -> None:
    """Validate the fact table's unique, primary and foreign keys; exit with 1 on any violation."""
    enforce_constraints(
        facts.find_constraint_violations(
            call.loader.star().fact, call.loader.design, call.warehouse
        )
    )
    print("all constraints hold")


@command("report", "location", *_RESULT_ARGS)
def _report(call: CommandContext) -> None:
    """Show peak hours by station and by rider type, and usage by bike type."""
    reports_df = demand.business_reports(call.loader.star())
    call.deliver(reports_df.orderBy("report", "place"))


@command("preview", "location", *_RESULT_ARGS)
def _preview(call: CommandContext) -> None:
    """Show the row count and ten rows of the staging table and each star schema table."""
    tables = [extract.STAGED_TRIPS, *call.loader.design.tables.values()]
    call.deliver(inspection.preview_tables(call.warehouse.read, tables))


@command("trace", "location", "ride_ids", *_RESULT_ARGS)
def _trace(call: CommandContext) -> None:
    """Show the given rides as they appear in the staging and fact tables."""
    staged_df = call.warehouse.read(extract.STAGED_TRIPS)
    call.deliver(
        inspection.trace_rides(staged_df, call.loader.star().conformed(), call.ride_ids)
    )


@command("sql", "location", "statement", *_RESULT_ARGS)
def _sql(call: CommandContext) -> None:
    """Run a SQL statement on the warehouse."""
    optional_tables = (
        extract.IMPORTED_TRIPS,
        extract.FILE_IMPORT_RESULTS,
        exports.WIDE_TRIPS,
        database_star.UNPUBLISHED_ROWS,
        facts.WITHDRAWN_FACTS,
    )
    call.warehouse.create(
        *filter(call.warehouse.exists, [*call.loader.tables, *optional_tables])
    )
    catalog = call.spark.catalog
    previous_database = catalog.currentDatabase()
    catalog.setCurrentDatabase(call.warehouse.database)
    try:
        call.deliver(call.spark.sql(call.statement))
    finally:
        catalog.setCurrentDatabase(previous_database)


@command("export-wide", "location")
def _export_wide(call: CommandContext) -> None:
    """Export the star schema as one wide table partitioned by start month, and print its path."""
    exports.export_wide_trips(call.loader.star(), call.warehouse)
    print(call.warehouse.folder(exports.WIDE_TRIPS))


@command("export-database", "location", "--merge")
def _export_database(call: CommandContext) -> None:
    """Export the star schema to the database configured by spark.spokehouse.jdbc settings."""
    database = JdbcDatabase.from_settings(call.spark)
    design = call.loader.design
    if call.merge:
        exports.merge_star(call.loader.star(), database, design)
    else:
        exports.create_star(database, design)
        exports.export_star(call.loader.star(), database, design.tables)


@command("publish-database", "location")
def _publish_database(call: CommandContext) -> None:
    """Publish star schema rows that satisfy key and length constraints, and count the rejects."""
    database = JdbcDatabase.from_settings(call.spark)
    database_star.publish_star(call.loader.star().conformed(), database, call.warehouse)
    rejected_df = call.warehouse.read(database_star.UNPUBLISHED_ROWS)
    rejected_df.groupBy("table_name", "outcome").count().show()


@command("append-database", "path")
def _append_database(call: CommandContext) -> None:
    """Append typed trips from Parquet to the database's star schema, inserting only new rows."""
    trips_df = call.spark.read.parquet(call.path)
    database_star.append_trips(trips_df, JdbcDatabase.from_settings(call.spark))


@command("list")
def _list(_: CommandContext) -> None:
    """List the queries that can be run on a data directory."""
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {query.__doc__}")


@command("query", "name", "data_dir", *_RESULT_ARGS)
def _query(call: CommandContext) -> None:
    """Run one of the listed queries."""
    call.deliver(QUERIES[call.name](call.spark, call.data_dir))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    parser = argparse.ArgumentParser(prog="spokehouse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument("--database", help="the warehouse's name in the catalog")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])

    call = parser.parse_args(argv, CommandContext())
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        call.run(call)
    except (BatchRollbackError, BatchChangedError, ConstraintViolation) as error:
        print(error)
        return 1
    return 0
