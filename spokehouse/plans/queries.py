"""Run each load plan against the tables in a data directory and return its output.

Inputs are never modified: each run uses its own temporary warehouse.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from spokehouse.concurrency import map_concurrently
from spokehouse.network.places import with_nearest_codes
from spokehouse.operators.joins import union_all
from spokehouse.plans import corrections, designs, extract, history, maintenance
from spokehouse.plans.consolidation import consolidate_sources
from spokehouse.plans.dimensions import extend_dimensions
from spokehouse.plans.loader import LEDGER, Loader
from spokehouse.schema import (
    BIKE,
    DIMENSION_TABLES,
    FACT,
    FLAT_TRIPS,
    RIDER,
    STAGING,
    STAR_TABLES,
    STATION,
    TIME,
    TRIP_CODES,
    TRIP_COLUMNS,
    TRIP_CSV,
    TRIP_TIMES,
    WAREHOUSE_TABLES,
    TableSpec,
)
from spokehouse.scratch import ScratchDirectory, materialize
from spokehouse.sources.database import configured_database
from spokehouse.sources.folder import read_star, read_table
from spokehouse.sources.warehouse import BASE_LOAD, FIRST_LOAD, Warehouse
from spokehouse.star import Star

_TIME_AND_TYPE_COLUMNS = (*TRIP_TIMES, "rider_type", "bike_type")


def _create_writable_copy(
    spark: SparkSession, data_dir: str, *tables: TableSpec
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    maintenance.bootstrap_tables(
        warehouse, tables, partial(read_table, spark, data_dir)
    )
    return warehouse


def _load_staging(
    spark: SparkSession, data_dir: str, design: designs.StarDesign
) -> Loader:
    loader = Loader(Warehouse.temporary(spark), design)
    loader.load_trips(read_table(spark, data_dir, STAGING))
    return loader


def _extend_dimensions_from_staging(
    warehouse: Warehouse, data_dir: str, *only: str
) -> None:
    staged = read_table(warehouse.spark, data_dir, STAGING)
    extend_dimensions(warehouse, designs.CODE_KEYED, staged, FIRST_LOAD, only=only)


def _append_trips(data_dir: str, trips: DataFrame) -> DataFrame:
    warehouse = _create_writable_copy(
        trips.sparkSession, data_dir, *STAR_TABLES.values()
    )
    loader = Loader(warehouse, designs.RIDE_KEYED)
    entry = loader.load_trips(trips)
    inserted = replace(loader.star(), fact=warehouse.read(FACT, load=entry.load_no))
    return inserted.trips().select(
        "trip_key", "ride_id", *_TIME_AND_TYPE_COLUMNS, "start_code", "end_code"
    )


def _select_station_numbers(star: Star) -> DataFrame:
    trips = star.trips("start_time", "start_station", "end_station", how="left")
    station_columns = ("start_number", "start_name", "end_number", "end_name")
    return trips.select("ride_id", "started_at", *station_columns)


def staged_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files through staging into a star schema; return the denormalized facts."""
    loader = Loader(Warehouse.temporary(spark))
    loader.run(read_table(spark, data_dir, TRIP_CSV))
    station_columns = ("start_code", "start_name", "end_code", "end_name")
    return (
        loader.star()
        .trips()
        .select("ride_id", *_TIME_AND_TYPE_COLUMNS, *station_columns)
    )


def import_csv_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid lines of the CSV files; return the staged trips with their file name."""
    warehouse = Warehouse.temporary(spark)
    Loader(warehouse).extract(read_table(spark, data_dir, TRIP_CSV))
    return warehouse.read(extract.STAGED_TRIPS).select("file_name", *TRIP_COLUMNS)


def import_flat_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import fully valid CSV files into the flat table; return it with coordinates in degrees."""
    warehouse = Warehouse.temporary(spark)
    extract.import_files_atomically(warehouse, read_table(spark, data_dir, TRIP_CSV))
    return warehouse.read(extract.IMPORTED_TRIPS).select("file_name", *TRIP_COLUMNS)


def direct_name_keyed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files without staging, keying stations by name; return the loaded trips."""
    loader = Loader(Warehouse.temporary(spark), designs.NAME_KEYED)
    loader.load_files_directly(read_table(spark, data_dir, TRIP_CSV))
    station_columns = ("start_name", "end_name", "start_latitude", "start_longitude")
    return loader.star().trips().select(*_TIME_AND_TYPE_COLUMNS, *station_columns)


def transform_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the four existing dimensions from staging; return the inserted members."""
    warehouse = _create_writable_copy(spark, data_dir, *DIMENSION_TABLES.values())
    _extend_dimensions_from_staging(warehouse, data_dir)
    output_spec = TableSpec(
        "added_members",
        {
            "dimension": "string",
            "member_key": "bigint",
            "member_text": "string",
            "member_ts": "timestamp_ntz",
            "station_name": "string",
        },
    )

    def read_new_members(name: str, dimension: designs.DimensionSpec) -> DataFrame:
        value_column = "member_ts" if name == "time" else "member_text"
        members = warehouse.read(dimension.table, load=FIRST_LOAD)
        members = members.withColumnsRenamed(
            {dimension.key: "member_key", dimension.member: value_column}
        )
        return output_spec.conform(members.withColumn("dimension", lit(name)))

    return union_all(
        read_new_members(*item) for item in designs.CODE_KEYED.dimensions.items()
    )


def build_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the time dimension from all staged start and end timestamps."""
    warehouse = Warehouse.temporary(spark)
    _extend_dimensions_from_staging(warehouse, data_dir, "time")
    return warehouse.read(TIME)


def insert_new_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new stations from staging; return all stations with an ``is_new`` flag."""
    warehouse = _create_writable_copy(spark, data_dir, STATION)
    _extend_dimensions_from_staging(warehouse, data_dir, "station")
    return union_all(
        warehouse.read(STATION, load=load_no).withColumn(
            "is_new", lit(load_no != BASE_LOAD)
        )
        for load_no in (BASE_LOAD, FIRST_LOAD)
    )


def load_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging into an empty star schema; return each fact's ride id and six foreign keys."""
    return (
        _load_staging(spark, data_dir, designs.CODE_KEYED).star().fact.drop("trip_key")
    )


def load_fact_keep_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging, keeping trips with unmatched stations; return the trips with their keys."""
    trips = (
        _load_staging(spark, data_dir, designs.KEEP_UNMATCHED).star().trips(how="left")
    )
    return trips.select(
        "trip_key", "ride_id", *_TIME_AND_TYPE_COLUMNS, "start_code", "end_code"
    )


def load_case_sensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return only the staged trips whose rider and bike types are already lowercase."""
    trips = _load_staging(spark, data_dir, designs.CASE_SENSITIVE).star().trips()
    return trips.select("ride_id", *_TIME_AND_TYPE_COLUMNS, "start_code", "end_code")


def load_with_dotless_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging, keying stations by their code's digits; return each ride's stations."""
    return _select_station_numbers(
        _load_staging(spark, data_dir, designs.DOTLESS_CODES).star()
    )


def load_with_truncated_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging, keying stations by their code's integer part; return each ride's stations."""
    return _select_station_numbers(
        _load_staging(spark, data_dir, designs.TRUNCATED_CODES).star()
    )


def append_to_stored_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged rides missing from the existing star schema; return the inserted trips."""
    return _append_trips(data_dir, read_table(spark, data_dir, STAGING))


def append_with_nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap dockless endpoints to a nearby station and append the rides; return those inserted."""
    staged, stations = (
        read_table(spark, data_dir, table) for table in (STAGING, STATION)
    )
    with ScratchDirectory(spark) as scratch:
        return _append_trips(
            data_dir, scratch.materialize(with_nearest_codes(staged, stations))
        )


def batch_load_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches incrementally; return the ledger's row counts for each batch."""
    warehouse = Warehouse.temporary(spark)
    Loader(warehouse).run_batches(read_table(spark, data_dir, STAGING))
    return warehouse.read(LEDGER).drop("load_no", "design", "source")


def consolidate_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flat table, staging and CSV files into the existing star; return the new trips."""
    loader = consolidate_sources(
        Warehouse.temporary(spark), partial(read_table, spark, data_dir)
    )
    trips = replace(loader.star(), fact=loader.traced_facts()).trips()
    source_table = expr(
        f"if(source = 'files', '{TRIP_CSV.name}', source) AS source_table"
    )
    return trips.select(
        "trip_key",
        source_table,
        "ride_id",
        *_TIME_AND_TYPE_COLUMNS,
        "start_code",
        "end_code",
    )


def withdraw_loaded_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches and roll back the second; return the remaining and restored rides."""
    staged = read_table(spark, data_dir, STAGING)
    warehouse = Warehouse.temporary(spark)
    loader = Loader(warehouse, designs.RIDE_KEYED)
    # Preload stations: a trip may reference one that is only described in a later batch.
    extend_dimensions(warehouse, loader.design, staged, BASE_LOAD, only=["station"])
    loader.run_batches(staged)
    batch_dates = sorted(
        {entry.batch_date for entry in warehouse.read(LEDGER).collect()}
    )
    if len(batch_dates) > 1:
        loader.withdraw(batch_dates[1])
    trips = replace(loader.star(), fact=loader.traced_facts()).trips()
    code_columns = ("start_code", "end_code")
    return trips.select(
        "ride_id", "batch_date", *_TIME_AND_TYPE_COLUMNS, *code_columns, "restored"
    )


def warehouse_create_reset_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, reopen, reset and reload a warehouse; return its row counts after each phase."""
    warehouse = Warehouse.temporary(spark)

    def populate_tables() -> None:
        warehouse.create(*WAREHOUSE_TABLES)
        maintenance.append_tables(
            warehouse, WAREHOUSE_TABLES, partial(read_table, spark, data_dir)
        )

    phases = {
        "loaded": populate_tables,
        "reopened": lambda: Warehouse(spark, warehouse.location).create(
            *WAREHOUSE_TABLES
        ),
        "reset": lambda: maintenance.reset(warehouse, WAREHOUSE_TABLES),
        "reloaded": populate_tables,
    }
    phase_counts = []
    for phase, run_phase in phases.items():
        run_phase()
        row_counts = maintenance.count_table_rows(warehouse, WAREHOUSE_TABLES)
        phase_counts.append(
            materialize(row_counts.select(lit(phase).alias("phase"), "*"))
        )
    return union_all(phase_counts)


def rescale_stored_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the flat table's coordinates from microdegrees to degrees; return the table."""
    warehouse = _create_writable_copy(spark, data_dir, extract.IMPORTED_TRIPS)
    maintenance.rescale_flat_table(warehouse)
    return warehouse.read(extract.IMPORTED_TRIPS).select(*TRIP_COLUMNS)


def distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the flat table without exact duplicates; return each trip with its occurrence count."""
    warehouse = Warehouse.temporary(spark)
    maintenance.store_distinct_trips(warehouse, read_table(spark, data_dir, FLAT_TRIPS))
    return warehouse.read(maintenance.DISTINCT_TRIPS)


def merge_repeated_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the existing dimension members; return each fact's keys and ``changed`` flag."""
    warehouse = _create_writable_copy(spark, data_dir, FACT, TIME, RIDER, BIKE)
    maintenance.deduplicate_members(warehouse)
    remapped_facts = warehouse.read(maintenance.REPOINTED_FACTS).withColumn(
        "changed", lit(True)
    )
    facts = warehouse.read(FACT).drop("ride_id", "start_station_key", "end_station_key")
    return facts.join(remapped_facts, "trip_key", "left").fillna({"changed": False})


def purge_unused_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete dimension members that no fact references; return their dimensions and keys."""
    return maintenance.purge_members(
        _create_writable_copy(spark, data_dir, *STAR_TABLES.values())
    )


def upsert_corrected_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batches by ride id; return the latest version of each ride."""
    staged = read_table(spark, data_dir, STAGING)
    return corrections.upsert_rides(Warehouse.temporary(spark), staged).read()


def refresh_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return daily arrivals per station, accounting for late and corrected rides."""
    staged = read_table(spark, data_dir, STAGING)
    return corrections.refresh_arrivals(Warehouse.temporary(spark), staged).read()


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track station name and position changes per batch (SCD Type 2); return all versions."""
    staged = read_table(spark, data_dir, STAGING)
    versions = history.track_stations(Warehouse.temporary(spark), staged).read()
    return versions.withColumns(
        {column: col(column).cast("string") for column in ("valid_from", "valid_to")}
    )


def trips_with_station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station history; return each staged trip with the versions valid for its batch."""
    staged = read_table(spark, data_dir, STAGING)
    versions = history.track_stations(Warehouse.temporary(spark), staged).read()
    trips = staged.select("src_row", "batch_date", *TRIP_CODES)
    return history.with_station_versions(trips, versions)


def category_members_with_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rider and bike types across batches; return each with its validity period."""
    warehouse = Warehouse.temporary(spark)
    history.track_categories(warehouse, read_table(spark, data_dir, STAGING))
    return union_all(
        warehouse.read(designs.NAME_KEYED.tables[name]).selectExpr(
            f"'{name}' AS dimension",
            f"{name}_key AS member_key",
            f"{name}_type AS member_text",
            "valid_from",
            "string(date(valid_to)) AS valid_to",
        )
        for name in history.CATEGORY_DIMENSIONS
    )
