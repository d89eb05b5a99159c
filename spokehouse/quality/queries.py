"""Entry points that run cleaning steps and data quality checks on a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokehouse import trips
from spokehouse.operators.constraints import find_length_violations
from spokehouse.quality import deliveries, inspection, integrity, staging, stations
from spokehouse.schema import (
    FACT,
    FLAT_TRIPS,
    STAGING,
    STAR_MAX_LENGTHS,
    STATION,
    TRIP_COORDINATES,
    TRIP_CSV,
    WAREHOUSE_TABLES,
)
from spokehouse.sources.folder import read_star, read_table
from spokehouse.sources.warehouse import Warehouse

# Default ride IDs and station surrogate key for routine spot checks.
SPOT_CHECK_RIDES = ("7A10C4E92B5D3F68", "D05E8B3176A9C2F4", "2F9C61D7E0B84A35")
SPOT_CHECK_STATION = "1726"


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines and rejected lines by reason for each CSV file."""
    return deliveries.audit_lines(
        read_table(spark, data_dir, TRIP_CSV), Warehouse.temporary(spark)
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per CSV file and count the codes that inference would corrupt."""
    return deliveries.infer_column_types(read_table(spark, data_dir, TRIP_CSV))


def parse_trip_timestamps(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report each CSV file's timestamp formats and whether strict parsing would succeed."""
    return deliveries.time_formats(read_table(spark, data_dir, TRIP_CSV), strict=strict)


def normalize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize staged trips: lowercase types, fill missing names and add calendar fields."""
    return trips.normalize(read_table(spark, data_dir, STAGING))


def repair_coordinate_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing decimal points in the flat table's coordinates."""
    restored = trips.restore_decimal_points(read_table(spark, data_dir, FLAT_TRIPS))
    return restored.select("ride_id", "started_at", *TRIP_COORDINATES, "repaired")


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, top frequency and max length per batch and trip column."""
    return staging.profile_columns(read_table(spark, data_dir, STAGING))


def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips with implausible timestamps or coordinates, one row per failed rule."""
    return staging.find_implausible_trips(read_table(spark, data_dir, STAGING))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each batch that arrived more than an hour, a day or a week late."""
    return staging.measure_lateness(read_table(spark, data_dir, STAGING))


def fact_load_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staging rows by load outcome to show why some would not reach the fact table."""
    return staging.count_load_outcomes(read_table(spark, data_dir, STAGING))


def reconcile_staging_with_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each ride exists in both staging and the fact table with matching values."""
    return staging.reconcile_rides(
        read_table(spark, data_dir, STAGING), read_star(spark, data_dir)
    )


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample stratified by batch and rider type."""
    return staging.sample_for_spot_check(read_table(spark, data_dir, STAGING))


def station_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct names and coordinates in staging for each station code."""
    return stations.find_station_variants(read_table(spark, data_dir, STAGING))


def station_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which station codes would collide if cast to numbers."""
    return stations.find_code_collisions(read_table(spark, data_dir, STAGING))


def truncated_code_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that a join on truncated station codes would drop or duplicate."""
    staged, station_dim = (
        read_table(spark, data_dir, table) for table in (STAGING, STATION)
    )
    return stations.measure_truncation_fanout(staged, station_dim)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star schema rows whose business key is not unique."""
    return integrity.find_unique_key_violations(read_star(spark, data_dir))


def check_fact_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows whose six-column composite key has a null or is duplicated."""
    return integrity.find_primary_key_violations(read_table(spark, data_dir, FACT))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's foreign keys that have no matching dimension row."""
    return integrity.foreign_key_violations(read_star(spark, data_dir))


def check_required_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each dimension key of the fact table."""
    return integrity.count_missing_keys(read_table(spark, data_dir, FACT))


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged strings that exceed the length limits of the code-keyed or name-keyed schema."""
    return find_length_violations(
        read_table(spark, data_dir, STAGING), STAR_MAX_LENGTHS, "src_row"
    )


def ride_spot_check(
    spark: SparkSession, data_dir: str, ride_ids: Sequence[str] = SPOT_CHECK_RIDES
) -> DataFrame:
    """Return the staging rows and fact rows for the given ride IDs."""
    staged = read_table(spark, data_dir, STAGING)
    return inspection.trace_rides(staged, read_star(spark, data_dir), ride_ids)


def station_by_surrogate(
    spark: SparkSession, data_dir: str, station_key: str = SPOT_CHECK_STATION
) -> DataFrame:
    """Look up a station dimension row by surrogate key."""
    return inspection.find_station(read_table(spark, data_dir, STATION), station_key)


def warehouse_counts_and_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and a ten-row preview of staging and each star schema table."""
    return inspection.preview_tables(
        partial(read_table, spark, data_dir), WAREHOUSE_TABLES
    )
