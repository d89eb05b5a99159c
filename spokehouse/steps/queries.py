"""Run a single load step on the tables in a data directory: a scan, dimension build or lookup.

Lookups are dry runs of the staged trips against the existing dimensions, so they show what would
match before any new dimension members are inserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from spokehouse import trips
from spokehouse.functions import codes, parsing
from spokehouse.functions.nulls import all_not_null
from spokehouse.operators.joins import anti_join_null_safe
from spokehouse.operators.numbering import assign_sorted_row_numbers
from spokehouse.operators.ranking import count_top_groups
from spokehouse.plans.designs import CODE_KEYED, NAME_KEYED, StarDesign
from spokehouse.plans.dimensions import (
    extend_dimensions,
    join_dimension_keys,
    get_min_key_per_member,
)
from spokehouse.plans.facts import resolve_dimension_keys
from spokehouse.quality.deliveries import parse_with_inferred_types
from spokehouse.schema import (
    FLAT_TRIPS,
    STAGING,
    STATION,
    TRIP_COLUMNS,
    TRIP_CSV,
    TRIP_TIMES,
)
from spokehouse.scratch import ScratchDirectory
from spokehouse.sources.folder import read_star, read_table
from spokehouse.sources.trip_csv import parse_text_records
from spokehouse.sources.warehouse import FIRST_LOAD, Warehouse


def _build_dimension(
    spark: SparkSession, data_dir: str, design: StarDesign, name: str
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    staged_df = read_table(spark, data_dir, STAGING)
    extend_dimensions(warehouse, design, staged_df, FIRST_LOAD, only=[name])
    return warehouse.read(design.tables[name])


def _match_dimension_keys(
    spark: SparkSession, data_dir: str, design: StarDesign, *names: str
) -> DataFrame:
    star, key_columns = read_star(spark, data_dir), []
    matched_df = design.conform(read_table(spark, data_dir, STAGING))
    for name in names:
        dimension = design.dimensions[name]
        matched_df = join_dimension_keys(
            matched_df,
            dimension,
            get_min_key_per_member(dimension, star[name]),
            "inner",
        )
        key_columns += dimension.lookups
    return matched_df.select("src_row", *key_columns)


def csv_scan_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed CSV records with every field as a string, before any casting."""
    records_df = parse_text_records(read_table(spark, data_dir, TRIP_CSV))
    return records_df.filter("defect IS NULL").select(
        "file_name", "line_id", *TRIP_COLUMNS
    )


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed CSV records parsed with per-file schema inference."""
    return parse_with_inferred_types(read_table(spark, data_dir, TRIP_CSV))


def parse_timestamp_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed start and end timestamps of each well-formed CSV record."""
    return csv_scan_strings(spark, data_dir).select(
        "line_id",
        *(col(name).alias(f"{name}_text") for name in TRIP_TIMES),
        *(parsing.parse_time(col(name)).alias(name) for name in TRIP_TIMES),
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct raw rider and bike type values in staging, most frequent first."""
    type_columns = ["member_casual", "rideable_type"]
    values_df = read_table(spark, data_dir, STAGING).unpivot(
        [], type_columns, "column_name", "spelling"
    )
    return count_top_groups(values_df, ["column_name", "spelling"], "trips")


def union_all_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per endpoint (start or end) of each staged trip."""
    return trips.explode_trip_endpoints(read_table(spark, data_dir, STAGING), "src_row")


def union_distinct_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct start or end timestamp in staging with its first occurrence."""
    return trips.get_first_occurrences(union_all_roles(spark, data_dir), "ts")


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip endpoints that have all the fields required to create a station."""
    return trips.station_mentions(read_table(spark, data_dir, STAGING))


def anti_join_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged station codes missing from the dimension, even if too incomplete to insert."""
    endpoints_df = union_all_roles(spark, data_dir).filter(all_not_null("station_code"))
    staged_codes_df = endpoints_df.groupBy("station_code").agg(
        count("*").alias("mentions"),
        bool_or(all_not_null(*trips.STATION_ATTRIBUTES)).alias("is_described"),
    )
    return anti_join_null_safe(
        staged_codes_df, read_table(spark, data_dir, STATION), ["station_code"]
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to the keyless flat table, ordered by its columns."""
    flat_df = read_table(spark, data_dir, FLAT_TRIPS)
    numbered_df = assign_sorted_row_numbers(
        flat_df, "trip_key", ScratchDirectory(spark), order=list(TRIP_COLUMNS)
    )
    return numbered_df.select("trip_key", *TRIP_COLUMNS)


def dim_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rider dimension from staging data only."""
    return _build_dimension(spark, data_dir, CODE_KEYED, "rider")


def dim_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bike dimension from staging data only."""
    return _build_dimension(spark, data_dir, CODE_KEYED, "bike")


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension from staging data only, using each code's first complete record."""
    return _build_dimension(spark, data_dir, CODE_KEYED, "station")


def dim_station_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension from staging data, with start station name as the natural key."""
    return _build_dimension(spark, data_dir, NAME_KEYED, "station")


def join_category_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rider and bike keys of staged trips that match both dimensions."""
    return _match_dimension_keys(spark, data_dir, CODE_KEYED, "rider", "bike")


def join_time_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time keys of staged trips where both timestamps match (likely duplicates)."""
    return _match_dimension_keys(spark, data_dir, CODE_KEYED, "time")


def join_station_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station keys of staged trips where both station codes match."""
    return _match_dimension_keys(spark, data_dir, CODE_KEYED, "station")


def join_by_station_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station keys of staged trips where both station names match."""
    return _match_dimension_keys(spark, data_dir, NAME_KEYED, "station")


def join_integer_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join trip endpoints to stations on truncated code, giving the match count and oldest key."""
    station_number = codes.truncated(col("station_code")).alias("station_number")
    grouped_stations = read_table(spark, data_dir, STATION).groupBy(station_number)
    matches_df = grouped_stations.agg(
        count("*").alias("matches"), F.min("station_key").alias("station_key")
    )
    endpoints_df = union_all_roles(spark, data_dir).select(
        station_number, "src_row", "is_end"
    )
    return endpoints_df.join(matches_df, "station_number")


def join_left_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged trip with its six dimension keys (null if missing) and unmatched codes."""
    star = read_star(spark, data_dir)
    key_lookups = {
        name: get_min_key_per_member(spec, star[name])
        for name, spec in CODE_KEYED.dimensions.items()
    }
    return resolve_dimension_keys(
        CODE_KEYED.conform(read_table(spark, data_dir, STAGING)),
        CODE_KEYED,
        key_lookups,
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows whose six foreign keys all resolve, with their dimension attributes."""
    attribute_columns = (
        *TRIP_TIMES,
        "rider_type",
        "bike_type",
        "start_code",
        "end_code",
    )
    return (
        read_star(spark, data_dir)
        .trips()
        .select("trip_key", "ride_id", *attribute_columns)
    )
