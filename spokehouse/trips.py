"""Shared expressions and transformations over the 13 trip columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    lower,
    when,
)

from spokehouse.functions import geo, wallclock
from spokehouse.functions.nulls import all_not_null, nan_to_null
from spokehouse.schema import TRIP_CODES, TRIP_COLUMNS, TRIP_COORDINATES

UNKNOWN_STATION = "Unknown"
STATION_ATTRIBUTES = ("station_name", "longitude", "latitude")

# Sort order that defines "first occurrence": all trip starts sort before all trip ends.
OCCURRENCE_ORDER = ("is_end", "src_row")


def rider_type() -> Column:
    """Return the rider type as stored in the dimensions: lowercased but not trimmed."""
    return lower("member_casual").alias("rider_type")


def bike_type() -> Column:
    """Return the bike type as stored in the dimensions: lowercased but not trimmed."""
    return lower("rideable_type").alias("bike_type")


def name_or_unknown(name_col: str) -> Column:
    """Return the station name, or a placeholder if it is null."""
    return coalesce(name_col, lit(UNKNOWN_STATION))


def duration_seconds() -> Column:
    """Return the wall-clock duration in fractional seconds; negative if the end precedes the start."""
    return wallclock.seconds_between("started_at", "ended_at")


def explode_trip_endpoints(trips: DataFrame, *keep_cols: str) -> DataFrame:
    """Return two rows per trip, one for its start and one for its end, each with ``keep_cols``.

    The other columns are ``is_end``, ``ts``, ``station_code``, ``station_name``, ``longitude``
    and ``latitude``. A union, unlike a generator, allows predicate pushdown and column pruning.
    """

    def select_endpoint(endpoint: str, ts_col: str) -> DataFrame:
        return trips.selectExpr(
            *keep_cols,
            f"{endpoint == 'end'} AS is_end",
            f"{ts_col} AS ts",
            f"{endpoint}_station_id AS station_code",
            f"{endpoint}_station_name AS station_name",
            f"{endpoint}_lng AS longitude",
            f"{endpoint}_lat AS latitude",
        )

    return select_endpoint("start", "started_at").unionByName(
        select_endpoint("end", "ended_at")
    )


def departure_and_arrival_counts() -> list[Column]:
    """Return aggregate expressions that count departures and arrivals over trip endpoints."""
    return [
        count_if(~col("is_end")).alias("departures"),
        count_if("is_end").alias("arrivals"),
    ]


def station_mentions(trips: DataFrame) -> DataFrame:
    """Return the trip endpoints whose station code, name and coordinates are all non-null."""
    return explode_trip_endpoints(trips, "src_row").filter(
        all_not_null("station_code", *STATION_ATTRIBUTES)
    )


def get_first_occurrences(
    occurrences_df: DataFrame, *key_cols: str, known: DataFrame | None = None
) -> DataFrame:
    """Return the first occurrence and count (``mentions``) of each distinct key not in ``known``.

    Two scalar minimums keep this a hash aggregation; a minimum over a struct would require a sort.
    Known keys are unioned in with a null ``src_row``, which avoids the shuffles of an anti join.
    """
    if known is not None:
        occurrences_df = occurrences_df.unionByName(
            known.select(*key_cols), allowMissingColumns=True
        )
    aggregated_df = occurrences_df.groupBy(*key_cols).agg(
        F.min(when(~col("is_end"), col("src_row"))).alias("as_start"),
        F.min("src_row").alias("as_either"),
        count("*").alias("mentions"),
        bool_or(isnull("src_row")).alias("is_known"),
    )
    return aggregated_df.filter("NOT is_known").select(
        *key_cols,
        isnull("as_start").alias("is_end"),
        coalesce("as_start", "as_either").alias("src_row"),
        "mentions",
    )


def filter_trips_with_stations(trips: DataFrame) -> DataFrame:
    """Keep trips with both station codes, renaming the codes to ``start_code`` and ``end_code``."""
    column_mapping = dict(zip(TRIP_CODES, ("start_code", "end_code")))
    return trips.filter(all_not_null(*TRIP_CODES)).withColumnsRenamed(column_mapping)


def normalize(trips: DataFrame) -> DataFrame:
    """Lowercase the types, fill null station names and derive calendar fields from the start time."""
    return trips.select(
        "src_row",
        rider_type(),
        bike_type(),
        name_or_unknown("start_station_name").alias("start_name"),
        name_or_unknown("end_station_name").alias("end_name"),
        *(
            field.alias(name)
            for name, field in wallclock.calendar_fields("started_at").items()
        ),
    )


def map_coordinates(
    trips: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``transform`` to each of the four coordinate columns."""
    return trips.withColumns({name: transform(col(name)) for name in TRIP_COORDINATES})


def rescale_coordinates(
    trips: DataFrame, divisors: Mapping[str, float] | None = None
) -> DataFrame:
    """Divide every coordinate by a million, or by its entry in ``divisors``. NaN becomes null."""
    divisor_by_column = {
        **dict.fromkeys(TRIP_COORDINATES, geo.MICRODEGREES),
        **(divisors or {}),
    }
    return trips.withColumns(
        {
            name: nan_to_null(col(name)) / divisor
            for name, divisor in divisor_by_column.items()
        }
    )


def restore_decimal_points(trips: DataFrame) -> DataFrame:
    """Restore missing decimal points in coordinates; ``repaired`` counts the fixes per trip."""
    finite_df = map_coordinates(trips, geo.finite_or_null)
    repair_flags = [
        when(geo.lacks_decimal_point(col(c)), 1).otherwise(0) for c in TRIP_COORDINATES
    ]
    return map_coordinates(
        finite_df.withColumn("repaired", sum(repair_flags)), geo.restore_decimal_point
    )


def deduplicate_with_counts(trips: DataFrame) -> DataFrame:
    """Return each distinct trip with its row count in ``copies``. NaN is treated as null."""
    normalized_df = map_coordinates(trips, nan_to_null)
    return normalized_df.groupBy(*TRIP_COLUMNS).agg(count("*").alias("copies"))
