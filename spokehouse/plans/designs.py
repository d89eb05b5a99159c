"""Star schema designs. Each is declarative configuration for the same loader."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from spokehouse import trips as trip
from spokehouse.functions import codes, wallclock
from spokehouse.functions.nulls import all_not_null
from spokehouse.schema import (
    BIKE,
    DIMENSION_KEYS,
    FACT,
    OPEN_END_DATE,
    RIDER,
    STAR_MAX_LENGTHS,
    STATION,
    TIME,
    TableSpec,
)


@dataclass(frozen=True)
class DimensionSpec:
    """Defines how a dimension is populated from trips and how facts look up its keys.

    ``member`` is the business key. ``lookups`` maps each of the fact table's foreign keys for this
    dimension to the trip column that holds the business key. ``mentions`` extracts candidate member
    rows from the trips. A new member takes its ``attributes`` from its first candidate row, plus
    the columns that ``derived`` computes from the business key. A string longer than its
    ``max_lengths`` entry fails the load.
    """

    table: TableSpec
    member: str
    lookups: Mapping[str, str]
    mentions: Callable[[DataFrame], DataFrame]
    attributes: tuple[str, ...] = ()
    derived: Callable[[str], dict[str, Column]] | None = None
    has_null_member: bool = True
    max_lengths: Mapping[str, int] | None = None

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return self.table.row_key


@dataclass(frozen=True)
class UniqueConstraint:
    """Columns that must be unique among the facts that satisfy ``applies_to``.

    Later duplicates are rejected with ``outcome``, or fail the whole load if ``is_fatal`` is set.
    """

    outcome: str
    columns: tuple[str, ...]
    applies_to: str = "true"
    is_fatal: bool = False


@dataclass(frozen=True)
class StarDesign:
    """A star schema's tables and the rules for loading trips as facts.

    ``members`` computes a trip's ``rider_type``, ``bike_type``, ``start_station`` and
    ``end_station``. A trip with an unknown station is rejected, unless ``keeps_unmatched`` loads it
    with a null key or ``awaits_stations`` defers it to a later load. Lookups for ``fallible_keys``
    may also find no match, which rejects the trip.
    """

    name: str
    dimensions: Mapping[str, DimensionSpec]
    members: Callable[[], dict[str, Column]]
    unique_keys: tuple[UniqueConstraint, ...]
    fact: TableSpec = FACT
    fallible_keys: tuple[str, ...] = ()
    needs_ride_id: bool = False
    keeps_unmatched: bool = False
    awaits_stations: bool = False

    @property
    def tables(self) -> dict[str, TableSpec]:
        """The five tables keyed by their role in the star schema, dimensions first."""
        dimensions = {
            name: dimension.table for name, dimension in self.dimensions.items()
        }
        return {**dimensions, "fact": self.fact}

    def conform(self, trips: DataFrame) -> DataFrame:
        """Add the business key columns used by both dimension loads and lookups."""
        return trips.withColumns(self.members())


def _extract_trip_rows(trips: DataFrame) -> DataFrame:
    return trips.withColumn("is_end", lit(False))


def _extract_trip_endpoints(trips: DataFrame) -> DataFrame:
    return trip.explode_trip_endpoints(trips, "src_row")


def _extract_named_start_stations(trips: DataFrame) -> DataFrame:
    starts = _extract_trip_endpoints(trips).filter("NOT is_end")
    return starts.withColumn("station_name", trip.name_or_unknown("station_name"))


def _member_columns_by_code() -> dict[str, Column]:
    return {
        "rider_type": trip.rider_type(),
        "bike_type": trip.bike_type(),
        "start_station": col("start_station_id"),
        "end_station": col("end_station_id"),
    }


def _member_columns_by_name() -> dict[str, Column]:
    return {
        "rider_type": col("member_casual"),
        "bike_type": col("rideable_type"),
        "start_station": trip.name_or_unknown("start_station_name"),
        "end_station": trip.name_or_unknown("end_station_name"),
    }


def _with_validity_columns(dimension: DimensionSpec) -> DimensionSpec:
    table = dimension.table.plus(valid_from="timestamp_ntz", valid_to="timestamp_ntz")
    defaults = {"valid_from": "localtimestamp()", "valid_to": f"'{OPEN_END_DATE}'"}
    return replace(
        dimension, table=replace(table, defaults=defaults), has_null_member=False
    )


TIME_DIMENSION = DimensionSpec(
    TIME,
    member="ts",
    lookups={"start_time_key": "started_at", "end_time_key": "ended_at"},
    mentions=_extract_trip_endpoints,
    derived=wallclock.calendar_fields,
)
RIDER_DIMENSION = DimensionSpec(
    RIDER, "rider_type", {"rider_key": "rider_type"}, _extract_trip_rows
)
BIKE_DIMENSION = DimensionSpec(
    BIKE, "bike_type", {"bike_key": "bike_type"}, _extract_trip_rows
)
STATION_DIMENSION = DimensionSpec(
    STATION,
    member="station_code",
    lookups={"start_station_key": "start_station", "end_station_key": "end_station"},
    mentions=trip.station_mentions,
    attributes=trip.STATION_ATTRIBUTES,
    has_null_member=False,
)
STATION_DIMENSION_BY_NAME = replace(
    STATION_DIMENSION,
    table=STATION.without("station_code"),
    member="station_name",
    mentions=_extract_named_start_stations,
    attributes=("longitude", "latitude"),
)

UNIQUE_RIDE_ID = UniqueConstraint(
    "repeated_ride", ("ride_id",), applies_to="ride_id IS NOT NULL"
)
UNIQUE_DIMENSION_KEYS = UniqueConstraint("repeated_keys", DIMENSION_KEYS)
UNIQUE_RIDE_VERSION = UniqueConstraint("exact_repeat", ("ride_id", *DIMENSION_KEYS))

# Default: stations keyed by string code, unique ride ids, the six dimension keys as primary key.
CODE_KEYED = StarDesign(
    name="code_keyed",
    dimensions={
        "rider": RIDER_DIMENSION,
        "bike": BIKE_DIMENSION,
        "station": STATION_DIMENSION,
        "time": TIME_DIMENSION,
    },
    members=_member_columns_by_code,
    unique_keys=(UNIQUE_RIDE_ID, UNIQUE_DIMENSION_KEYS),
)

# Behaves like a database with the same constraints: except for exact duplicates, a key conflict or
# an over-length name fails the load instead of rejecting the row.
STRICT = replace(
    CODE_KEYED,
    name="strict",
    dimensions={
        **CODE_KEYED.dimensions,
        "station": replace(
            STATION_DIMENSION,
            max_lengths={
                "station_name": STAR_MAX_LENGTHS["code_keyed"]["start_station_name"]
            },
        ),
    },
    unique_keys=(
        UNIQUE_RIDE_VERSION,
        *(replace(key, is_fatal=True) for key in CODE_KEYED.unique_keys),
    ),
)

# Types are looked up by raw value, so a trip by a "Member" is rejected rather than normalized.
CASE_SENSITIVE = replace(
    CODE_KEYED,
    name="case_sensitive",
    dimensions={
        **CODE_KEYED.dimensions,
        "rider": replace(RIDER_DIMENSION, lookups={"rider_key": "member_casual"}),
        "bike": replace(BIKE_DIMENSION, lookups={"bike_key": "rideable_type"}),
    },
    fallible_keys=("rider_key", "bike_key"),
)

# One fact per ride id; two rides may share all six dimension keys.
RIDE_KEYED = replace(
    CODE_KEYED, name="ride_keyed", unique_keys=(UNIQUE_RIDE_ID,), needs_ride_id=True
)

# Keeps trips with unknown stations. Trips without a ride id are deduplicated on dimension keys.
KEEP_UNMATCHED = replace(
    CODE_KEYED,
    name="keep_unmatched",
    unique_keys=(UNIQUE_RIDE_VERSION, UNIQUE_RIDE_ID),
    keeps_unmatched=True,
)

# Stations keyed by start station name. No ride ids or null members; case is preserved.
NAME_KEYED = StarDesign(
    name="name_keyed",
    dimensions={
        "rider": _with_validity_columns(RIDER_DIMENSION),
        "bike": _with_validity_columns(BIKE_DIMENSION),
        "station": STATION_DIMENSION_BY_NAME,
        "time": replace(TIME_DIMENSION, has_null_member=False),
    },
    members=_member_columns_by_name,
    unique_keys=(UNIQUE_DIMENSION_KEYS,),
    fact=FACT.without("ride_id"),
    fallible_keys=DIMENSION_KEYS,
)

# For streaming: keeps every distinct version of a ride, so arrival order does not matter.
ALL_VERSIONS = replace(
    CODE_KEYED,
    name="all_versions",
    unique_keys=(UNIQUE_RIDE_VERSION,),
    awaits_stations=True,
)


def _build_number_keyed_design(
    name: str, to_number: Callable[[Column], Column]
) -> StarDesign:
    """Key stations by an integer derived from their code. Colliding codes become one station."""

    def extract_stations(trips: DataFrame) -> DataFrame:
        complete_endpoints = _extract_trip_endpoints(trips).filter(
            all_not_null(*trip.STATION_ATTRIBUTES)
        )
        return complete_endpoints.withColumn(
            "station_number", to_number(col("station_code"))
        )

    def member_columns() -> dict[str, Column]:
        by_code = _member_columns_by_code()
        return {
            **by_code,
            **{
                column: to_number(by_code[column])
                for column in STATION_DIMENSION.lookups.values()
            },
        }

    table = STATION.without("station_code").plus(station_number="bigint")
    station_dimension = replace(
        STATION_DIMENSION,
        table=table,
        member="station_number",
        mentions=extract_stations,
    )
    return replace(
        RIDE_KEYED,
        name=name,
        dimensions={**CODE_KEYED.dimensions, "station": station_dimension},
        members=member_columns,
        keeps_unmatched=True,
    )


DOTLESS_CODES = _build_number_keyed_design("dotless_codes", codes.dotless)
TRUNCATED_CODES = _build_number_keyed_design("truncated_codes", codes.truncated)

DESIGNS = {
    design.name: design
    for design in (
        CODE_KEYED,
        STRICT,
        CASE_SENSITIVE,
        RIDE_KEYED,
        KEEP_UNMATCHED,
        NAME_KEYED,
        ALL_VERSIONS,
        DOTLESS_CODES,
        TRUNCATED_CODES,
    )
}
