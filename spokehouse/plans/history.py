"""Slowly changing dimensions that track the validity period of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from spokehouse.functions.nulls import all_not_null
from spokehouse.operators.dedup import first_per_key
from spokehouse.plans.batches import Batch, process_pending_batches
from spokehouse.plans.designs import NAME_KEYED
from spokehouse.plans.dimensions import extend_dimensions
from spokehouse.schema import (
    OPEN_END_DATE,
    STAGING,
    TRIP_CODES,
    TRIP_COORDINATES,
    TRIP_TIMES,
    TableSpec,
)
from spokehouse.sources.keyed import KeyedTable
from spokehouse.sources.warehouse import Warehouse
from spokehouse.trips import station_mentions

CATEGORY_DIMENSIONS = ("rider", "bike")

STATION_VERSIONS = TableSpec(
    "station_versions",
    {
        "station_code": "string",
        "version_no": "int",
        "station_name": "string",
        "latitude": "double",
        "longitude": "double",
        "valid_from": "date",
        "valid_to": "date",
    },
)

# Attributes tracked for changes, in tie-break order.
_TRACKED_COLUMNS = ("station_name", "latitude", "longitude")


def track_categories(warehouse: Warehouse, staged: DataFrame) -> None:
    """Insert the new rider and bike types from each pending batch, valid from the batch date."""

    def insert_categories(batch: Batch, load: int) -> None:
        extend_dimensions(
            warehouse,
            NAME_KEYED,
            batch.trips,
            load,
            only=CATEGORY_DIMENSIONS,
            load_time=batch.batch_date,
        )

    input_spec = STAGING.without("ride_id", *TRIP_TIMES, *TRIP_CODES, *TRIP_COORDINATES)
    process_pending_batches(
        warehouse, input_spec.conform(staged), "categories", insert_categories
    )


def track_stations(warehouse: Warehouse, staged: DataFrame) -> KeyedTable:
    """Update ``station_versions``, a type 2 slowly changing dimension (SCD2).

    Each batch contributes the most frequent name and coordinates per station. If they differ from
    the current version, that version is closed on the batch date and a new one is inserted.
    """
    versions = KeyedTable(warehouse, STATION_VERSIONS, ["station_code", "version_no"])

    def merge_batch(batch: Batch, load: int) -> None:
        current_versions = versions.read(before=load).filter(
            f"valid_to = DATE '{OPEN_END_DATE}'"
        )
        versions.merge(_build_scd2_changes(current_versions, batch), load)

    input_spec = STAGING.without("ride_id", "rideable_type", "member_casual")
    process_pending_batches(
        warehouse, input_spec.conform(staged), STATION_VERSIONS.name, merge_batch
    )
    return versions


def with_station_versions(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the version number and name of each trip's stations as of its batch date.

    Both are null if the station code had no version on that date.
    """
    for endpoint in ("start", "end"):
        endpoint_versions = versions.selectExpr(
            "struct(station_code, valid_from, valid_to) AS held",
            f"version_no AS {endpoint}_version",
            f"station_name AS {endpoint}_name",
        )
        join_condition = expr(
            f"{endpoint}_station_id = held.station_code"
            " AND batch_date >= held.valid_from AND batch_date < held.valid_to"
        )
        trips = trips.join(endpoint_versions, join_condition, "left").drop("held")
    return trips


def _build_scd2_changes(current_versions: DataFrame, batch: Batch) -> DataFrame:
    attribute_counts = (
        station_mentions(batch.trips).groupBy("station_code", *_TRACKED_COLUMNS).count()
    )
    incoming = first_per_key(
        attribute_counts, ["station_code"], [-col("count"), *_TRACKED_COLUMNS]
    )

    existing = current_versions.selectExpr("station_code", "struct(*) AS old")
    unchanged_sql = " AND ".join(f"{name} <=> old.{name}" for name in _TRACKED_COLUMNS)
    changed = incoming.join(existing, "station_code", "left").filter(
        f"NOT ({unchanged_sql})"
    )

    effective_date = lit(batch.batch_date)
    closed_version = col("old").withField("valid_to", effective_date)
    new_version = struct(
        "station_code",
        expr("coalesce(old.version_no, 0) + 1 AS version_no"),
        *_TRACKED_COLUMNS,
        effective_date.alias("valid_from"),
        expr(f"DATE '{OPEN_END_DATE}' AS valid_to"),
    )
    return changed.select(inline(array(closed_version, new_version))).filter(
        all_not_null("version_no")
    )
