"""Geospatial analyses of station locations and nearby demand. Unusable positions are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, floor, hour, isnull

from spokehouse.functions import geo
from spokehouse.functions.nulls import all_not_null
from spokehouse.operators.dedup import first_per_key
from spokehouse.operators.proximity import join_within_radius
from spokehouse.operators.quantiles import median, build_cumulative_frequencies
from spokehouse.scratch import materialize
from spokehouse.star import Star
from spokehouse.trips import departure_and_arrival_counts, explode_trip_endpoints

_POSITION_COLUMNS = ["latitude", "longitude"]


def find_nearest_stations(
    staged_trips: DataFrame, stations: DataFrame, radius_m: float = 200
) -> DataFrame:
    """Find the nearest station for each trip endpoint that has a position but no station code.

    Code and distance are null if no station is within ``radius_m``. Ties are broken by the lowest
    ``station_key``, which is the oldest station.
    """
    located_stations = stations.filter(geo.is_usable()).select(
        "station_key", "station_code", *_POSITION_COLUMNS
    )
    station_locations = first_per_key(
        located_stations, _POSITION_COLUMNS, ["station_key"]
    )
    dockless_endpoints = explode_trip_endpoints(staged_trips, "src_row").filter(
        isnull("station_code") & geo.is_usable()
    )
    endpoints = dockless_endpoints.selectExpr(
        "src_row", "if(is_end, 'end', 'start') AS trip_end", *_POSITION_COLUMNS
    )

    candidates = join_within_radius(
        endpoints, station_locations, radius_m, "left"
    ).drop(*_POSITION_COLUMNS)
    nearest = first_per_key(
        candidates, ["src_row", "trip_end"], ["distance_m", "station_key"]
    )
    return nearest.select("src_row", "trip_end", "station_code", "distance_m")


def with_nearest_codes(
    staged_trips: DataFrame, stations: DataFrame, radius_m: float = 200
) -> DataFrame:
    """Fill missing station codes in the staged trips from the nearest station within the radius."""
    matches = find_nearest_stations(staged_trips, stations, radius_m).filter(
        all_not_null("station_code")
    )
    pivoted = matches.groupBy("src_row").pivot("trip_end", ["start", "end"])
    codes_by_trip = pivoted.agg(F.max("station_code"))
    filled_columns = {
        f"{end}_station_id": coalesce(f"{end}_station_id", end)
        for end in ("start", "end")
    }
    joined = staged_trips.join(materialize(codes_by_trip), "src_row", "left")
    return joined.withColumns(filled_columns).select(*staged_trips.columns)


def detect_position_drift(
    staged_trips: DataFrame, stations: DataFrame, tolerance_m: float = 50
) -> DataFrame:
    """Compute each station's exact median trip position and flag drift from its stored position.

    ``moved`` is null for a station that has no usable stored position.
    """
    readings = explode_trip_endpoints(staged_trips).filter(
        all_not_null("station_code") & geo.is_usable()
    )
    frequencies = build_cumulative_frequencies(
        readings.unpivot("station_code", _POSITION_COLUMNS, "axis", "degrees"),
        ["station_code", "axis"],
        "degrees",
        # Blocks of about 1e-6 degrees spread one station's jittered readings across many tasks.
        position=floor(col("degrees") * 1e9),
        block_bits=(10,),
    )
    axis_medians = frequencies.groupBy("station_code", "axis").agg(
        F.sum("copies").alias("mentions"), median("degrees").alias("median")
    )
    observed_positions = axis_medians.groupBy("station_code").agg(
        F.max("mentions").alias("mentions"),
        expr("max(median) FILTER (WHERE axis = 'latitude') AS median_lat"),
        expr("max(median) FILTER (WHERE axis = 'longitude') AS median_lng"),
    )
    has_moved = (
        geo.distance_m("median_lat", "median_lng", *_POSITION_COLUMNS) > tolerance_m
    )
    joined = observed_positions.join(
        stations.filter(geo.is_usable()), "station_code", "left"
    )
    return joined.select(*observed_positions.columns, has_moved.alias("moved"))


def neighbourhood_demand(star: Star, radius_m: float = 500) -> DataFrame:
    """Compare each station's departures with those of the other stations within ``radius_m``."""
    departure_counts = star.fact.groupBy(
        col("start_station_key").alias("station_key")
    ).count()
    stations = star.station.filter(geo.is_usable()).join(
        departure_counts, "station_key", "left"
    )
    stations = materialize(
        stations.selectExpr(
            "station_code", *_POSITION_COLUMNS, "coalesce(count, 0) AS departures"
        )
    )

    # Aggregate co-located stations first to avoid a quadratic number of pairs in the self-join.
    location_totals = stations.groupBy(*_POSITION_COLUMNS).agg(
        count("*").alias("stations"), F.sum("departures").alias("trips")
    )
    neighbourhood_totals = (
        join_within_radius(
            location_totals.select(*_POSITION_COLUMNS), location_totals, radius_m
        )
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.sum("stations").alias("stations"), F.sum("trips").alias("trips"))
    )
    return stations.join(neighbourhood_totals, _POSITION_COLUMNS).selectExpr(
        "station_code",
        "departures",
        "stations - 1 AS neighbours",
        "trips - departures AS neighbour_departures",
        "try_divide(departures, trips) AS local_share",
    )


def grid_demand(staged_trips: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Count departures and arrivals by grid cell and hour of day, including dockless ones."""
    return (
        explode_trip_endpoints(staged_trips)
        .filter(all_not_null("ts") & geo.is_usable())
        .groupBy(
            floor(col("latitude") * cells_per_degree).cast("int").alias("cell_lat"),
            floor(col("longitude") * cells_per_degree).cast("int").alias("cell_lng"),
            hour("ts").alias("clock_hour"),
        )
        .agg(*departure_and_arrival_counts())
    )
