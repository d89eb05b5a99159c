"""Geospatial distance join, implemented as an equi-join on grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from spokehouse.functions import geo


def join_within_radius(
    points: DataFrame, places: DataFrame, radius_m: float, how: str = "inner"
) -> DataFrame:
    """Join each point to the places within ``radius_m`` and add a ``distance_m`` column.

    Both sides have ``latitude`` and ``longitude``; the place's are dropped. Grid cells are 3D
    cubes, so the poles and the antimeridian need no special handling. A cell is as wide as the
    search diameter, so the search area overlaps two cells per axis. Places are replicated to those
    eight cells; points, usually the much larger side, are not replicated.
    """
    earth_radius_cells = geo.EARTH_RADIUS_M / (2 * radius_m + 1)
    axes = {
        "_x": f"{earth_radius_cells}D * cos(radians(latitude)) * cos(radians(longitude))",
        "_y": f"{earth_radius_cells}D * cos(radians(latitude)) * sin(radians(longitude))",
        "_z": f"{earth_radius_cells}D * sin(radians(latitude))",
    }
    for axis, coordinate in axes.items():
        points = points.withColumn(axis, expr(f"floor({coordinate})"))
        nearest_cells = (
            f"sequence(floor({coordinate} - 0.5), floor({coordinate} + 0.5))"
        )
        places = places.withColumn(f"_place{axis}", explode(expr(nearest_cells)))
    places = places.withColumnsRenamed(
        {"latitude": "_place_lat", "longitude": "_place_lng"}
    )

    same_cell = expr(" AND ".join(f"{axis} = _place{axis}" for axis in axes))
    distance = geo.distance_m("latitude", "longitude", "_place_lat", "_place_lng")
    pairs = points.join(places, same_cell & (distance <= radius_m), how)
    temp_columns = [
        *axes,
        *(f"_place{axis}" for axis in axes),
        "_place_lat",
        "_place_lng",
    ]
    return pairs.withColumn("distance_m", distance).drop(*temp_columns)
