"""Shared helpers for the trip models: the time-based train/test split and trip features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, hour, isnotnull, lit, when

from spokehouse import trips as trip
from spokehouse.functions import geo, wallclock

# A trip ending this close to its start is a loop, so its straight-line distance is uninformative.
LOOP_THRESHOLD_METRES = 30


def latest_batch_date(staged: DataFrame) -> date | None:
    """Return the latest batch date, or None if staging is empty."""
    return staged.agg(F.max("batch_date")).collect()[0][0]


def split_off_latest_batch(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged trips into the earlier batches for training and the latest for prediction."""
    latest_date = lit(latest_batch_date(staged))
    return staged.filter(col("batch_date") < latest_date), staged.filter(
        col("batch_date") == latest_date
    )


def time_slot() -> Column:
    """Return the two-hour bucket of the start time: 0 to 11 on weekdays, 12 to 23 on weekends."""
    return (
        floor(hour("started_at") / 2)
        + wallclock.is_weekend("started_at").cast("int") * 12
    )


def with_geometry(trips: DataFrame) -> DataFrame:
    """Add each trip's straight-line distance in ``metres`` and ``shape``: loop, direct or unknown."""
    start = ("start_lat", "start_lng")
    end = ("end_lat", "end_lng")
    metres = when(
        geo.is_usable(*start) & geo.is_usable(*end), geo.distance_m(*start, *end)
    )
    is_loop = expr(
        f"start_station_id = end_station_id OR metres < {LOOP_THRESHOLD_METRES}"
    )
    shape = (
        when(is_loop, "loop").when(isnotnull("metres"), "direct").otherwise("unknown")
    )
    trips_in_degrees = trip.map_coordinates(trips, geo.to_degrees)
    return trips_in_degrees.withColumn("metres", metres).withColumn("shape", shape)
