"""Reports on trip duration, distance, concurrency and group rides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, to_date

from spokehouse import trips as trip
from spokehouse.functions import geo, wallclock
from spokehouse.functions.nulls import all_not_null
from spokehouse.functions.wallclock import DAY, HOUR, MICROS_PER_SECOND, MINUTE
from spokehouse.operators.dedup import first_per_key
from spokehouse.operators.neighbours import count_box_neighbours
from spokehouse.operators.quantiles import percentile, build_cumulative_frequencies
from spokehouse.operators.timelines import compute_daily_balance
from spokehouse.schema import TRIP_CODES, TRIP_TIMES
from spokehouse.scratch import materialize
from spokehouse.star import Star

PERCENTILES = (50, 90, 99)

_TYPE_COLUMNS = ["rider_type", "bike_type"]

# Durations are ranked in buckets of 2^22 microseconds (about four seconds).
_DURATION_BLOCK_BITS = (22,)


def duration_statistics(star: Star) -> DataFrame:
    """Compute the mean, exact percentiles and max of positive durations by rider and bike type."""
    micros = wallclock.micros_between("started_at", "ended_at")
    trips = star.trips("start_time", "end_time", "rider", "bike").filter(
        "ended_at > started_at"
    )
    frequencies = build_cumulative_frequencies(
        trips.withColumn("micros", micros),
        _TYPE_COLUMNS,
        "micros",
        block_bits=_DURATION_BLOCK_BITS,
    )
    return (
        frequencies.withColumn("seconds", col("micros") / MICROS_PER_SECOND)
        .groupBy(*_TYPE_COLUMNS)
        .agg(
            F.sum("copies").alias("trips"),
            expr("sum(seconds * copies) / sum(copies) AS mean_seconds"),
            *(percentile("seconds", p).alias(f"p{p}_seconds") for p in PERCENTILES),
            F.max("seconds").alias("max_seconds"),
        )
    )


def distance_and_speed(star: Star) -> DataFrame:
    """Compute straight-line distance in kilometres and speed by rider and bike type.

    Only trips lasting a minute to a day between two different stations with valid coordinates are
    included, as other trips give no meaningful distance or speed.
    """
    start = ("start_latitude", "start_longitude")
    end = ("end_latitude", "end_longitude")
    return (
        star.trips()
        .filter("start_station_key <> end_station_key")
        .filter(geo.is_usable(*start) & geo.is_usable(*end))
        .withColumn("km", geo.distance_m(*start, *end) / 1000)
        .withColumn("seconds", trip.duration_seconds())
        .filter(col("seconds").between(MINUTE, DAY))
        .groupBy(*_TYPE_COLUMNS)
        .agg(
            count("*").alias("trips"),
            F.sum("km").alias("total_km"),
            avg("km").alias("mean_km"),
            (F.sum("km") / (F.sum("seconds") / HOUR)).alias("speed_kmh"),
        )
    )


def peak_fleet_use(star: Star) -> DataFrame:
    """Return each day's peak number of concurrent trips and the time it was first reached.

    Trips longer than a day are treated as lost bikes and excluded. Trips can therefore only carry
    over from the previous day, so each day can be computed independently.
    """
    seconds = trip.duration_seconds()
    rides = star.trips("start_time", "end_time").filter(
        (seconds > 0) & (seconds <= DAY)
    )
    rides = materialize(rides.select(*TRIP_TIMES))

    events = rides.selectExpr(
        "stack(2, started_at, 1, 0, ended_at, 0, 1) AS (ts, rises, falls)"
    )
    overnight_rides = rides.filter("date(ended_at) > date(started_at)")
    carryover = (
        overnight_rides.groupBy(to_date("ended_at")).count().toDF("day", "carried")
    )
    return (
        compute_daily_balance(events)
        .filter("rises > 0")
        .join(carryover, "day", "left")
        .selectExpr(
            "day AS trip_date",
            "rises AS trips",
            "highest + coalesce(carried, 0) AS peak_trips",
            "highest_at AS peak_at",
        )
    )


def find_group_rides(staged: DataFrame, within_seconds: int = MINUTE) -> DataFrame:
    """Find rides that start and end within ``within_seconds`` of another ride on the same route.

    Rides are deduplicated to their first staging row, so a redelivered ride cannot match itself.
    """
    match_columns = (*TRIP_TIMES, *TRIP_CODES)
    with_id = staged.filter(all_not_null("ride_id")).select(
        "ride_id", "src_row", *match_columns
    )
    rides = first_per_key(with_id, ["ride_id"], ["src_row"]).filter(
        all_not_null(*match_columns)
    )
    points = rides.select(
        *TRIP_CODES,
        col("ride_id").alias("id"),
        wallclock.epoch_micros("started_at").alias("x"),
        wallclock.epoch_micros("ended_at").alias("y"),
    )
    neighbour_counts = count_box_neighbours(
        points, TRIP_CODES, within_seconds * MICROS_PER_SECOND
    )
    return neighbour_counts.toDF("ride_id", "companions", "first_companion")
