"""Demand reports by time, rider type and bike type. Fact rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    grouping_id,
    lit,
    to_date,
    try_divide,
    unix_date,
    weekofyear,
    year,
)

from spokehouse.functions import wallclock
from spokehouse.operators.joins import join_null_safe, union_all
from spokehouse.operators.ranking import descending_order, count_top_groups, with_rank
from spokehouse.scratch import materialize
from spokehouse.star import Star


def busiest_station_hours(star: Star, top_n: int = 10) -> DataFrame:
    """Return the busiest (start hour, station name) pairs. Codes that share a name are merged."""
    trips = star.trips("start_time", "start_station")
    trips = trips.withColumnRenamed("start_name", "start_station")
    return count_top_groups(trips, ["start_hour", "start_station"], "trips", top_n)


def busiest_rider_hours(star: Star, top_n: int = 10) -> DataFrame:
    """Return the busiest (start hour, rider type) pairs."""
    trips = star.trips("start_time", "rider")
    return count_top_groups(trips, ["start_hour", "rider_type"], "trips", top_n)


def bike_usage(star: Star) -> DataFrame:
    """Rank bike types by descending trip count."""
    usage = count_top_groups(star.trips("bike"), ["bike_type"], "trips")
    return with_rank(usage, descending_order("trips", "bike_type"))


def business_reports(star: Star) -> DataFrame:
    """Union the three reports above as (report, place, start_hour, label, trips) rows."""
    reports = {
        "station_hour": busiest_station_hours(star),
        "rider_hour": busiest_rider_hours(star),
        "bike": bike_usage(star).selectExpr("int(NULL)", "bike_type", "trips"),
    }
    order = descending_order("trips", "start_hour", "label")

    def format_report(name: str, df: DataFrame) -> DataFrame:
        ranked = with_rank(df.toDF("start_hour", "label", "trips"), order)
        return ranked.selectExpr(
            f"'{name}' AS report", "place", "start_hour", "label", "trips"
        )

    return union_all(format_report(name, df) for name, df in reports.items())


def cube(star: Star) -> DataFrame:
    """Count trips and distinct start stations over a cube of month, rider type and bike type.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from null values. Its bits 4, 2
    and 1 are set when month, rider type and bike type, respectively, are rolled up.
    """
    attributes = ["start_month", "rider_type", "bike_type"]
    trips = star.trips("start_time", "rider", "bike")
    trips = trips.withColumn("start_month", wallclock.format_month("started_at"))
    # Pre-aggregate because the cube expands each input row into eight grouping sets.
    station_counts = trips.groupBy(*attributes, "start_station_key").count()
    totals = station_counts.cube(*attributes).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("count").alias("trips"),
        count_distinct("start_station_key").alias("start_stations"),
    )
    return totals.select("rolled_up", *attributes, "trips", "start_stations")


def _get_trips_with_date(star: Star) -> DataFrame:
    trips = star.trips("start_time", "rider").filter("started_at IS NOT NULL")
    return trips.withColumn("day", to_date("started_at"))


def weekly_trend(star: Star) -> DataFrame:
    """Count trips per ISO week and rider type, with week-over-week growth and a running total."""
    week = wallclock.week_start(col("day")).alias("week_start")
    weekly = (
        _get_trips_with_date(star)
        .groupBy(week, "rider_type")
        .agg(count("*").alias("trips"))
    )
    window = Window.partitionBy("rider_type").orderBy(unix_date("week_start"))
    previous_trips = coalesce(F.sum("trips").over(window.rangeBetween(-7, -7)), lit(0))
    return weekly.select(
        "week_start",
        "rider_type",
        # An ISO week belongs to the year that contains its Thursday.
        year(date_add("week_start", 3)).alias("iso_year"),
        weekofyear("week_start").alias("iso_week"),
        "trips",
        previous_trips.alias("previous_trips"),
        try_divide(col("trips") - previous_trips, previous_trips).alias("growth"),
        F.sum("trips").over(window).alias("running_trips"),
    )


def weekly_demand_profile(star: Star) -> DataFrame:
    """Compute total and mean trips per rider type for each of the 168 hours of the week.

    The mean is taken over every date with that weekday between the first and last trip.
    """
    hour = F.hour("started_at").alias("start_hour")
    hourly = materialize(
        _get_trips_with_date(star).groupBy("rider_type", "day", hour).count()
    )
    weekday = wallclock.iso_weekday("day").alias("iso_weekday")

    keys = ["rider_type", "iso_weekday", "start_hour"]
    trip_counts = (
        hourly.select("*", weekday).groupBy(*keys).agg(F.sum("count").alias("trips"))
    )
    hour_spine = (
        hourly.select("rider_type")
        .distinct()
        .selectExpr("*", "explode(sequence(1, 7)) AS iso_weekday")
        .selectExpr("*", "explode(sequence(0, 23)) AS start_hour")
    )
    date_spine = hourly.selectExpr("explode(sequence(min(day), max(day))) AS day")
    weekday_counts = date_spine.groupBy(weekday).agg(count("*").alias("dates"))

    zero_filled = join_null_safe(hour_spine, trip_counts, keys, "left").fillna(
        {"trips": 0}
    )
    with_weekday_counts = zero_filled.join(weekday_counts, "iso_weekday", "left")
    return with_weekday_counts.selectExpr(*keys, "trips", "trips / dates AS mean_trips")
