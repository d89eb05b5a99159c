"""Station-level reports. Trips are pre-aggregated so windows run over days or hours, not trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_diff,
    desc,
    lag,
    lit,
    rank,
    to_date,
    trunc,
    unix_date,
    year,
)

from spokehouse.functions import wallclock
from spokehouse.functions.nulls import all_not_null
from spokehouse.operators.ranking import descending_order, with_rank
from spokehouse.operators.timelines import compute_daily_balance, join_next_event
from spokehouse.scratch import ScratchDirectory, materialize
from spokehouse.star import Star
from spokehouse.trips import explode_trip_endpoints


def _get_departures(star: Star) -> DataFrame:
    return star.trips("start_time", "start_station").withColumnRenamed(
        "start_code", "station_code"
    )


def station_events(star: Star) -> DataFrame:
    """Return one row per departure or arrival (``is_end``) with a known station and ``ts``."""
    departures = _get_departures(star).selectExpr(
        "station_code", "started_at AS ts", "false AS is_end"
    )
    arrivals = star.trips("end_time", "end_station").selectExpr(
        "end_code AS station_code", "ended_at AS ts", "true AS is_end"
    )
    return departures.unionByName(arrivals).filter(all_not_null("ts"))


def peak_hours(star: Star, top_n: int = 3) -> DataFrame:
    """Return each station's ``top_n`` start hours with their ``share`` of its departures."""
    by_hour = (
        _get_departures(star)
        .filter(all_not_null("start_hour"))
        .groupBy("station_code", "start_hour")
    )
    share = col("trips") / F.sum("trips").over(Window.partitionBy("station_code"))
    hourly_df = by_hour.agg(count("*").alias("trips")).withColumn("share", share)
    ranked_df = with_rank(
        hourly_df, descending_order("trips", "start_hour"), within=["station_code"]
    )
    top_df = ranked_df.filter(col("place") <= top_n)
    return top_df.select("station_code", "place", "start_hour", "trips", "share")


def monthly_ranking(star: Star) -> DataFrame:
    """Rank stations by monthly departures, with the previous month's rank and cumulative share."""
    month = trunc(to_date("started_at"), "month").alias("month_start")
    by_month = (
        _get_departures(star)
        .filter(all_not_null("started_at"))
        .groupBy(month, "station_code")
    )

    month_window = Window.partitionBy("month_start")
    rank_window = month_window.orderBy(desc("departures"))
    month_index = year("month_start") * 12 + F.month("month_start")
    prev_month_window = (
        Window.partitionBy("station_code").orderBy(month_index).rangeBetween(-1, -1)
    )
    total = F.sum("departures")
    return (
        by_month.agg(count("*").alias("departures"))
        .withColumn("place", rank().over(rank_window))
        .withColumn(
            "cumulative_share", total.over(rank_window) / total.over(month_window)
        )
        .withColumn("previous_place", F.max("place").over(prev_month_window))
        .select(
            "month_start",
            "station_code",
            "departures",
            "place",
            "previous_place",
            "cumulative_share",
        )
    )


def demand_spikes(
    star: Star, lookback_days: int = 28, factor: int = 3, min_departures: int = 5
) -> DataFrame:
    """Return the days when a station's departures exceed ``factor`` times its trailing average.

    The first ``lookback_days`` of the data are excluded because their window is incomplete.
    """
    trip_date = to_date("started_at").alias("trip_date")
    by_day = (
        _get_departures(star)
        .filter(all_not_null("started_at"))
        .groupBy("station_code", trip_date)
    )
    daily_df, stats = ScratchDirectory(star.fact.sparkSession).measure(
        by_day.agg(count("*").alias("departures")), first_day=F.min("trip_date")
    )
    window = Window.partitionBy("station_code").orderBy(unix_date("trip_date"))
    trailing_sum = coalesce(
        F.sum("departures").over(window.rangeBetween(-lookback_days, -1)), lit(0)
    )
    return daily_df.withColumn("prior_departures", trailing_sum).filter(
        (date_diff("trip_date", lit(stats.first_day)) >= lookback_days)
        & (col("departures") >= min_departures)
        & (col("departures") * lookback_days > col("prior_departures") * factor)
    )


def rebalancing_need(star: Star) -> DataFrame:
    """Return the bikes and free docks each station must start each day with to never run out."""
    events = station_events(star).selectExpr(
        "*", "int(is_end) AS rises", "int(NOT is_end) AS falls"
    )
    return compute_daily_balance(events, ["station_code"], block_minutes=60).selectExpr(
        "station_code",
        "day AS flow_date",
        "falls AS departures",
        "rises AS arrivals",
        "rises - falls AS net_flow",
        "greatest(-lowest, 0) AS bikes_needed",
        "greatest(highest, 0) AS docks_needed",
    )


def dock_turnover(star: Star) -> DataFrame:
    """Match each arrival to the next departure from the same station and compute the wait time."""

    def get_events(endpoint: str, ts_col: str) -> DataFrame:
        trips = star.trips(f"{endpoint}_time")
        events = trips.selectExpr(
            "trip_key", f"{endpoint}_station_key AS station", f"{ts_col} AS ts"
        )
        return events.filter(all_not_null("station", "ts"))

    arrivals = materialize(get_events("end", "ended_at"))
    departures = get_events("start", "started_at")
    joined_df = join_next_event(arrivals, departures, ["station"], "trip_key")
    wait_seconds = wallclock.seconds_between("ts", "next_ts").alias("wait_seconds")
    return joined_df.select("trip_key", "next_trip_key", wait_seconds)


def idle_gaps(staging_df: DataFrame, threshold_days: int = 3) -> DataFrame:
    """Return gaps longer than ``threshold_days`` in which no trip started or ended at a station.

    Such a gap always spans multiple dates, so only each date's first and last events are needed.
    """
    if threshold_days < 1:
        raise ValueError("a gap must be longer than at least one day")
    active_days = (
        explode_trip_endpoints(staging_df)
        .filter(all_not_null("station_code", "ts"))
        .groupBy("station_code", to_date("ts"))
        .agg(F.min("ts").alias("idle_until"), F.max("ts").alias("last_activity"))
    )
    prev_activity = lag("last_activity").over(
        Window.partitionBy("station_code").orderBy("idle_until")
    )
    idle_seconds = wallclock.seconds_between("idle_from", "idle_until")
    return (
        active_days.withColumn("idle_from", prev_activity)
        .filter(idle_seconds > threshold_days * wallclock.DAY)
        .withColumn("idle_hours", idle_seconds / wallclock.HOUR)
        .select("station_code", "idle_from", "idle_until", "idle_hours")
    )
