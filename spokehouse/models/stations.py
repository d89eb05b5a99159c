"""Station-level models: demand forecasting and clustering by hourly departure profile."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    explode,
    expr,
    lit,
    sequence,
    to_date,
    when,
)

from spokehouse.functions import wallclock
from spokehouse.operators.kmeans import refine_kmeans_clusters
from spokehouse.scratch import materialize

# Half-life of the exponential decay applied to historical days.
_HALF_LIFE_DAYS = 28

# Smoothing prior: at this many recent departures, a station's own weekend share gets 50% weight.
_PRIOR_DEPARTURES = 10

_HOURS = range(24)


def _select_departures(staged: DataFrame) -> DataFrame:
    valid_trips = staged.filter(
        "start_station_id IS NOT NULL AND started_at IS NOT NULL"
    )
    return valid_trips.selectExpr("start_station_id AS station_code", "started_at")


def forecast_departures(
    staged: DataFrame, first_day: date, horizon_days: int = 14, history_days: int = 56
) -> DataFrame:
    """Return daily ``forecast`` and ``actual`` departures per active station from ``first_day`` on.

    Only the ``history_days`` before ``first_day`` are used for training. A station's level is its
    exponentially weighted mean over that window, which tracks growth, openings and closures. The
    level is split between weekdays and weekends by the station's own weekend share, smoothed
    toward the network-wide share when the station has few trips.
    """
    if history_days < 7:
        raise ValueError("the history must cover a whole week")
    history_dates = [
        first_day - timedelta(days=age) for age in range(1, history_days + 1)
    ]
    last_day = first_day + timedelta(days=horizon_days - 1)
    daily_counts = materialize(
        _select_departures(staged)
        .withColumn("trip_date", to_date("started_at"))
        .filter(col("trip_date").between(history_dates[-1], last_day))
        .groupBy("station_code", "trip_date")
        .agg(count("*").alias("actual"))
    )

    def sum_day_weights(weekend: bool) -> float:
        days = (day for day in history_dates if (day.weekday() >= 5) == weekend)
        return sum(_recency_weight((first_day - day).days) for day in days)

    weekend_day_share = col("weekend_share") / sum_day_weights(weekend=True)
    weekday_share = (1 - col("weekend_share")) / sum_day_weights(weekend=False)
    day_share = when(wallclock.is_weekend("trip_date"), weekend_day_share).otherwise(
        weekday_share
    )
    return (
        _estimate_recent_demand(daily_counts, first_day)
        .withColumn("trip_date", explode(sequence(lit(first_day), lit(last_day))))
        .withColumn("forecast", col("overall") * day_share)
        .join(daily_counts, ["station_code", "trip_date"], "left")
        .fillna({"actual": 0})
        .select("station_code", "trip_date", "actual", "forecast")
    )


def _estimate_recent_demand(daily_counts: DataFrame, first_day: date) -> DataFrame:
    """Aggregate recency-weighted departures per station before ``first_day``.

    The result includes the ``overall`` total and the smoothed ``weekend_share``.
    """
    weighted_count = col("actual") * _recency_weight(
        date_diff(lit(first_day), "trip_date")
    )
    agg_exprs = [
        F.sum(weighted_count).alias("overall"),
        F.sum(
            when(wallclock.is_weekend("trip_date"), weighted_count).otherwise(0)
        ).alias("weekend"),
    ]
    history = daily_counts.filter(col("trip_date") < first_day)
    prior = (
        history.agg(*agg_exprs).selectExpr("weekend / overall").scalar()
        * _PRIOR_DEPARTURES
    )
    weekend_share = (col("weekend") + prior) / (col("overall") + _PRIOR_DEPARTURES)
    return (
        history.groupBy("station_code")
        .agg(*agg_exprs)
        .withColumn("weekend_share", weekend_share)
    )


def _recency_weight(age_days: int | Column) -> float | Column:
    return 0.5 ** (age_days / _HALF_LIFE_DAYS)


def cluster_by_hourly_profile(
    staged: DataFrame, num_clusters: int = 4, min_departures: int = 10
) -> DataFrame:
    """Assign each station a ``cluster_no`` based on its hourly distribution of departures.

    K-means is initialized from each station's peak hour, so lower cluster numbers tend to peak
    earlier in the day and higher ones later.
    """
    hourly_counts = (
        _select_departures(staged)
        .groupBy("station_code", F.hour("started_at").alias("hour"))
        .count()
    )
    count_exprs = ", ".join(f"sum(if(hour = {hour}, count, 0))" for hour in _HOURS)
    peak_hour = "(array_position(counts, array_max(counts)) - 1)"
    profiles = (
        hourly_counts.groupBy("station_code")
        .agg(
            F.sum("count").alias("departures"), expr(f"array({count_exprs}) AS counts")
        )
        .filter(col("departures") >= min_departures)
        .selectExpr(
            "station_code",
            "departures",
            "transform(counts, trips -> trips / departures) AS profile",
            f"int({peak_hour} * {num_clusters} DIV {len(_HOURS)}) AS cluster_no",
        )
    )
    return refine_kmeans_clusters(materialize(profiles), "profile", "cluster_no").drop(
        "profile"
    )
