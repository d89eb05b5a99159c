"""Compute trip anomaly scores relative to the baseline for each route and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    hour,
    isnotnull,
    lit,
    ln,
    percentile_approx,
    sqrt,
    when,
)

from spokehouse import trips as trip
from spokehouse.functions.nulls import all_not_null
from spokehouse.functions.wallclock import DAY, MINUTE
from spokehouse.models.duration import DurationModel
from spokehouse.scratch import materialize

# Minimum absolute robust z-score at which a duration is flagged with a hint.
ANOMALY_THRESHOLD = 4

# The first matching rule sets the hint. A clock reset can produce a duration of several years.
HINT_RULES = {
    "never_returned": "ended_at IS NULL AND end_station_id IS NULL",
    "clock_fault": f"seconds <= 0 OR seconds > {365 * DAY}",
    "possible_theft": f"duration_z >= {ANOMALY_THRESHOLD} AND (seconds > {DAY} OR end_station_id IS NULL)",
    "kept_too_long": f"duration_z >= {ANOMALY_THRESHOLD}",
    "faulty_dock_or_bike": f"seconds < {MINUTE} AND start_station_id = end_station_id",
    "too_fast": f"duration_z <= -{ANOMALY_THRESHOLD}",
}

# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_OF_NORMAL = 0.6745
_MIN_SPREAD = 0.05

# Smoothing prior: at this many departures, a station's own hourly distribution gets 50% weight.
_STATION_PRIOR_TRIPS = 24


def score_trips(staged: DataFrame) -> DataFrame:
    """Return an anomaly ``score`` for every staged trip, and a ``hint`` for those matching a rule.

    ``duration_z`` is the robust z-score of the log duration relative to the prediction. ``hour_z``
    expresses the rarity of the start hour at that station on the same scale. The score is their
    Euclidean norm, so higher is more anomalous. For a bike that was never returned, the duration
    component is twice ``ANOMALY_THRESHOLD``.
    """
    model = DurationModel.fit(staged)
    predictions = model.predict(staged).withColumn("seconds", trip.duration_seconds())
    log_residual = when(
        isnotnull("seconds"), expr("ln(greatest(seconds, 1) / predicted_seconds)")
    )
    trips = materialize(
        predictions.select(
            "src_row",
            "ride_id",
            "ended_at",
            "start_station_id",
            "end_station_id",
            hour("started_at").alias("start_hour"),
            "shape",
            "seconds",
            col("predicted_seconds").alias("expected_seconds"),
            log_residual.alias("error"),
        )
    )
    median_abs_error = percentile_approx(F.abs("error"), 0.5, accuracy=1000)
    robust_stddev = greatest(median_abs_error / _MAD_OF_NORMAL, lit(_MIN_SPREAD))
    stddev_by_shape = materialize(
        trips.groupBy("shape").agg(robust_stddev.alias("spread"))
    )

    hint_cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in HINT_RULES.items()
    )
    duration_score = f"coalesce(duration_z, if({HINT_RULES['never_returned']}, {2 * ANOMALY_THRESHOLD}, 0))"
    return (
        trips.join(stddev_by_shape, "shape")
        .join(
            materialize(_score_hour_rarity(trips)),
            ["start_station_id", "start_hour"],
            "left",
        )
        .withColumn("duration_z", col("error") / col("spread"))
        .selectExpr(
            "src_row",
            "ride_id",
            "seconds",
            "expected_seconds",
            "duration_z",
            "hour_z",
            f"hypot({duration_score}, coalesce(hour_z, 0)) AS score",
            f"CASE {hint_cases} END AS hint",
        )
    )


def _score_hour_rarity(trips: DataFrame) -> DataFrame:
    """Convert each hour's smoothed count, relative to the station's peak, to a Gaussian z-score."""
    departures = trips.filter(all_not_null("start_station_id", "start_hour"))
    hourly_counts = materialize(
        departures.groupBy("start_station_id", "start_hour").count()
    )
    total_trips = hourly_counts.agg(F.sum("count")).scalar()
    global_hour_share = (
        F.sum("count").over(Window.partitionBy("start_hour")) / total_trips
    )
    smoothed = hourly_counts.withColumn(
        "weight", col("count") + global_hour_share * _STATION_PRIOR_TRIPS
    )
    peak_weight = F.max("weight").over(Window.partitionBy("start_station_id"))
    hour_z = sqrt(2 * ln(peak_weight / col("weight")))
    return smoothed.select("start_station_id", "start_hour", hour_z.alias("hour_z"))
