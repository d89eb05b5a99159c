"""Impute missing values in staged trips from model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spokehouse.concurrency import run_concurrently
from spokehouse.models.duration import DurationModel
from spokehouse.models.rider_type import RiderTypeModel


def estimate_missing_values(staged: DataFrame) -> DataFrame:
    """Return one row per imputable missing value, keyed by ``src_row`` and ``column_name``.

    The imputed value is in ``member_casual``, with its ``confidence``, or in ``ended_at``. A trip
    with no end time or end location is flagged ``is_lost``: the bike was never returned, so no end
    time is imputed. Staging is not modified, so imputed values are never mistaken for source data.
    """
    rider_model, duration_model = run_concurrently(
        staged.sparkSession,
        lambda: RiderTypeModel.fit(staged),
        lambda: DurationModel.fit(staged),
    )
    imputed_rider_types = rider_model.predict(
        staged.filter("member_casual IS NULL")
    ).selectExpr(
        "src_row",
        "'member_casual' AS column_name",
        "if(p_casual > 0.5, 'casual', 'member') AS member_casual",
        "greatest(p_casual, 1 - p_casual) AS confidence",
    )
    unfinished_trips = staged.filter("ended_at IS NULL AND started_at IS NOT NULL")
    has_no_end_location = expr(
        "end_station_id IS NULL AND end_station_name IS NULL AND end_lat IS NULL"
    )
    unfinished_trips = unfinished_trips.withColumn("is_lost", has_no_end_location)
    imputed_end_times = duration_model.predict(unfinished_trips).selectExpr(
        "src_row",
        "'ended_at' AS column_name",
        "if(is_lost, NULL, started_at + INTERVAL 1 SECOND * rint(predicted_seconds)) AS ended_at",
        "is_lost",
    )
    return imputed_rider_types.unionByName(
        imputed_end_times, allowMissingColumns=True
    ).fillna({"is_lost": False})
