"""Run each model on the staged trips in a data directory.

Trip models are trained on the earlier batches and predict the latest, so they can be evaluated on
held-out data.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models import anomalies, imputation, stations
from spokehouse.models.destinations import DestinationModel
from spokehouse.models.duration import DurationModel
from spokehouse.models.features import latest_batch_date, split_off_latest_batch
from spokehouse.models.rider_type import RiderTypeModel
from spokehouse.schema import STAGING
from spokehouse.sources.folder import read_table


def predict_rider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each trip in the latest batch was taken by a casual rider."""
    train_df, latest_df = split_off_latest_batch(read_table(spark, data_dir, STAGING))
    return RiderTypeModel.fit(train_df).predict(latest_df)


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each trip in the latest batch."""
    train_df, latest_df = split_off_latest_batch(read_table(spark, data_dir, STAGING))
    return (
        DurationModel.fit(train_df)
        .predict(latest_df)
        .select("src_row", "predicted_seconds")
    )


def predict_trip_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the three most likely end stations for each trip in the latest batch."""
    train_df, latest_df = split_off_latest_batch(read_table(spark, data_dir, STAGING))
    return DestinationModel.fit(train_df).predict(latest_df)


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing rider types and end times for staged trips."""
    return imputation.estimate_missing_values(read_table(spark, data_dir, STAGING))


def forecast_station_demand(
    spark: SparkSession, data_dir: str, horizon_days: int = 14
) -> DataFrame:
    """Backtest each station's departure forecast on the ``horizon_days`` before the latest batch."""
    staged = read_table(spark, data_dir, STAGING)
    first_day = (latest_batch_date(staged) or date.today()) - timedelta(
        days=horizon_days
    )
    return stations.forecast_departures(staged, first_day, horizon_days)


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their hourly departure profile."""
    return stations.cluster_by_hourly_profile(read_table(spark, data_dir, STAGING))


def score_unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per staged trip, flagging possible theft, misuse and faulty docks."""
    return anomalies.score_trips(read_table(spark, data_dir, STAGING))
