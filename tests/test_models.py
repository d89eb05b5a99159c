"""Tests that the models beat simple baselines on held-out data and are free of data leakage."""

import math
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, to_date, when

from spokehouse.models import queries
from spokehouse.models.anomalies import score_trips
from spokehouse.models.destinations import DestinationModel
from spokehouse.models.duration import DurationModel
from spokehouse.models.features import split_off_latest_batch
from spokehouse.models.imputation import estimate_missing_values
from spokehouse.models.rider_type import RiderTypeModel
from spokehouse.models.stations import cluster_by_hourly_profile, forecast_departures
from spokehouse.schema import STAGING
from spokehouse.sources.folder import read_table
from tests.builders import APRIL, make_staging_df, trip
from tests.compare import assert_same_rows, connect_duckdb, collect_sorted_rows


@pytest.fixture(scope="module")
def trips(city_dir):
    with connect_duckdb(city_dir) as connection:
        return connection.sql(
            """SELECT *, lower(member_casual) AS rider, epoch(ended_at - started_at) AS seconds,
                      batch_date = max(batch_date) OVER () AS is_latest FROM stg_trips"""
        ).df()


def log_loss(is_casual, p_casual):
    return -np.log(np.where(is_casual, p_casual, 1 - p_casual)).mean()


def test_rider_type_model_beats_base_rate(spark, city_dir, trips):
    predicted = queries.predict_rider_type(spark, city_dir).toPandas()
    assert sorted(predicted.src_row) == sorted(trips[trips.is_latest].src_row)

    labelled = trips[trips.rider.isin(["member", "casual"])]
    held_out = labelled.merge(predicted)
    is_casual = held_out.rider == "casual"
    casual_count = is_casual.sum()
    member_count = (~is_casual).sum()
    auc = (
        held_out.p_casual.rank()[is_casual].mean() - (casual_count + 1) / 2
    ) / member_count
    base_rate = (labelled[~labelled.is_latest].rider == "casual").mean()
    assert auc >= 0.7
    assert log_loss(is_casual, held_out.p_casual) <= 0.92 * log_loss(
        is_casual, base_rate
    )


def test_duration_model_beats_median_baseline(spark, city_dir, trips):
    predicted = queries.predict_trip_duration(spark, city_dir).toPandas()
    assert sorted(predicted.src_row) == sorted(trips[trips.is_latest].src_row)

    labelled = trips[trips.seconds.between(60, 10_800)]
    held_out = labelled.merge(predicted)
    baseline_mae = (
        (held_out.seconds - labelled[~labelled.is_latest].seconds.median()).abs().mean()
    )
    assert (
        held_out.seconds - held_out.predicted_seconds
    ).abs().mean() <= 0.7 * baseline_mae


def test_destination_model_beats_popularity_baseline(spark, city_dir, trips):
    predicted = queries.predict_trip_destination(spark, city_dir).toPandas()
    held_out = trips[trips.is_latest & trips.start_station_id.notna()].merge(
        predicted, how="outer"
    )
    top_three = held_out[["first_code", "second_code", "third_code"]]
    train_counts = trips[
        ~trips.is_latest & trips.start_station_id.notna()
    ].end_station_id.value_counts()

    assert len(held_out) == len(predicted)
    assert (top_three.nunique(axis=1) == 3).all() and top_three.isin(
        train_counts.index
    ).all(axis=None)
    hits = top_three.eq(held_out.end_station_id, axis=0).any(axis=1).sum()
    assert hits >= 1.3 * held_out.end_station_id.isin(train_counts.index[:3]).sum()


def test_forecast_error_is_within_tolerance_of_weekday_mean_baseline(
    spark, city_dir, trips
):
    forecast = queries.forecast_station_demand(spark, city_dir).toPandas()
    days = pd.date_range(end=trips.batch_date.max() - timedelta(days=1), periods=70)
    daily = pd.crosstab(trips.start_station_id, trips.started_at.dt.floor("D"))
    daily = daily.reindex(columns=days, fill_value=0)
    daily = daily[daily.iloc[:, :56].sum(axis=1) > 0]
    history = daily.values[:, :56]
    actual = daily.values[:, 56:]
    weekday_means = np.tile(history.reshape(-1, 8, 7).mean(axis=1), 2)

    by_day = forecast.pivot(index="station_code", columns="trip_date")
    assert list(by_day.index) == list(daily.index)
    assert (by_day.actual.values == actual).all()
    assert np.linalg.norm(by_day.forecast.values - actual) <= 1.1 * np.linalg.norm(
        weekday_means - actual
    )
    assert 0.5 <= forecast.forecast.sum() / weekday_means.sum() <= 2


def test_cluster_inertia_does_not_exceed_peak_hour_baseline(spark, city_dir, trips):
    clusters = queries.cluster_station_profiles(spark, city_dir).toPandas()
    clusters = clusters.set_index("station_code")
    counts = pd.crosstab(trips.start_station_id, trips.started_at.dt.hour)
    counts = counts[counts.sum(axis=1) >= 10]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    def compute_inertia(labels):
        return (
            (profiles - profiles.groupby(labels).transform("mean")) ** 2
        ).values.sum()

    assert clusters.departures.to_dict() == counts.sum(axis=1).to_dict()
    assert set(clusters.cluster_no) <= {0, 1, 2, 3}
    assert compute_inertia(clusters.cluster_no) <= compute_inertia(
        counts.idxmax(axis=1) // 6
    )


def test_clusters_do_not_depend_on_partitioning(spark, city_dir):
    trips = read_table(spark, city_dir, STAGING)
    repartitioned_df = trips.repartition(7)
    assert collect_sorted_rows(cluster_by_hourly_profile(trips)) == collect_sorted_rows(
        cluster_by_hourly_profile(repartitioned_df)
    )


@pytest.mark.parametrize(
    ("model", "hidden"),
    [
        (RiderTypeModel, ["ride_id", "member_casual"]),
        (DurationModel, ["ride_id", "ended_at"]),
        (
            DestinationModel,
            ["ride_id", "ended_at", "end_station_id", "end_lat", "end_lng"],
        ),
    ],
)
def test_predictions_are_complete_and_have_no_target_leakage(
    spark, awkward_dir, model, hidden
):
    train_df, test_df = split_off_latest_batch(read_table(spark, awkward_dir, STAGING))
    fitted_model = model.fit(train_df)

    def collect_predictions(df):
        return collect_sorted_rows(
            fitted_model.predict(df).drop(*list(STAGING.columns)[1:])
        )

    predictions = collect_predictions(test_df)
    eligible_df = (
        test_df.dropna(subset="start_station_id")
        if model is DestinationModel
        else test_df
    )
    assert len(predictions) == eligible_df.count()
    assert all(
        value is not None and value == value for row in predictions for value in row
    )
    assert_same_rows(
        collect_predictions(STAGING.conform(test_df.drop(*hidden))), predictions
    )


def test_models_handle_single_row_or_empty_training_set(spark):
    single_row_df = make_staging_df(spark, trip(1))
    for train_df in (single_row_df, single_row_df.limit(0)):
        assert (
            0
            < RiderTypeModel.fit(train_df).predict(single_row_df).first().p_casual
            <= 0.5
        )
        prediction = DurationModel.fit(train_df).predict(single_row_df).first()
        assert prediction.predicted_seconds == pytest.approx(600)
    assert collect_sorted_rows(
        DestinationModel.fit(single_row_df).predict(single_row_df)
    ) == [(1, "B", None, None)]


def test_forecast_has_no_lookahead_bias(spark, awkward_dir):
    trips = read_table(spark, awkward_dir, STAGING)
    horizon_start = APRIL - timedelta(days=22)
    history_df = trips.where(to_date("started_at") < horizon_start)
    with_future, without_future = (
        forecast_departures(df, horizon_start) for df in (trips, history_df)
    )

    assert sum(row.actual for row in with_future.collect()) > 0
    assert_same_rows(
        collect_sorted_rows(with_future.drop("actual")),
        collect_sorted_rows(without_future.drop("actual")),
    )


def test_injected_anomalies_score_highest_and_have_expected_hints(spark):
    def make_trip_with_duration(trip_number, seconds, **overrides):
        row = trip(trip_number, **overrides)
        return {**row, "ended_at": row["started_at"] + timedelta(seconds=seconds)}

    normal_trips = [make_trip_with_duration(i, 500 + i * 37 % 200) for i in range(200)]
    anomalies = [
        ("never_returned", trip(200, ended_at=None, end_station_id=None)),
        ("clock_fault", make_trip_with_duration(201, -30)),
        ("possible_theft", make_trip_with_duration(202, 200_000)),
        ("kept_too_long", make_trip_with_duration(203, 20_000)),
        ("faulty_dock_or_bike", make_trip_with_duration(204, 5, end_station_id="A")),
        ("too_fast", make_trip_with_duration(205, 20)),
        ("clock_fault", trip(206, started_at=datetime(2001, 1, 1))),
    ]
    round_trips = [
        make_trip_with_duration(i, 400 + i * 37 % 400, end_station_id="A")
        for i in range(300, 320)
    ]
    trips = make_staging_df(
        spark, *normal_trips, *round_trips, *(row for _, row in anomalies)
    )
    scored = score_trips(trips).orderBy(desc("score")).collect()

    top = scored[: len(anomalies)]
    rest = scored[len(anomalies) :]
    expected = {row["src_row"]: hint for hint, row in anomalies}
    assert {row.src_row: row.hint for row in top} == expected
    assert all(row.hint is None for row in rest)


def test_missing_values_are_imputed_from_similar_trips(spark):
    casual_overrides = {"member_casual": "casual", "rideable_type": "docked_bike"}
    complete_trips = [trip(i, **(casual_overrides if i % 2 else {})) for i in range(60)]
    incomplete_trips = [
        trip(60, member_casual=None, rideable_type="docked_bike"),
        trip(61, member_casual=None, ended_at=None),
        trip(62, started_at=None, ended_at=None),
        trip(
            63, ended_at=None, end_station_id=None, end_station_name=None, end_lat=None
        ),
    ]
    assert collect_sorted_rows(
        estimate_missing_values(
            make_staging_df(spark, *complete_trips, *incomplete_trips)
        ).drop("confidence")
    ) == [
        (60, "member_casual", "casual", None, False),
        (61, "ended_at", None, trip(61)["ended_at"], False),
        (61, "member_casual", "member", None, False),
        (63, "ended_at", None, None, True),
    ]


def test_imputation_beats_mode_and_median_baselines_on_masked_values(
    spark, city_dir, trips
):
    masked_columns = {
        name: when(pmod(F.hash("src_row"), lit(10)) != bucket, col(name))
        for bucket, name in enumerate(["member_casual", "ended_at"])
    }
    imputed = estimate_missing_values(
        read_table(spark, city_dir, STAGING).withColumns(masked_columns)
    ).toPandas()
    joined = imputed.merge(trips, on="src_row", suffixes=("_estimate", ""))

    rider_types = joined[
        (joined.column_name == "member_casual")
        & joined.rider.isin(["member", "casual"])
    ]
    misclassified_count = (
        rider_types.member_casual_estimate != rider_types.rider
    ).sum()
    assert misclassified_count < 0.8 * (rider_types.rider != "member").sum()
    end_times = joined[
        joined.ended_at_estimate.notna() & joined.seconds.between(60, 3 * 3600)
    ]
    mae = (
        (end_times.ended_at_estimate - end_times.ended_at)
        .dt.total_seconds()
        .abs()
        .mean()
    )
    assert mae < 0.7 * (end_times.seconds - end_times.seconds.median()).abs().mean()


def test_duration_model_learns_each_level_of_high_cardinality_feature(spark):
    def make_trip(trip_number):
        ended_at = trip(trip_number)["started_at"] + timedelta(
            minutes=5 + trip_number % 150
        )
        return trip(
            trip_number, rideable_type=f"model {trip_number % 150}", ended_at=ended_at
        )

    trips_df = make_staging_df(spark, *map(make_trip, range(900)))
    for row in DurationModel.fit(trips_df).predict(trips_df).collect():
        assert row.predicted_seconds == pytest.approx(
            60 * (5 + row.src_row % 150), rel=0.05
        )


def test_every_edge_case_trip_gets_finite_non_negative_score(spark, awkward_dir):
    scores = [
        row.score for row in queries.score_unusual_trips(spark, awkward_dir).collect()
    ]
    assert len(scores) == read_table(spark, awkward_dir, STAGING).count()
    assert all(math.isfinite(score) and score >= 0 for score in scores)
