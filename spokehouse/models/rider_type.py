"""Classify riders as casual or member from trip time, stations, bike type, speed and duration."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    lit,
    log2,
    rint,
    trim,
    when,
    xxhash64,
)

from spokehouse import trips as trip
from spokehouse.models.features import time_slot, with_geometry
from spokehouse.scratch import ScratchDirectory, materialize

FEATURES = ("slot", "bike", "pace", "length", "origin", "destination")

# Pseudo-count that smooths each feature value toward the overall casual share.
_PRIOR_TRIPS = 10
_LOG_ODDS_BIN_WIDTH = 0.25
_PROBABILITY_EPSILON = 1e-4


def _with_hashed_features(trips: DataFrame) -> DataFrame:
    """Add a hashed column for each feature, treating null as its own category."""
    seconds = when(expr("ended_at > started_at"), trip.duration_seconds())
    speed = when(col("shape") == "direct", col("metres") / col("seconds"))
    feature_inputs = {
        "slot": [time_slot()],
        "bike": [trim(trip.bike_type())],
        "pace": [trim(trip.bike_type()), floor(log2(speed) * 3)],
        "length": [col("shape"), floor(log2("seconds"))],
        "origin": ["start_station_id"],
        "destination": ["end_station_id"],
    }
    enriched = with_geometry(trips).withColumn("seconds", seconds)
    return enriched.withColumns(
        {name: xxhash64(lit(name), *feature_inputs[name]) for name in FEATURES}
    )


def _with_target_encoding(
    df: DataFrame, value_counts: DataFrame, casual_share: float, *, in_training: bool
) -> DataFrame:
    """Replace each feature value with its smoothed log odds of ``casual`` in the training data.

    Training rows use leave-one-out counts; otherwise rare values would leak the label.
    """
    excluded_label, excluded_count = ("label", 1) if in_training else (0, 0)
    smoothed_casual = (
        f"(coalesce(casual, 0) - {excluded_label} + {_PRIOR_TRIPS * casual_share}D)"
    )
    smoothed_total = f"(coalesce(trips, 0) - {excluded_count} + {_PRIOR_TRIPS})"
    for name in FEATURES:
        df = (
            df.join(value_counts.withColumnRenamed("value", name), name, "left")
            .withColumn(
                name,
                expr(f"ln({smoothed_casual} / ({smoothed_total} - {smoothed_casual}))"),
            )
            .drop("casual", "trips")
        )
    return df


def _fit_logistic_regression(
    encoded_df: DataFrame, scratch: ScratchDirectory
) -> LogisticRegressionModel:
    """Fit a count-weighted logistic regression on trips grouped by label and binned features.

    The solver makes many passes over its input, and the number of groups levels off as the number
    of trips grows.
    """
    binned_features = (
        (rint(col(name) / _LOG_ODDS_BIN_WIDTH) * _LOG_ODDS_BIN_WIDTH).alias(name)
        for name in FEATURES
    )
    bin_counts = scratch.materialize(
        encoded_df.groupBy("label", *binned_features).count()
    )
    train_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(bin_counts)
    return LogisticRegression(regParam=1e-3, tol=1e-4, weightCol="count").fit(train_df)


@dataclass(frozen=True)
class RiderTypeModel:
    """Logistic regression on target-encoded trip features."""

    tallies: DataFrame
    casual_share: float
    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, trips: DataFrame) -> RiderTypeModel:
        """Fit the model on trips whose rider type is member or casual."""
        labelled_trips = trips.filter(trip.rider_type().isin("member", "casual"))
        label = (trip.rider_type() == "casual").cast("int").alias("label")
        with ScratchDirectory(trips.sparkSession) as scratch:
            examples, metrics = scratch.measure(
                _with_hashed_features(labelled_trips).select(label, *FEATURES),
                trips=count("*"),
                casual=expr("count_if(label = 1)"),
            )
            value_counts = materialize(
                examples.select("label", explode(array(*FEATURES)).alias("value"))
                .groupBy("value")
                .agg(count("*").alias("trips"), F.sum("label").alias("casual"))
            )
            casual_share = (metrics.casual + 1) / (metrics.trips + 2)
            if metrics.casual in (0, metrics.trips):
                return cls(
                    value_counts,
                    casual_share,
                    math.log(casual_share / (1 - casual_share)),
                    (0.0,) * len(FEATURES),
                )

            model = _fit_logistic_regression(
                _with_target_encoding(
                    examples, value_counts, casual_share, in_training=True
                ),
                scratch,
            )
            return cls(
                value_counts,
                casual_share,
                model.intercept,
                tuple(map(float, model.coefficients)),
            )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Return each trip's ``src_row`` and ``p_casual``, which is never exactly 0 or 1."""
        features_df = _with_hashed_features(trips).select("src_row", *FEATURES)
        encoded_df = _with_target_encoding(
            features_df, self.tallies, self.casual_share, in_training=False
        )
        weighted_features = (
            col(name) * weight for name, weight in zip(FEATURES, self.weights)
        )
        log_odds = sum(weighted_features, self.intercept)
        probability = _PROBABILITY_EPSILON + (1 - 2 * _PROBABILITY_EPSILON) / (
            1 + exp(-log_odds)
        )
        return encoded_df.select("src_row", probability.alias("p_casual"))
