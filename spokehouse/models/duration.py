"""Predict trip duration from the route, start time, bike type and rider type."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    ln,
    rint,
    trim,
    when,
)

from spokehouse import trips as trip
from spokehouse.functions.nulls import all_not_null
from spokehouse.functions.wallclock import HOUR, MINUTE
from spokehouse.models.features import time_slot, with_geometry
from spokehouse.schema import TRIP_CODES
from spokehouse.scratch import ScratchDirectory, materialize

# Durations outside this range are false starts or forgotten bikes and are excluded from training.
SHORTEST_SECONDS = MINUTE
LONGEST_SECONDS = 3 * HOUR

# Prediction used when there is no training data.
_FALLBACK_SECONDS = 10 * MINUTE

# Shrinkage prior: at this many trips, a route's mean residual gets 50% weight.
_ROUTE_PRIOR_TRIPS = 20

_CATEGORICAL_FEATURES = ("shape", "bike", "rider", "slot")


def _with_features(trips: DataFrame) -> DataFrame:
    """Add the categorical features and ``log_km``, binned in 5% steps so trips can be aggregated."""
    log_km = rint(ln(col("metres") / 1000) * 20) / 20
    return with_geometry(trips).withColumns(
        {
            "bike": trim(trip.bike_type()),
            "rider": concat_ws(" ", "shape", trim(trip.rider_type())),
            "slot": time_slot().cast("string"),
            "log_km": when(col("shape") == "direct", log_km).otherwise(0.0),
        }
    )


def _with_regression_terms(df: DataFrame) -> DataFrame:
    levels = array_compact(
        array(*(concat(lit(f"{name}="), name) for name in _CATEGORICAL_FEATURES))
    )
    return df.withColumns({"_levels": levels, "_square": col("log_km") ** 2})


@dataclass(frozen=True)
class _RidgeRegression:
    """Ridge regression of log seconds on a quadratic in log distance and one-hot categories.

    Falls back to a ``constant`` when the labels do not vary or there are no training examples.
    """

    fitted: PipelineModel | None = None
    constant: float | None = None

    @classmethod
    def fit(cls, examples: DataFrame, scratch: ScratchDirectory) -> _RidgeRegression:
        """Fit weighted least squares on trips grouped by features, equivalent to a per-trip fit."""
        groups = examples.groupBy(*_CATEGORICAL_FEATURES, "log_km")
        groups, label_range = scratch.measure(
            groups.agg(count("*").alias("trips"), avg("label").alias("label")),
            lowest=F.min("label"),
            highest=F.max("label"),
        )
        if label_range.lowest is None or math.isclose(
            label_range.lowest, label_range.highest
        ):
            return cls(constant=label_range.lowest or math.log(_FALLBACK_SECONDS))

        num_levels = (
            _with_regression_terms(groups).select(explode("_levels")).distinct().count()
        )
        stages = [
            CountVectorizer(
                inputCol="_levels", outputCol="_indicators", vocabSize=num_levels
            ),
            VectorAssembler(
                inputCols=["log_km", "_square", "_indicators"], outputCol="features"
            ),
            LinearRegression(
                regParam=1e-3, weightCol="trips", predictionCol="log_seconds"
            ),
        ]
        return cls(Pipeline(stages=stages).fit(_with_regression_terms(groups)))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ``log_seconds`` prediction to a DataFrame that has the feature columns."""
        if not self.fitted:
            return df.withColumn("log_seconds", lit(self.constant))
        return self.fitted.transform(_with_regression_terms(df)).select(
            *df.columns, "log_seconds"
        )


@dataclass(frozen=True)
class DurationModel:
    """Linear regression on log duration, with a per-route residual correction.

    The log transform estimates the median rather than the mean, which long outliers inflate.
    """

    regression: _RidgeRegression
    route_effects: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit the model on trips with a plausible duration."""
        seconds = trip.duration_seconds()
        valid_trips = _with_features(
            trips.filter(seconds.between(SHORTEST_SECONDS, LONGEST_SECONDS))
        )
        with ScratchDirectory(trips.sparkSession) as scratch:
            examples = scratch.materialize(
                valid_trips.select(
                    ln(seconds).alias("label"),
                    *TRIP_CODES,
                    *_CATEGORICAL_FEATURES,
                    "log_km",
                )
            )
            regression = _RidgeRegression.fit(examples, scratch)

            residual_sum = F.sum(col("label") - col("log_seconds"))
            route_effect = (residual_sum / (count("*") + _ROUTE_PRIOR_TRIPS)).alias(
                "route_effect"
            )
            by_route = regression.apply(
                examples.filter(all_not_null(*TRIP_CODES))
            ).groupBy(*TRIP_CODES)
            return cls(regression, materialize(by_route.agg(route_effect)))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``shape`` and ``predicted_seconds`` to the trips. End times are not used."""
        base_predictions = self.regression.apply(_with_features(trips))
        joined = base_predictions.join(self.route_effects, list(TRIP_CODES), "left")
        seconds = exp(col("log_seconds") + coalesce("route_effect", lit(0.0)))
        clamped = least(greatest(seconds, lit(SHORTEST_SECONDS)), lit(LONGEST_SECONDS))
        return joined.select(
            *trips.columns, "shape", clamped.alias("predicted_seconds")
        )
