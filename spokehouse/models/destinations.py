"""Predict a trip's most likely end stations from its start station."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit

from spokehouse.operators.ranking import descending_order, with_rank
from spokehouse.scratch import ScratchDirectory
from spokehouse.trips import filter_trips_with_stations

PREDICTION_COLUMNS = ("first_code", "second_code", "third_code")

# Riders often make return trips, so each trip also counts toward the reverse route at this weight.
_RETURN_WEIGHT = 0.5

# Pseudo-count per start station, distributed across destinations by overall popularity.
_PRIOR_TRIPS = 5


@dataclass(frozen=True)
class DestinationModel:
    """Top destinations ``per_start`` station, with an ``overall`` fallback for unseen stations."""

    per_start: DataFrame
    overall: tuple[str | None, ...]

    @classmethod
    def fit(cls, trips: DataFrame) -> DestinationModel:
        """Fit the model on trips that have both station codes."""
        scratch = ScratchDirectory(trips.sparkSession)
        route_counts, metrics = scratch.measure(
            filter_trips_with_stations(trips).groupBy("start_code", "end_code").count(),
            trips=F.sum("count"),
        )
        prior = F.sum("count") * _PRIOR_TRIPS / (metrics.trips or 1)
        destination_priors = route_counts.groupBy("end_code").agg(prior.alias("prior"))
        top_destinations = (
            destination_priors.orderBy(*descending_order("prior", "end_code"))
            .limit(len(PREDICTION_COLUMNS))
            .collect()
        )
        overall = [row.end_code for row in top_destinations] + [None] * (
            len(PREDICTION_COLUMNS) - len(top_destinations)
        )

        weighted_routes = route_counts.selectExpr(
            "stack(2, start_code, end_code, double(count),"
            f" end_code, start_code, count * {_RETURN_WEIGHT}D) AS (start_code, end_code, votes)"
        )
        # Of the destinations unseen for a start station, only the overall top k can rank in its top k.
        fallback_code = explode(lit(overall).cast("array<string>"))
        fallback_routes = (
            weighted_routes.select("start_code")
            .distinct()
            .select("*", fallback_code, lit(0.0))
        )
        scored = (
            weighted_routes.union(fallback_routes)
            .groupBy("start_code", "end_code")
            .agg(F.sum("votes").alias("votes"))
            .join(destination_priors, "end_code")
            .withColumn("score", col("votes") + col("prior"))
        )
        ranked = with_rank(
            scored, descending_order("score", "end_code"), within=["start_code"]
        )
        prediction_exprs = (
            expr(f"max(if(place = {rank}, end_code, NULL)) AS {name}")
            for rank, name in enumerate(PREDICTION_COLUMNS, 1)
        )
        per_start = (
            ranked.filter(col("place") <= len(PREDICTION_COLUMNS))
            .groupBy("start_code")
            .agg(*prediction_exprs)
        )
        return cls(scratch.materialize(per_start), tuple(overall))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Return ``src_row`` and the top three distinct destinations for trips with a start code."""
        origins = trips.selectExpr("src_row", "start_station_id AS start_code").dropna()
        prediction_exprs = (
            coalesce(name, lit(code)).alias(name)
            for name, code in zip(PREDICTION_COLUMNS, self.overall)
        )
        return origins.join(self.per_start, "start_code", "left").select(
            "src_row", *prediction_exprs
        )
