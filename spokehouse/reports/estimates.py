"""Approximate statistics for staged trips, computed from bounded-size sketches and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from spokehouse import trips as trip
from spokehouse.functions.nulls import all_not_null
from spokehouse.plans.batches import (
    JOURNAL_COLUMNS,
    journal_aggregates,
    get_unprocessed_rows,
)
from spokehouse.reports.rides import PERCENTILES
from spokehouse.schema import TRIP_CODES, TRIP_TIMES, TableSpec
from spokehouse.scratch import ScratchDirectory
from spokehouse.sources.warehouse import Warehouse

_SKETCH_COLUMNS = ("rides", "instants", "routes")

BATCH_SKETCHES = TableSpec(
    "batch_sketches",
    {
        **JOURNAL_COLUMNS,
        "staged_rows": "bigint",
        **dict.fromkeys(_SKETCH_COLUMNS, "binary"),
    },
)

# 2^14 registers: 16 kB per sketch, with a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def store_batch_sketches(warehouse: Warehouse, staged: DataFrame) -> None:
    """Append HyperLogLog sketches of unprocessed rows to ``batch_sketches``, by batch date."""

    def hll_sketch(*columns: str) -> Column:
        return hll_sketch_agg(
            when(all_not_null(*columns), xxhash64(*columns)), _HLL_LG_CONFIG_K
        )

    projected = staged.select(
        "src_row", "batch_date", "ride_id", *TRIP_TIMES, *TRIP_CODES
    )
    sketches = (
        get_unprocessed_rows(projected, warehouse.read(BATCH_SKETCHES))
        .groupBy("batch_date")
        .agg(
            *journal_aggregates(projected),
            count("*").alias("staged_rows"),
            hll_sketch("ride_id").alias("rides"),
            hll_union(hll_sketch("started_at"), hll_sketch("ended_at")).alias(
                "instants"
            ),
            hll_sketch(*TRIP_CODES).alias("routes"),
        )
    )
    warehouse.append(BATCH_SKETCHES, sketches)


def estimate_distinct_counts(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct rides, timestamps and routes per batch and overall.

    The overall row has a null ``batch_date``. It merges stored sketches without rescanning trips.
    """
    # Guarantee an overall row even before the first batch is stored.
    placeholder_row = BATCH_SKETCHES.row(warehouse.spark, staged_rows=0)
    return (
        warehouse.read(BATCH_SKETCHES)
        .unionByName(placeholder_row)
        .withColumn(
            "batch_date", expr("explode(array_distinct(array(batch_date, NULL)))")
        )
        .groupBy("batch_date")
        .agg(
            F.sum("staged_rows").alias("staged_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _SKETCH_COLUMNS
            ),
        )
    )


def estimate_duration_quantiles(staged: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of positive trip durations per start station."""
    fractions = [percent / 100 for percent in PERCENTILES]
    quantiles = percentile_approx(
        trip.duration_seconds(), fractions, _QUANTILE_ACCURACY
    )
    summaries = (
        staged.filter("start_station_id IS NOT NULL AND ended_at > started_at")
        .groupBy(col("start_station_id").alias("station_code"))
        .agg(count("*").alias("trips"), quantiles.alias("found"))
    )
    quantile_exprs = (
        f"found[{i}] AS p{percent}_seconds" for i, percent in enumerate(PERCENTILES)
    )
    return summaries.selectExpr("station_code", "trips", *quantile_exprs)


def find_frequent_routes(staged: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the routes that account for at least ``1 / one_in`` of the trips with a route.

    The number of stations bounds the number of routes, so per-route counts stay small enough to
    compute exactly and the estimates have no error.
    """
    routes = trip.filter_trips_with_stations(staged).groupBy("start_code", "end_code")
    counts, metrics = ScratchDirectory(staged.sparkSession).measure(
        routes.agg(count("*").alias("estimated_trips")), trips=F.sum("estimated_trips")
    )
    counts = counts.withColumn("total_trips", lit(metrics.trips).cast("bigint"))
    return counts.filter(col("estimated_trips") * one_in >= col("total_trips"))
