"""Profiling, validation, load dry runs and reconciliation for staged trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    length,
    lit,
    struct,
    when,
)

from spokehouse import trips as trip
from spokehouse.functions import wallclock
from spokehouse.functions.wallclock import DAY, HOUR, MINUTE, WEEK
from spokehouse.operators.dedup import first_per_key, last_per_key
from spokehouse.operators.sampling import stratified_sample
from spokehouse.operators.totals import max_of, with_preceding_aggregates
from spokehouse.plans.designs import CODE_KEYED
from spokehouse.plans.facts import UNMATCHED_CODE_COLUMNS, assign_load_outcomes
from spokehouse.schema import TRIP_CODES, TRIP_COLUMNS, TRIP_TIMES
from spokehouse.scratch import materialize
from spokehouse.star import Star

# SQL predicates that flag implausible trips, based on trip columns and the duration in seconds.
IMPLAUSIBLE_TRIP_RULES = {
    "no_time": "seconds IS NULL",
    "not_positive": "seconds <= 0",
    "false_start": f"seconds > 0 AND seconds < {MINUTE} AND start_station_id = end_station_id",
    "over_a_day": f"seconds > {DAY}",
    "off_globe": (
        "abs(start_lat) > 90 OR abs(end_lat) > 90 OR abs(start_lng) > 180 OR abs(end_lng) > 180"
    ),
    "zero_position": "(start_lat = 0 AND start_lng = 0) OR (end_lat = 0 AND end_lng = 0)",
}

LAG_THRESHOLDS = {"over_hour": HOUR, "over_day": DAY, "over_week": WEEK}


def profile_columns(staged: DataFrame) -> DataFrame:
    """Profile nulls, distinct values, top frequency and max length per batch and trip column.

    All 13 columns share one scan and one frequency aggregation. Values are unpivoted into one field
    per data type, which is cheaper and safer than casting timestamps and numbers to strings.
    """
    type_fields = {"string": "text", "timestamp_ntz": "ts", "double": "number"}

    def build_struct(name: str) -> str:
        values = (
            f"{name if TRIP_COLUMNS[name] == sql_type else f'CAST(NULL AS {sql_type})'} AS {field}"
            for sql_type, field in type_fields.items()
        )
        return f"struct('{name}' AS column_name, {', '.join(values)})"

    unpivoted = staged.selectExpr(
        "batch_date", f"inline(array({', '.join(map(build_struct, TRIP_COLUMNS))}))"
    )
    frequencies = unpivoted.groupBy(
        "batch_date", "column_name", *type_fields.values()
    ).count()
    is_null = expr(" AND ".join(f"{field} IS NULL" for field in type_fields.values()))
    return frequencies.groupBy("batch_date", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.max(when(is_null, 0).otherwise(col("count"))).alias("top_count"),
        F.max(length("text")).alias("max_length"),
    )


def find_implausible_trips(staged: DataFrame) -> DataFrame:
    """Return one row per trip and failed timestamp or coordinate rule, named in ``problem``."""
    checks = ", ".join(
        f"if({rule}, '{name}', NULL)" for name, rule in IMPLAUSIBLE_TRIP_RULES.items()
    )
    return (
        staged.withColumn("seconds", trip.duration_seconds())
        .selectExpr("src_row", f"explode(array({checks})) AS problem", "ride_id")
        .filter("problem IS NOT NULL")
    )


def measure_lateness(staged: DataFrame) -> DataFrame:
    """Summarize per batch how far start times lag the maximum start time of earlier arrivals.

    This is the lateness that a watermark or a cutoff for daily corrections must tolerate.
    """
    events = staged.filter("started_at IS NOT NULL").select(
        "src_row", "batch_date", "started_at"
    )
    with_max = with_preceding_aggregates(
        events, {"latest": max_of("started_at")}, position="src_row"
    )
    lag = greatest(wallclock.seconds_between("started_at", "latest"), lit(0.0))
    late_counts = (
        count_if(col("lag") > limit).alias(name)
        for name, limit in LAG_THRESHOLDS.items()
    )
    return (
        with_max.withColumn("lag", lag)
        .groupBy("batch_date")
        .agg(
            count("*").alias("timed_rows"),
            *late_counts,
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def count_load_outcomes(staged: DataFrame) -> DataFrame:
    """Dry-run the default load and count each batch's rows by outcome.

    ``mixed_case_rows`` counts the rows that a case-sensitive lookup would fail to match.
    Reuses the load's validation logic, with natural keys in place of surrogate keys.
    """
    stations = materialize(
        trip.station_mentions(staged).select("station_code").distinct()
    )
    keyed = CODE_KEYED.conform(staged).selectExpr(
        "src_row",
        "batch_date",
        "ride_id",
        "started_at AS start_time_key",
        "ended_at AS end_time_key",
        "rider_type AS rider_key",
        "bike_type AS bike_key",
        "start_station AS unmatched_start",
        "end_station AS unmatched_end",
        "rider_type <> member_casual OR bike_type <> rideable_type AS is_mixed_case",
    )
    for key_col, code_col in UNMATCHED_CODE_COLUMNS.items():
        keyed = keyed.join(
            stations.toDF(key_col), col(code_col) == col(key_col), "left"
        )
    return (
        assign_load_outcomes(keyed, CODE_KEYED)
        .groupBy("batch_date", "outcome")
        .agg(
            count("*").alias("row_count"),
            count_if("is_mixed_case").alias("mixed_case_rows"),
        )
    )


def reconcile_rides(staged: DataFrame, star: Star) -> DataFrame:
    """Return each ride's ``state``: ``only_staged``, ``only_stored``, ``same`` or ``changed``.

    Compares the latest staging row with the first fact row on both timestamps and station codes.
    """

    def to_struct(*columns: str) -> Column:
        return struct(*(col(name).alias(f"part{i}") for i, name in enumerate(columns)))

    rides = staged.filter("ride_id IS NOT NULL")
    rides = rides.select(
        "ride_id", "src_row", to_struct(*TRIP_TIMES, *TRIP_CODES).alias("staged")
    )
    latest_staged = last_per_key(
        rides, ["ride_id"], ["src_row"], count("*").alias("staged_rows")
    )

    facts = star.trips(
        "start_time", "end_time", "start_station", "end_station", how="left"
    )
    facts = facts.filter("ride_id IS NOT NULL").select(
        "ride_id",
        "trip_key",
        to_struct(*TRIP_TIMES, "start_code", "end_code").alias("stored"),
    )
    first_facts = first_per_key(
        facts, ["ride_id"], ["trip_key"], count("*").alias("fact_rows")
    )

    state = (
        when(isnull("fact_rows"), "only_staged")
        .when(isnull("staged_rows"), "only_stored")
        .when(expr("staged <=> stored"), "same")
        .otherwise("changed")
    )
    joined = latest_staged.join(first_facts, "ride_id", "full")
    return joined.select(
        "ride_id", state.alias("state"), "staged_rows", "fact_rows"
    ).fillna(0)


def sample_for_spot_check(
    staged: DataFrame, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample for manual review, covering every batch and rider type."""
    rows = staged.select("batch_date", trip.rider_type(), "src_row", "ride_id")
    strata = ["batch_date", "rider_type"]
    sample = stratified_sample(rows, strata, "src_row", one_in=one_in, seed=seed)
    return sample.select(*strata, "slot", "src_row", "ride_id", "weight")
