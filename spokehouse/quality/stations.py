"""Checks for inconsistent station attributes and for collisions between numeric station codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from spokehouse import trips as trip
from spokehouse.functions import codes
from spokehouse.operators.dedup import first_per_key
from spokehouse.scratch import materialize


def find_station_variants(staged: DataFrame) -> DataFrame:
    """List each code's distinct names and coordinates; ``is_first`` flags the variant loaded."""
    variant_columns = ["station_code", *trip.STATION_ATTRIBUTES]
    variants = materialize(
        trip.get_first_occurrences(trip.station_mentions(staged), *variant_columns)
    )
    first_variants = first_per_key(
        variants.select("station_code", *trip.OCCURRENCE_ORDER),
        ["station_code"],
        trip.OCCURRENCE_ORDER,
    )
    # Join on the occurrence, not the code, to avoid skew: GPS jitter gives busy codes many variants.
    flags = first_variants.select(*trip.OCCURRENCE_ORDER, lit(True).alias("is_first"))
    flagged = variants.join(flags, list(trip.OCCURRENCE_ORDER), "left").fillna(
        {"is_first": False}
    )
    return flagged.select(*variant_columns, "mentions", "is_first")


def find_code_collisions(staged: DataFrame) -> DataFrame:
    """Cast each station code to three numeric forms and count collisions for both integer forms."""
    code = col("station_code")
    counts = (
        trip.explode_trip_endpoints(staged)
        .groupBy(code)
        .agg(count("*").alias("mentions"))
    )
    numeric_forms = {
        "as_number": codes.as_number(code),
        "truncated": codes.truncated(code),
        "dotless": codes.dotless(code),
    }
    collision_counts = {
        f"codes_per_{name}": count("*").over(Window.partitionBy(name))
        for name in ("truncated", "dotless")
    }
    return counts.withColumns(numeric_forms).withColumns(collision_counts)


def measure_truncation_fanout(staged: DataFrame, stations: DataFrame) -> DataFrame:
    """Measure the fan-out of joining on truncated station codes, per truncated start code.

    A trip would produce one fact row per pair of matching start and end stations. The pairs are
    counted by multiplying match counts rather than by performing the fan-out join.
    """
    match_counts = stations.groupBy(codes.truncated(col("station_code"))).count()
    routes = staged.groupBy("start_station_id", "end_station_id").agg(
        count("*").alias("trips")
    )
    for side in ("start", "end"):
        routes = routes.withColumn(
            f"{side}_number", codes.truncated(col(f"{side}_station_id"))
        )
        routes = routes.join(
            match_counts.toDF(f"{side}_number", f"{side}_matches"),
            f"{side}_number",
            "left",
        )
    return (
        routes.withColumn("pairs", expr("coalesce(start_matches * end_matches, 0)"))
        .groupBy("start_number")
        .agg(
            F.sum("trips").alias("trips"),
            expr("sum(if(pairs = 0, trips, 0)) AS lost_trips"),
            expr("sum(if(pairs > 1, trips, 0)) AS multiplied_trips"),
            expr("sum(pairs * trips) AS fact_rows"),
        )
    )
