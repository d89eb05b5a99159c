"""Graph analyses of the station network, with stations as nodes and routes as edges.

Each job scans the trips once to aggregate them by route. The data it then iterates over is bounded
by the number of stations, regardless of the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, greatest, least, to_date

from spokehouse import trips as trip
from spokehouse.functions import geo, wallclock
from spokehouse.functions.nulls import all_not_null
from spokehouse.operators.communities import find_communities
from spokehouse.operators.components import connected_components
from spokehouse.operators.paths import find_shortest_paths
from spokehouse.operators.quantiles import percentile
from spokehouse.operators.ranking import descending_order, with_rank
from spokehouse.operators.totals import min_of, row_count, sum_of, with_group_aggregates
from spokehouse.operators.transport import match_supply_to_demand
from spokehouse.operators.walks import compute_pagerank
from spokehouse.reports.stations import station_events
from spokehouse.scratch import ScratchDirectory
from spokehouse.star import Star

_ROUTE_KEY = ["start_code", "end_code"]


def _count_trips_by_route(star: Star) -> DataFrame:
    trips_by_route = star.fact.groupBy("start_station_key", "end_station_key")
    route_counts = trips_by_route.agg(count("*").alias("trips"))
    return star.describe(route_counts, "start_station", "end_station").select(
        *_ROUTE_KEY, "trips"
    )


def route_matrix(star: Star) -> DataFrame:
    """Return each route's trip count, reverse trip count, and share and rank within its origin."""
    station_pair_window = Window.partitionBy(least(*_ROUTE_KEY), greatest(*_ROUTE_KEY))
    outbound_trips = expr("if(start_code = end_code, 0, trips)")
    origin_trips = F.sum("trips").over(Window.partitionBy("start_code"))
    routes = (
        _count_trips_by_route(star)
        .withColumn(
            "return_trips", F.sum("trips").over(station_pair_window) - outbound_trips
        )
        .withColumn("origin_share", col("trips") / origin_trips)
    )
    return with_rank(
        routes, descending_order("trips", "end_code"), within=["start_code"]
    )


def compute_station_pagerank(star: Star) -> DataFrame:
    """Compute each station's PageRank on the route graph, weighted by trip count."""
    edges = _count_trips_by_route(star).toDF("src", "dst", "weight")
    return compute_pagerank(edges, ScratchDirectory(edges.sparkSession)).toDF(
        "station_code", "score"
    )


def hub_travel_times(staged_trips: DataFrame, min_trips: int = 2) -> DataFrame:
    """Compute shortest travel times from the busiest start station to the other stations.

    Only trips between different stations that last from one minute to one day are used. A route
    with at least ``min_trips`` such trips becomes an edge, weighted by their lower median duration
    in whole seconds.
    """
    scratch = ScratchDirectory(staged_trips.sparkSession)
    duration_counts = scratch.materialize(
        trip.filter_trips_with_stations(staged_trips)
        .filter("start_code <> end_code")
        .withColumn("seconds", floor(trip.duration_seconds()))
        .filter(col("seconds").between(wallclock.MINUTE, wallclock.DAY))
        .groupBy(*_ROUTE_KEY, "seconds")
        .agg(count("*").alias("copies"))
    )

    # Each route has at most one row per second of a day, so a plain window is safe from skew.
    route_window = Window.partitionBy(*_ROUTE_KEY)
    cumulative_counts = duration_counts.withColumns(
        {
            "size": F.sum("copies").over(route_window),
            "below": F.sum("copies").over(route_window.orderBy("seconds"))
            - col("copies"),
        }
    )
    edges = (
        cumulative_counts.filter(col("size") >= min_trips)
        .groupBy(*_ROUTE_KEY)
        .agg(percentile("seconds", 50))
    )

    departure_counts = duration_counts.groupBy(col("start_code").alias("node")).agg(
        F.sum("copies").alias("trips")
    )
    hub = (
        departure_counts.orderBy(*descending_order("trips", "node"))
        .limit(1)
        .select("node")
    )
    paths = find_shortest_paths(
        scratch.materialize(edges.toDF("src", "dst", "weight")), hub, scratch
    )
    return paths.toDF("station_code", "total_seconds", "legs")


def detect_service_zones(staged_trips: DataFrame) -> DataFrame:
    """Cluster stations into zones by community detection, labelling each with its lowest code."""
    one_way_trips = trip.filter_trips_with_stations(staged_trips).filter(
        "start_code <> end_code"
    )
    edges = one_way_trips.groupBy(*_ROUTE_KEY).count().toDF("src", "dst", "weight")
    communities = find_communities(edges, ScratchDirectory(staged_trips.sparkSession))
    aggregates = {"zone_code": min_of("node"), "zone_size": row_count()}
    zones = with_group_aggregates(
        communities, aggregates, by=["community"], row_key="node"
    )
    return zones.select(col("node").alias("station_code"), *aggregates)


def group_station_aliases(staged_trips: DataFrame) -> DataFrame:
    """Group the codes of each physical station, linking them transitively by shared names."""
    scratch = ScratchDirectory(staged_trips.sparkSession)
    endpoints = trip.explode_trip_endpoints(staged_trips).filter(
        all_not_null("station_code")
    )
    code_name_pairs = scratch.materialize(
        endpoints.selectExpr("station_code AS node", "station_name").distinct()
    )

    # Link each code to the lowest code with the same name to avoid generating all pairs.
    named_pairs = code_name_pairs.filter(all_not_null("station_name"))
    min_code_by_name = scratch.materialize(
        named_pairs.groupBy("station_name").agg(F.min("node").alias("dst"))
    )
    edges = code_name_pairs.join(min_code_by_name, "station_name").withColumnRenamed(
        "node", "src"
    )
    nodes = (
        code_name_pairs.selectExpr("node", "0 AS names")
        .union(min_code_by_name.selectExpr("dst", "1"))
        .groupBy("node")
        .agg(F.sum("names").alias("names"))
    )
    aggregates = {
        "group_code": min_of("node"),
        "group_codes": row_count(),
        "group_names": sum_of("names"),
    }
    components = scratch.materialize(connected_components(nodes, edges, scratch))
    groups = with_group_aggregates(
        components, aggregates, by=["component"], row_key="node"
    )
    return groups.select(col("node").alias("station_code"), *aggregates)


def plan_rebalancing_moves(star: Star) -> DataFrame:
    """Plan short-distance overnight moves that offset each day's net flow of bikes.

    No station sends more than its surplus or receives more than its deficit. Total surplus and
    deficit differ by the bikes in transit at midnight, and stations without a position cannot be
    matched. The resulting unmatched balances are also returned: a remaining surplus has a null
    ``to_code``, and a remaining deficit has a null ``from_code``.
    """
    scratch = ScratchDirectory(star.fact.sparkSession)
    cleaned_coordinates = {
        axis: geo.restore_decimal_point(geo.finite_or_null(col(axis)))
        for axis in ("latitude", "longitude")
    }
    balances = scratch.materialize(
        station_events(star)
        .groupBy(to_date("ts").alias("flow_date"), "station_code")
        .agg(expr("sum(if(is_end, 1, -1)) AS balance"))
        .join(star.station.withColumns(cleaned_coordinates), "station_code")
        .selectExpr(
            "flow_date", "station_code AS place", "balance", *cleaned_coordinates
        )
    )
    # Each day has at most one row per station, and this shuffle is reused by all grid levels. The
    # rows are few but expensive to process, so fix the partition count rather than size it by data.
    num_partitions = balances.sparkSession.sparkContext.defaultParallelism
    located_balances = balances.filter(geo.is_usable()).repartition(
        num_partitions, "flow_date"
    )
    coordinate_columns = (
        "origin.latitude",
        "origin.longitude",
        "destination.latitude",
        "destination.longitude",
    )
    moves = scratch.materialize(
        match_supply_to_demand(located_balances, ["flow_date"]).select(
            "flow_date",
            col("origin.place").alias("from_code"),
            col("destination.place").alias("to_code"),
            col("quantity").alias("bikes"),
            geo.distance_m(*coordinate_columns).alias("distance_m"),
        )
    )
    unmatched_balances = (
        balances.select("flow_date", "place", "balance")
        .union(
            moves.selectExpr("flow_date", "stack(2, from_code, -bikes, to_code, bikes)")
        )
        .groupBy("flow_date", "place")
        .agg(F.sum("balance").alias("rest"))
        .filter("rest <> 0")
        .selectExpr(
            "flow_date",
            "if(rest > 0, place, NULL) AS from_code",
            "if(rest < 0, place, NULL) AS to_code",
            "abs(rest) AS bikes",
        )
    )
    return moves.unionByName(unmatched_balances, allowMissingColumns=True)
