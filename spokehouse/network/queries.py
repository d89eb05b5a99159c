"""Entry points that run each station network analysis on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.network import flows, places
from spokehouse.schema import STAGING, STATION
from spokehouse.sources.folder import read_star, read_table


def fill_missing_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station within 200 metres of each staged trip endpoint without a code."""
    staged_trips, stations = (
        read_table(spark, data_dir, table) for table in (STAGING, STATION)
    )
    return places.find_nearest_stations(staged_trips, stations)


def station_position_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's median staged position, flagged if over 50 m from the stored one."""
    staged_trips, stations = (
        read_table(spark, data_dir, table) for table in (STAGING, STATION)
    )
    return places.detect_position_drift(staged_trips, stations)


def neighbour_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's share of the departures within 500 metres of it."""
    return places.neighbourhood_demand(read_star(spark, data_dir))


def grid_demand_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged departures and arrivals by grid cell and hour of day."""
    return places.grid_demand(read_table(spark, data_dir, STAGING))


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination matrix, with trip counts in both directions."""
    return flows.route_matrix(read_star(spark, data_dir))


def station_flow_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by their PageRank on the route graph."""
    return flows.compute_station_pagerank(read_star(spark, data_dir))


def hub_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times from the busiest start station to the other stations."""
    return flows.hub_travel_times(read_table(spark, data_dir, STAGING))


def station_service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into zones for rebalancing crews, so that most trips stay within a zone."""
    return flows.detect_service_zones(read_table(spark, data_dir, STAGING))


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the codes that refer to the same station despite renames and dropped zeros."""
    return flows.group_station_aliases(read_table(spark, data_dir, STAGING))


def rebalancing_move_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan nightly truck moves from stations with a bike surplus to nearby ones with a deficit."""
    return flows.plan_rebalancing_moves(read_star(spark, data_dir))
