"""Entry points that run each report on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.reports import demand, estimates, rides, stations
from spokehouse.schema import STAGING
from spokehouse.sources.folder import read_star, read_table
from spokehouse.sources.warehouse import Warehouse


def peak_hours_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest combinations of start hour and station name."""
    return demand.busiest_station_hours(read_star(spark, data_dir))


def rider_type_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest combinations of start hour and rider type."""
    return demand.busiest_rider_hours(read_star(spark, data_dir))


def bike_type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bike types by trip count."""
    return demand.bike_usage(read_star(spark, data_dir))


def demand_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and start stations for every grouping set of month, rider type and bike type."""
    return demand.cube(read_star(spark, data_dir))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly trips per rider type, with week-over-week growth and a running total."""
    return demand.weekly_trend(read_star(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean trips per rider type for each hour of the week."""
    return demand.weekly_demand_profile(read_star(spark, data_dir))


def peak_hours_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest start hours for each station."""
    return stations.peak_hours(read_star(spark, data_dir))


def station_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by departures within each month."""
    return stations.monthly_ranking(read_star(spark, data_dir))


def station_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days when a station's demand exceeded three times its trailing four-week mean."""
    return stations.demand_spikes(read_star(spark, data_dir))


def station_rebalancing_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily net flow and the bikes and docks needed to meet demand."""
    return stations.rebalancing_need(read_star(spark, data_dir))


def arrival_to_next_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each arrival to the next departure at the same station."""
    return stations.dock_turnover(read_star(spark, data_dir))


def station_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely outages: gaps of more than three days without a staged trip at a station."""
    return stations.idle_gaps(read_table(spark, data_dir, STAGING))


def trip_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trip duration statistics by rider type and bike type."""
    return rides.duration_statistics(read_star(spark, data_dir))


def trip_distance_and_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute straight-line distance and speed by rider type and bike type."""
    return rides.distance_and_speed(read_star(spark, data_dir))


def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day."""
    return rides.peak_fleet_use(read_star(spark, data_dir))


def group_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rides with the same route and nearly the same times as another ride."""
    return rides.find_group_rides(read_table(spark, data_dir, STAGING))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct rides, timestamps and routes to size a load before running it."""
    warehouse = Warehouse.temporary(spark)
    estimates.store_batch_sketches(warehouse, read_table(spark, data_dir, STAGING))
    return estimates.estimate_distinct_counts(warehouse)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration quantiles for each start station."""
    return estimates.estimate_duration_quantiles(read_table(spark, data_dir, STAGING))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.1% of the staged trips with a route."""
    return estimates.find_frequent_routes(read_table(spark, data_dir, STAGING))
