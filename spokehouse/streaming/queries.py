"""Run each stream over all available data in a data directory and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from spokehouse.plans.extract import REJECTED_LINES, STAGED_TRIPS
from spokehouse.schema import STAGING, STATION, TRIP_CSV, TRIP_TIMES
from spokehouse.scratch import ScratchDirectory
from spokehouse.sources.files import restore_files, original_file_name
from spokehouse.sources.folder import read_table, table_path
from spokehouse.sources.warehouse import Warehouse
from spokehouse.star import Star
from spokehouse.streaming import live, loads
from spokehouse.streaming.feeds import read_trip_stream, replay_in_order


def _read_final_table(table: live.StreamingTable, data_dir: str) -> DataFrame:
    trips = read_trip_stream(table.warehouse.spark, table_path(data_dir, STAGING))
    table.start(trips).awaitTermination()
    return table.read()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the CSV files from a watched directory and return per-file ingestion statistics."""
    landing_dir = f"{ScratchDirectory(spark).folder}/inbox"
    restore_files(read_table(spark, data_dir, TRIP_CSV), landing_dir)
    warehouse = Warehouse.temporary(spark)
    loads.ingest_files(landing_dir, warehouse).awaitTermination()

    staged_df = warehouse.read(STAGED_TRIPS)
    rejected_df = warehouse.read(REJECTED_LINES)
    lines_df = staged_df.unionByName(rejected_df, allowMissingColumns=True)
    return lines_df.groupBy(original_file_name("file_name").alias("file_name")).agg(
        count("src_row").alias("staged_rows"),
        count("defect").alias("refused_rows"),
        count_distinct("ride_id").alias("rides"),
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
    )


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from a stream of staged trips and return the denormalized facts."""
    warehouse = Warehouse.temporary(spark)
    stream_df = read_trip_stream(spark, table_path(data_dir, STAGING))
    loads.load_star(stream_df, warehouse).awaitTermination()
    trips = Star.read(warehouse.read).trips()
    return trips.select(
        "ride_id", *TRIP_TIMES, "rider_type", "bike_type", "start_code", "end_code"
    )


def stream_ride_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the trip stream by ride ID and return the first record of each ride."""
    warehouse = Warehouse.temporary(spark)
    staged_df = loads.DEDUPLICATED_RIDES.conform(read_table(spark, data_dir, STAGING))
    for stream_df in replay_in_order(staged_df):
        loads.deduplicate_ride_stream(stream_df, warehouse).awaitTermination()
    return warehouse.read(loads.DEDUPLICATED_RIDES)


def stream_station_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed departures per station and hour, enriched with the stored station names."""
    stations_df = read_table(spark, data_dir, STATION)
    return _read_final_table(
        live.HourlyDemand(Warehouse.temporary(spark), stations_df), data_dir
    )


def stream_sliding_rider_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed trips per rider type over a one-hour sliding window."""
    return _read_final_table(live.RiderDemand(Warehouse.temporary(spark)), data_dir)


def stream_station_rushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station sessions of three or more departures with no gap over ten minutes."""
    return _read_final_table(
        live.StationDepartureSessions(Warehouse.temporary(spark)), data_dir
    )


def stream_station_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's bike balance; corrections retract the rides they replace."""
    return _read_final_table(live.StationBalance(Warehouse.temporary(spark)), data_dir)
