"""Test JDBC reads and writes against an embedded database running in the test JVM."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id
from spokehouse.schema import FLAT_TRIPS, RIDER, TIME
from spokehouse.scratch import materialize
from spokehouse.sources.database import (
    JdbcDatabase,
    configured_database,
    embedded_database,
)
from tests.builders import make_df, settings, make_staging_df, trip
from tests.compare import collect_sorted_rows


@pytest.fixture
def database(spark):
    with embedded_database(spark) as embedded_db:
        yield embedded_db


def make_riders_df(spark, keys):
    return make_df(spark, RIDER.ddl, [(key, f"type {key}") for key in keys])


def test_missing_table_reads_as_empty_but_missing_database_raises(database):
    assert database.read(RIDER, ["rider_type"]).dtypes == [("rider_type", "string")]
    assert collect_sorted_rows(database.read(RIDER)) == []
    with pytest.raises(Exception, match="not found"):
        replace(database, url="jdbc:derby:memory:nowhere").read(RIDER)


def test_partitioned_read_is_complete_and_balanced_with_sparse_keys(spark, database):
    keys = [None, -(2**63), 2**63 - 1, *range(-300, 300), *range(2**40, 2**40 + 400)]
    database.append(RIDER, make_riders_df(spark, keys))
    for connections in (1, 5):
        result_df = replace(database, connections=connections).read(RIDER)
        assert collect_sorted_rows(result_df) == collect_sorted_rows(
            make_riders_df(spark, keys)
        )
        partition_sizes = [
            size
            for _, size in result_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert (
            len(partition_sizes) == connections
            and max(partition_sizes) <= 2 * len(keys) / connections
        )


def test_query_is_pushed_down_to_database(spark, database):
    database.append(RIDER, make_riders_df(spark, [1, 2, 3]))
    assert collect_sorted_rows(
        database.query('SELECT MAX("rider_key") AS top FROM stored_rider')
    ) == [(3,)]


def test_reads_table_without_key_in_parallel(spark, database):
    start_times = [None, *(datetime(2025, 1, 6, 8, minute) for minute in range(16))]
    trips_df = FLAT_TRIPS.conform(
        make_staging_df(
            spark, *(trip(1, started_at=start_time) for start_time in start_times)
        )
    )
    database.append(FLAT_TRIPS, trips_df)
    result_df = database.read(FLAT_TRIPS)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(trips_df)
    assert (
        result_df.select(spark_partition_id()).distinct().count()
        == database.connections
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_configured_database_round_trips_timestamps_in_any_jvm_time_zone(
    spark, database, zone
):
    timestamps = [
        datetime(2025, month, day, hour, 30, 0, hour)
        for month, day in ((3, 9), (11, 2))
        for hour in range(9)
    ]
    time_df = TIME.conform(
        make_df(spark, "time_key bigint, ts timestamp_ntz", enumerate(timestamps))
    )
    time_zone_class = spark._jvm.java.util.TimeZone
    original_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone(zone))
    try:
        with settings(spark, {"spark.spokehouse.jdbc.url": database.url}):
            JdbcDatabase.from_settings(spark).append(TIME, time_df)
            assert collect_sorted_rows(
                JdbcDatabase.from_settings(spark).read(TIME)
            ) == collect_sorted_rows(time_df)
    finally:
        time_zone_class.setDefault(original_zone)


def test_reads_connection_settings_from_spark_conf(spark):
    with pytest.raises(ValueError, match="jdbc.url"):
        JdbcDatabase.from_settings(spark)
    # Dummy URL and password; no connection is opened.
    jdbc_options = {
        "url": "jdbc:postgresql://db.invalid/trips",
        "password": "made-up",
        "numPartitions": "3",
    }
    spark_conf = {
        f"spark.spokehouse.jdbc.{name}": value for name, value in jdbc_options.items()
    }
    with settings(spark, spark_conf), configured_database(spark) as database:
        assert database == JdbcDatabase(
            spark, jdbc_options["url"], {"password": "made-up"}, connections=3
        )
        assert "made-up" not in repr(database)
