"""Scalability tests: scan pruning, skew handling, shuffle volume and safe task retries."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from spokehouse import Warehouse
from spokehouse.metrics import WriteMetrics
from spokehouse.operators import lookups
from spokehouse.operators.numbering import assign_row_numbers, assign_sorted_row_numbers
from spokehouse.operators.totals import (
    row_count,
    with_group_aggregates,
    with_preceding_aggregates,
)
from spokehouse.plans.batches import process_pending_batches
from spokehouse.plans.designs import (
    ALL_VERSIONS,
    CODE_KEYED,
    RIDE_KEYED,
    TIME_DIMENSION,
)
from spokehouse.plans.dimensions import join_dimension_keys
from spokehouse.plans.facts import REJECTED_TRIPS, assign_load_outcomes
from spokehouse.plans.loader import Loader
from spokehouse.plans.queries import load_fact_trips
from spokehouse.plans.withdrawal import read_facts_with_lineage
from spokehouse.registry import QUERIES
from spokehouse.schema import DIMENSION_KEYS, STAGING
from spokehouse.scratch import ScratchDirectory
from spokehouse.sources.folder import read_table
from spokehouse.specification import get_specification_sql
from tests.builders import FEBRUARY, settings, make_staging_df, trip
from tests.compare import (
    assert_matches_sql,
    counted_work,
    get_physical_plan,
    collect_sorted_rows,
)

NUM_ROWS = 30_000
NUM_TASKS = 16

# Mimic production scale: types and stations are broadcast, but tables that grow with trips are not.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "8k"}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with key 0 in a third of its rows, with automatic broadcasts disabled."""
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
    }
    with settings(spark, large_data_conf):
        df = spark.range(NUM_ROWS, numPartitions=NUM_TASKS)
        yield df.selectExpr("id * 1000 AS src_row", "if(id % 3 = 0, 0, id) AS key")


def assert_partitions_balanced(df):
    partition_sizes = (
        df.select("*", spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
    )
    assert (
        partition_sizes.sum() == NUM_ROWS
        and partition_sizes.max() < 2 * NUM_ROWS / NUM_TASKS
    )


def test_aggregates_and_row_numbering_avoid_partition_skew(spark, skewed):
    aggregates = {"n": row_count()}
    assert_partitions_balanced(
        with_group_aggregates(skewed, aggregates, by=["key"], row_key="src_row")
    )
    assert_partitions_balanced(
        with_preceding_aggregates(skewed, aggregates, by=["key"], position="src_row")
    )
    assert_partitions_balanced(
        assign_row_numbers(skewed, "n", ScratchDirectory(spark), position="src_row")
    )


def test_assign_load_outcomes_avoids_skew_from_duplicate_trips(skewed):
    keyed_df = skewed.withColumns(
        dict.fromkeys(["ride_id", *DIMENSION_KEYS], col("key"))
    )
    assert_partitions_balanced(
        assign_load_outcomes(REJECTED_TRIPS.conform(keyed_df), CODE_KEYED)
    )


def test_time_dimension_lookup_uses_aqe_skew_join(spark, skewed):
    ts = expr("TIMESTAMP_NTZ '2025-01-01' + INTERVAL 1 SECOND * key")
    trips_df = skewed.select("src_row", ts.alias("started_at"), ts.alias("ended_at"))
    keys_df = skewed.select(ts, "key").distinct()
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        keyed_df = join_dimension_keys(trips_df, TIME_DIMENSION, keys_df)
        assert len(keyed_df.collect()) == NUM_ROWS
    assert get_physical_plan(keyed_df).count("(skew=true)") == 2


def test_load_is_correct_after_task_retries(spark, warehouse, awkward_dir):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    trips_df = read_table(spark, awkward_dir, STAGING).repartition(2)
    loader = Loader(warehouse)
    entry = loader.load_trips(trips_df.mapInArrow(fail_first_attempt, trips_df.schema))

    fact_df = loader.star().fact
    assert (entry.staged_rows, entry.new_facts) == (trips_df.count(), fact_df.count())
    assert_matches_sql(
        fact_df.drop("trip_key"), get_specification_sql(load_fact_trips), awkward_dir
    )


def test_batches_too_large_to_broadcast_match_sql_spec(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("spokehouse.plans.facts._FEW_TRIPS", 0)
    query = QUERIES["batch_load_with_restart"]
    assert_matches_sql(
        query(spark, awkward_dir), get_specification_sql(query), awkward_dir
    )


def test_lookup_broadcasts_hot_keys_and_preserves_remaining_keys(spark, monkeypatch):
    monkeypatch.setattr(lookups, "HOT_KEYS", 1)
    df = spark.range(9_000).selectExpr("if(id < 6000, id % 2, id) AS key")
    joined_df = lookups.build_aggregate_lookup(
        df, ["key"], ScratchDirectory(spark)
    ).join(df)
    assert "LeftAnti" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df.groupBy("uses").count()) == [
        (1, 3_000),
        (3_000, 6_000),
    ]


def test_incremental_load_avoids_scanning_old_times_and_shuffling_old_rides(
    spark, city_dir, tmp_path, monkeypatch
):
    loader = Loader(Warehouse.temporary(spark))
    initial_load = loader.load_trips(read_table(spark, city_dir, STAGING))
    existing_ride_id = loader.star().fact.where("ride_id IS NOT NULL").first().ride_id
    next_year_trips = [
        *map(trip, range(9_000, 9_009)),
        trip(9_009, ride_id=existing_ride_id),
    ]

    monkeypatch.setattr("spokehouse.plans.facts._FEW_TRIPS", 0)
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), counted_work(spark, tmp_path) as metrics:
        assert (
            loader.load_trips(make_staging_df(spark, *next_year_trips)).new_facts == 9
        )

    dimension_row_budget = 10 * initial_load.new_stations
    assert (
        initial_load.new_facts
        < metrics["read"]
        < initial_load.staged_rows + dimension_row_budget
    )
    assert metrics["shuffled"] < initial_load.new_facts / 2


def generate_trips(spark, count, **overrides):
    """Generate trips starting ten seconds apart; ``overrides`` are SQL expressions over ``id``."""
    column_exprs = {
        "src_row": "id",
        "ride_id": "string(id)",
        "started_at": "started_at + INTERVAL 10 SECONDS * id",
        "ended_at": "started_at + INTERVAL 10 SECONDS * id + INTERVAL 5 SECONDS",
        **overrides,
    }
    base_df = spark.range(count, numPartitions=2).crossJoin(
        broadcast(make_staging_df(spark, trip(0)))
    )
    return STAGING.conform(
        base_df.withColumns({name: expr(sql) for name, sql in column_exprs.items()})
    )


def test_ride_keyed_load_excludes_ride_ids_from_most_shuffles(
    spark, warehouse, tmp_path
):
    num_rides = 10_000
    num_duplicates = 1_100
    id_length = 1_024
    # Make the IDs long enough to dominate the shuffle size.
    hash_exprs = ", ".join(
        f"sha2(concat(id % {num_rides}, '-{part}'), 512)" for part in range(8)
    )
    trips_df = generate_trips(
        spark, num_rides + num_duplicates, ride_id=f"concat({hash_exprs})"
    )
    loader = Loader(warehouse, RIDE_KEYED)

    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), counted_work(
        spark, tmp_path
    ) as metrics:
        loader.load_trips(trips_df)

    assert (
        0 < metrics["shuffled_bytes"] < 3.5 * (num_rides + num_duplicates) * id_length
    )
    star = loader.star()
    ride_columns = ("ride_id", "started_at", "ended_at")
    rejected_df = star.describe(
        warehouse.read(REJECTED_TRIPS), "start_time", "end_time"
    )
    expected = collect_sorted_rows(trips_df.select("src_row", *ride_columns))
    assert (
        collect_sorted_rows(star.trips().selectExpr("trip_key - 1", *ride_columns))
        == expected[:num_rides]
    )
    assert (
        collect_sorted_rows(rejected_df.select("src_row", *ride_columns))
        == expected[num_rides:]
    )


def test_late_arriving_trips_do_not_shuffle_existing_time_rows(
    spark, warehouse, tmp_path
):
    history_df = generate_trips(spark, NUM_ROWS)
    late_df = history_df.where("src_row % 1000 = 0").withColumn(
        "ride_id", expr("ride_id || '-late'")
    )
    loader = Loader(warehouse, RIDE_KEYED)
    loader.load_trips(history_df)

    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), counted_work(
        spark, tmp_path
    ) as metrics:
        entry = loader.load_trips(late_df)

    assert (entry.new_times, entry.new_facts) == (0, NUM_ROWS / 1000)
    assert 0 < metrics["shuffled"] < NUM_ROWS / 10
    loaded_df = loader.star().trips().select("ride_id", "started_at", "ended_at")
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(
        history_df.union(late_df).select(*loaded_df.columns)
    )


def test_pending_trip_loads_when_outside_batch_time_range(spark, warehouse):
    loader = Loader(warehouse, ALL_VERSIONS)
    loader.load_trips(
        make_staging_df(spark, trip(1, start_station_id="C", start_station_name=None))
    )
    assert (
        loader.load_trips(
            make_staging_df(spark, trip(100, start_station_id="C"))
        ).new_facts
        == 2
    )


def test_lineage_lookup_shuffles_only_restored_facts(spark, warehouse, tmp_path):
    march_df = generate_trips(
        spark, 2_000, src_row="id + 10", batch_date="DATE '2025-03-01'"
    )
    loader = Loader(warehouse, RIDE_KEYED)
    loader.run_batches(make_staging_df(spark, trip(1, ride_id="7")).union(march_df))
    assert loader.withdraw(FEBRUARY) == (1, 1)

    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, no_broadcast_conf), counted_work(spark, tmp_path) as metrics:
        lineage = collect_sorted_rows(
            read_facts_with_lineage(warehouse).select("load_no", "origin")
        )

    assert lineage == [(2, 2)] * 1_999 + [(3, 2)]
    assert metrics["shuffled"] < 10


def test_sorted_rows_are_numbered_without_a_second_shuffle(spark, skewed, tmp_path):
    sort_columns = ["key", "src_row"]
    with counted_work(spark, tmp_path) as metrics:
        numbered_df = assign_sorted_row_numbers(
            skewed, "n", ScratchDirectory(spark), order=sort_columns, after=-1
        )
        row_numbers = [
            n for *_, n in sorted(numbered_df.select(*sort_columns, "n").collect())
        ]
    assert row_numbers == list(range(NUM_ROWS))
    assert metrics["shuffled"] < 1.1 * NUM_ROWS


def test_staging_rows_read_is_independent_of_batch_count(spark, city_dir, tmp_path):
    def count_rows_read(num_batches):
        batch_date = expr(f"date_add(DATE '2025-01-01', int(src_row % {num_batches}))")
        trips_df = read_table(spark, city_dir, STAGING).withColumn(
            "batch_date", batch_date
        )
        with counted_work(spark, tmp_path) as metrics:
            warehouse = Warehouse.temporary(spark)
            process_pending_batches(
                warehouse, trips_df, "counts", lambda batch, _: batch.trips.count()
            )
        return metrics["read"]

    assert count_rows_read(20) == count_rows_read(4) > 0


def test_write_metrics_are_recomputed_on_timeout(spark):
    pending_metrics = WriteMetrics(spark.range(5), total=F.sum("id"))
    assert (
        pending_metrics.result(lambda: spark.range(5), patience_seconds=0).total == 10
    )


def test_reports_prune_unused_columns(spark, city_dir):
    plan = get_physical_plan(QUERIES["peak_hours_by_station"](spark, city_dir))
    assert "TakeOrderedAndProject" in plan
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "start_time_key:bigint,start_station_key:bigint",
        "station_key:bigint,station_name:string",
        "time_key:bigint,clock_hour:int",
    ]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("ride_spot_check", "In(ride_id"),
        ("station_by_surrogate", "EqualTo(station_key,1726)"),
    ],
)
def test_lookup_predicates_are_pushed_down(spark, city_dir, name, pushed):
    assert pushed in get_physical_plan(QUERIES[name](spark, city_dir))
