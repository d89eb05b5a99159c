"""Tests that incremental and maintenance jobs are idempotent and recover from interruptions."""

from functools import partial

import pytest

from spokehouse import Star
from spokehouse.plans import corrections, history, maintenance, queries
from spokehouse.plans.batches import BatchChangedError
from spokehouse.plans.designs import NAME_KEYED
from spokehouse.plans.extract import IMPORTED_TRIPS
from spokehouse.plans.loader import Loader
from spokehouse.schema import RIDER, STAGING, STAR_TABLES, TIME
from spokehouse.sources.folder import read_table
from spokehouse.specification import get_specification_sql
from tests.builders import (
    FEBRUARY,
    MARCH,
    reopen_warehouse,
    make_staging_df,
    stopping_at,
    trip,
)
from tests.compare import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def adopted(spark, warehouse, awkward_dir):
    maintenance.bootstrap_tables(
        warehouse, STAR_TABLES.values(), partial(read_table, spark, awkward_dir)
    )
    return warehouse


def collect_denormalized_trips(warehouse):
    columns = (
        "started_at",
        "ended_at",
        "rider_type",
        "bike_type",
        "start_code",
        "end_code",
    )
    return collect_sorted_rows(
        Star.read(warehouse.read).trips(how="left").select("trip_key", *columns)
    )


@pytest.mark.parametrize(
    ("job", "stop", "query"),
    [
        (
            corrections.upsert_rides,
            "current_rides_batches",
            queries.upsert_corrected_rides,
        ),
        (
            corrections.refresh_arrivals,
            "daily_arrivals_changes",
            queries.refresh_daily_arrivals,
        ),
        (history.track_stations, "station_versions_batches", queries.station_history),
    ],
    ids=["rides", "arrivals", "stations"],
)
def test_batch_is_applied_exactly_once_after_failure_and_replay(
    warehouse, awkward_dir, job, stop, query
):
    trips = read_table(warehouse.spark, awkward_dir, STAGING)
    with stopping_at(stop, after=1):
        job(warehouse, trips)
    warehouse = reopen_warehouse(warehouse)
    job(warehouse, trips)
    result = job(warehouse, trips).read()
    select_exprs = (
        f"string({c}) AS {c}" if c.startswith("valid_") else c for c in result.columns
    )
    assert_matches_sql(
        result.selectExpr(*select_exprs), get_specification_sql(query), awkward_dir
    )


def test_upsert_merges_late_rows_and_rejects_changes_to_completed_batch(
    spark, warehouse
):
    full_batch = [trip(1), trip(2), trip(1, src_row=3)]
    for trips in (full_batch[:1], full_batch, full_batch):
        rides = corrections.upsert_rides(warehouse, make_staging_df(spark, *trips))
    with pytest.raises(BatchChangedError):
        corrections.upsert_rides(warehouse, make_staging_df(spark, trip(9, src_row=1)))
    assert collect_sorted_rows(rides.read().select("ride_id", "deliveries")) == [
        ("R1", 2),
        ("R2", 1),
    ]


def test_upsert_quarantines_rows_with_null_ride_id(spark, warehouse):
    corrections.upsert_rides(
        warehouse, make_staging_df(spark, trip(1), trip(2, ride_id=None))
    )
    assert collect_sorted_rows(
        warehouse.read(corrections.UNIDENTIFIED_TRIPS).select("src_row")
    ) == [(2,)]


def test_track_categories_preserves_valid_from_on_replay_and_rejects_older_batch(
    spark, warehouse
):
    march_df = make_staging_df(spark, trip(1, batch_date=MARCH))
    for _ in range(2):
        history.track_categories(warehouse, march_df)
    bikes = warehouse.read(NAME_KEYED.tables["bike"]).collect()
    assert [bike.valid_from.date() for bike in bikes] == [MARCH]
    with pytest.raises(ValueError, match=f"after {FEBRUARY}"):
        history.track_categories(warehouse, make_staging_df(spark, trip(2)))


def test_coordinates_are_rescaled_once(spark, warehouse):
    warehouse.append(
        IMPORTED_TRIPS, make_staging_df(spark, trip(1, start_lat=44311232.0))
    )
    with stopping_at("table_revisions"):
        maintenance.rescale_flat_table(warehouse)
    for _ in range(2):
        maintenance.rescale_flat_table(warehouse)
    assert warehouse.read(IMPORTED_TRIPS).first().start_lat == 44.311232


def test_deduplicate_members_preserves_denormalized_trips(adopted):
    before = collect_denormalized_trips(adopted)
    with stopping_at("table_revisions", after=2):
        maintenance.deduplicate_members(adopted)
    warehouse = reopen_warehouse(adopted)
    assert collect_denormalized_trips(warehouse) == before

    repointed_facts = collect_sorted_rows(warehouse.read(maintenance.REPOINTED_FACTS))
    maintenance.deduplicate_members(warehouse)
    assert collect_denormalized_trips(warehouse) == before
    assert (
        collect_sorted_rows(warehouse.read(maintenance.REPOINTED_FACTS))
        == repointed_facts
    )
    for table, natural_key in ((TIME, "ts"), (RIDER, "rider_type")):
        values = collect_sorted_rows(warehouse.read(table).select(natural_key))
        assert len(values) == len(set(values))


def test_purge_removes_unreferenced_members_and_preserves_denormalized_trips(adopted):
    before = collect_denormalized_trips(adopted)
    initial_time_count = adopted.read(TIME).count()
    purged_time_count = (
        maintenance.purge_members(adopted).filter("dimension = 'time'").count()
    )
    assert 0 < purged_time_count == initial_time_count - adopted.read(TIME).count()
    assert collect_denormalized_trips(adopted) == before
    assert maintenance.purge_members(adopted).isEmpty()


def test_purged_surrogate_keys_are_not_reused(spark, warehouse):
    loader = Loader(warehouse)
    loader.load_trips(make_staging_df(spark, trip(1), trip(2, end_station_id=None)))
    assert collect_sorted_rows(maintenance.purge_members(warehouse)) == [
        ("time", 2),
        ("time", 4),
    ]
    loader.load_trips(make_staging_df(spark, trip(3)))
    assert [row[0] for row in collect_sorted_rows(warehouse.read(TIME))] == [1, 3, 5, 6]
    loader.reset()
    assert not warehouse.exists(maintenance.PURGED_MEMBERS)
