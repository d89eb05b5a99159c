"""Tests for multi-batch loads, individual stages, failure recovery, replays and rejected input.

The input files and their defects are synthetic test data.
"""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from spokehouse import Warehouse
from spokehouse.operators.constraints import ConstraintViolation, enforce_constraints
from spokehouse.plans import designs, extract, facts, maintenance
from spokehouse.plans.batches import BatchChangedError
from spokehouse.plans.dimensions import extend_dimensions
from spokehouse.plans.loader import LEDGER, Loader
from spokehouse.schema import FACT, RIDER, STATION, TIME
from tests.builders import (
    FEBRUARY,
    MARCH,
    make_csv_lines,
    make_lines_df,
    reopen_warehouse,
    make_staging_df,
    stopping_at,
    trip,
)
from tests.compare import collect_sorted_rows

JANUARY_FILE = make_csv_lines(
    trip(1),
    trip(1),
    trip(1, ride_id="twin"),
    trip(2, end_station_id=None),
    trip(3, end_station_id="C", end_lat=None),
    trip(4, start_lat="north"),
    trip(5, member_casual="Member", ended_at=None),
)
FEBRUARY_FILE = make_csv_lines(
    trip(
        6,
        start_station_id="C",
        start_station_name="Cedar Pl",
        end_station_name="Renamed",
    ),
    trip(7, ride_id="twin"),
    trip(1, ride_id="triplet"),
)


def snapshot_tables(loader):
    return {
        table.name: collect_sorted_rows(loader.warehouse.read(table))
        for table in loader.tables
    }


def collect_column(warehouse, table, column):
    return [
        value for (value,) in collect_sorted_rows(warehouse.read(table).select(column))
    ]


@pytest.fixture(scope="module")
def january(spark):
    return make_lines_df(spark, {"january.csv": JANUARY_FILE})


@pytest.fixture(scope="module")
def undisturbed(spark, january):
    loader = Loader(Warehouse.temporary(spark))
    loader.run(january, FEBRUARY)
    return snapshot_tables(loader)


def test_every_line_is_loaded_or_rejected(undisturbed):
    assert [row[-1] for row in undisturbed["refused_lines"]] == ["bad_number"]
    assert [row[1] for row in undisturbed["stored_fact"]] == ["R1", "R5"]
    assert [(row[1], *row[-2:]) for row in undisturbed["refused_trips"]] == [
        ("R1", None, "repeated_ride"),
        ("twin", None, "repeated_keys"),
        ("R2", None, "no_code"),
        ("R3", "C", "unknown_station"),
    ]
    assert undisturbed["load_ledger"] == [
        (1, "code_keyed", "files", FEBRUARY, 6, 1, 1, 8, 2, 2, 2)
    ]


@pytest.mark.parametrize(
    ("table", "after"),
    [
        ("extracted_files", 0),
        ("stored_time", 0),
        ("stored_fact", 0),
        ("load_ledger", 2),
    ],
)
def test_resumed_load_matches_uninterrupted_load(
    warehouse, january, undisturbed, table, after
):
    with stopping_at(table, after=after):
        Loader(warehouse).run(january, FEBRUARY)
    restarted_loader = Loader(reopen_warehouse(warehouse))
    for _ in range(2):
        restarted_loader.run(january, FEBRUARY)
        assert snapshot_tables(restarted_loader) == undisturbed


def test_stages_run_separately_and_load_files_incrementally(
    spark, warehouse, undisturbed
):
    files = {"january.csv": JANUARY_FILE}
    Loader(warehouse).extract(make_lines_df(spark, files), FEBRUARY)
    Loader(warehouse).extract(
        make_lines_df(spark, {**files, "february.csv": FEBRUARY_FILE}), MARCH
    )
    Loader(warehouse).load()
    assert collect_column(warehouse, FACT, "ride_id") == []
    Loader(warehouse).transform()
    Loader(warehouse).load()

    for table in (FACT, TIME, STATION):
        assert (
            collect_sorted_rows(warehouse.read(table, load=1))
            == undisturbed[table.name]
        )
    assert collect_sorted_rows(warehouse.read(STATION, load=2)) == [
        (3, "C", "Cedar Pl", -41.6, 44.3)
    ]
    assert [row[1] for row in collect_sorted_rows(warehouse.read(FACT))] == [
        "R1",
        "R5",
        "R6",
    ]
    rejected_df = warehouse.read(facts.REJECTED_TRIPS, load=2).select(
        "ride_id", "outcome"
    )
    assert collect_sorted_rows(rejected_df) == [
        ("triplet", "repeated_keys"),
        ("twin", "repeated_ride"),
    ]
    assert collect_column(warehouse, LEDGER, "total_facts") == [2, 3]
    assert warehouse.loads(RIDER) == [1]


def test_compaction_preserves_rows_and_allows_subsequent_loads(spark, warehouse):
    loader = Loader(warehouse, designs.RIDE_KEYED)
    loader.run_batches(make_staging_df(spark, trip(1), trip(2, batch_date=MARCH)))
    before = snapshot_tables(loader)
    loader.compact()
    assert snapshot_tables(loader) == before and warehouse.loads(FACT) == [2]

    warehouse = reopen_warehouse(warehouse)
    Loader(warehouse).load_trips(make_staging_df(spark, trip(2), trip(3)))
    assert collect_column(warehouse, FACT, "trip_key") == [1, 2, 3]
    assert collect_column(warehouse, TIME, "time_key") == [1, 2, 3, 4, 5, 6]


def test_run_batches_recovers_from_failed_fact_write_and_is_idempotent(
    spark, warehouse
):
    trips = make_staging_df(
        spark, trip(1), trip(2, batch_date=MARCH), trip(1, src_row=3, batch_date=MARCH)
    )
    with stopping_at("stored_fact", after=1):
        Loader(warehouse).run_batches(trips)
    time_rows = collect_sorted_rows(warehouse.read(TIME))

    restarted_loader = Loader(reopen_warehouse(warehouse))
    restarted_loader.run_batches(trips)
    snapshot = snapshot_tables(restarted_loader)
    restarted_loader.run_batches(trips)

    assert (
        snapshot_tables(restarted_loader) == snapshot
        and snapshot[TIME.name] == time_rows
    )
    assert [row[3:] for row in snapshot[LEDGER.name]] == [
        (FEBRUARY, 1, 1, 1, 2, 2, 1, 1),
        (MARCH, 2, 0, 0, 2, 0, 1, 2),
    ]


def test_restaging_unfinished_batch_overwrites_only_its_own_rows(spark, warehouse):
    loader = Loader(warehouse)
    for trip_number, batch_date in enumerate([FEBRUARY, MARCH, MARCH]):
        loader.stage(
            make_staging_df(spark, trip(trip_number, batch_date=batch_date)), batch_date
        )
    assert collect_column(warehouse, extract.STAGED_TRIPS, "ride_id") == ["R0", "R2"]


def test_earlier_batch_can_be_corrected_until_later_batch_is_transformed(
    spark, warehouse
):
    loader = Loader(warehouse)
    loader.stage(make_staging_df(spark, trip(1)), FEBRUARY)
    loader.transform()
    loader.stage(make_staging_df(spark, trip(3)), MARCH)
    corrected_df = make_staging_df(spark, trip(2, src_row=1))
    loader.stage(corrected_df, FEBRUARY)
    loader.transform()

    with pytest.raises(BatchChangedError, match=str(FEBRUARY)):
        loader.stage(make_staging_df(spark, trip(1)), FEBRUARY)
    loader.stage(corrected_df, FEBRUARY)
    loader.load()
    assert collect_column(warehouse, extract.STAGED_TRIPS, "ride_id") == ["R2", "R3"]
    assert (
        collect_column(warehouse, FACT, "ride_id") == ["R2", "R3"]
        and warehouse.read(TIME).count() == 4
    )


def test_completed_batch_accepts_appended_rows(spark, warehouse):
    for trips in ([trip(1)], [trip(1), trip(2)], [trip(1), trip(2)], [trip(2)]):
        Loader(warehouse).run_batches(make_staging_df(spark, *trips))
    assert collect_column(warehouse, extract.STAGED_TRIPS, "ride_id") == ["R1", "R2"]
    assert collect_column(warehouse, LEDGER, "total_facts") == [1, 2]


def test_file_with_same_name_and_new_content_is_ingested(spark, warehouse):
    for trip_number in (1, 2, 1):
        lines_df = make_lines_df(
            spark, {"rides.csv": make_csv_lines(trip(trip_number))}
        )
        Loader(warehouse).extract(lines_df)
        extract.import_files_atomically(warehouse, lines_df)
    for table in (extract.STAGED_TRIPS, extract.IMPORTED_TRIPS):
        assert collect_column(warehouse, table, "ride_id") == ["R1", "R2"]


@pytest.mark.parametrize("step", [3, 2**61], ids=["dense line ids", "sparse line ids"])
def test_trip_keys_are_sequential_across_sources(spark, warehouse, step):
    maintenance.bootstrap_tables(
        warehouse, [FACT], lambda table: table.row(spark, trip_key=7, ride_id="R0")
    )
    loader = Loader(warehouse)
    loader.run(
        make_lines_df(spark, {"a.csv": make_csv_lines(trip(1), trip(1), trip(2))}, step)
    )
    loader.run_batches(make_staging_df(spark, trip(3, src_row=1)))
    fact_keys = collect_sorted_rows(warehouse.read(FACT).select("trip_key", "ride_id"))
    assert fact_keys == [(7, "R0"), (8, "R1"), (9, "R2"), (10, "R3")]


def test_load_trips_is_idempotent(spark, warehouse):
    loader = Loader(warehouse, designs.RIDE_KEYED)
    trips = make_staging_df(spark, trip(10), trip(20))
    first = loader.load_trips(trips)
    second = loader.load_trips(trips)
    assert (first.new_facts, first.new_times, second.new_facts, second.new_times) == (
        2,
        4,
        0,
        0,
    )
    assert collect_column(warehouse, FACT, "trip_key") == [1, 2]

    assert Loader(warehouse).design is designs.RIDE_KEYED
    with pytest.raises(ValueError, match="loaded as ride_keyed"):
        Loader(warehouse, designs.NAME_KEYED)
    loader.reset()
    assert not any(snapshot_tables(loader).values())


def test_direct_load_records_rejected_lines_and_category_validity_periods(
    spark, warehouse
):
    load_time = datetime(2025, 2, 1, 12)
    csv_lines = make_csv_lines(
        trip(1, start_lat="north"),
        trip(2, start_station_name="Birch Ave"),
        trip(1, ride_id="twin"),
        trip(3, end_station_name="Never a start"),
        trip(4, member_casual="Member", ended_at="soon"),
    )
    lines_df = make_lines_df(spark, {"january.csv": [*csv_lines, "cut,short"]})
    with stopping_at("load_ledger"):
        Loader(warehouse, designs.NAME_KEYED).load_files_directly(lines_df)
    loader = Loader(reopen_warehouse(warehouse), designs.NAME_KEYED)
    loader.load_files_directly(lines_df, load_time)
    loader.load_files_directly(lines_df)

    tables = snapshot_tables(loader)
    assert len(tables["stored_fact"]) == 2
    assert [row[2:] for row in tables["refused_lines"]] == [
        (csv_lines[3], "repeated_keys"),
        (csv_lines[4], "unknown_station"),
        (csv_lines[5], "no_member"),
        ("cut,short", "malformed"),
    ]
    assert tables["stored_rider"] == [
        (1, "member", load_time, datetime(9999, 12, 31)),
        (2, "Member", load_time, datetime(9999, 12, 31)),
    ]


def test_facts_are_not_written_if_a_dimension_was_not_extended(spark, warehouse):
    trips = make_staging_df(spark, trip(1))
    extend_dimensions(
        warehouse, designs.CODE_KEYED, trips, 1, only=["station", "rider", "bike"]
    )
    with pytest.raises(ConstraintViolation, match="keys not null"):
        facts.load_facts(warehouse, designs.CODE_KEYED, trips, 1)
    assert not warehouse.loads(FACT)


def test_strict_load_fails_until_file_is_corrected(spark, warehouse):
    loader = Loader(warehouse, designs.STRICT)
    invalid_trips_by_error = {
        "text length in station": trip(
            2, end_station_id="C", end_station_name="n" * 101
        ),
        "repeated_ride": trip(3, ride_id="R1"),
    }
    for expected_error, invalid_trip in invalid_trips_by_error.items():
        with pytest.raises(ConstraintViolation, match=expected_error):
            loader.run(
                make_lines_df(spark, {"a.csv": make_csv_lines(trip(1), invalid_trip)})
            )
        loader.discard_unfinished()
        assert not any(snapshot_tables(loader).values())

    loader.run(make_lines_df(spark, {"a.csv": make_csv_lines(trip(1), trip(1))}))
    assert collect_column(warehouse, FACT, "ride_id") == ["R1"]
    assert collect_column(warehouse, TIME, "time_key") == [1, 2]
    with pytest.raises(ConstraintViolation, match="repeated_keys"):
        loader.load_trips(make_staging_df(spark, trip(1, ride_id="twin")))


def test_interrupted_extract_can_be_retried_after_staging_another_source(
    spark, warehouse
):
    lines_df = make_lines_df(spark, {"a.csv": make_csv_lines(trip(1))})
    with stopping_at("load_ledger"):
        Loader(warehouse).extract(lines_df, MARCH)
    loader = Loader(warehouse)
    loader.stage(make_staging_df(spark, trip(20)), MARCH)
    loader.extract(lines_df, MARCH)
    assert collect_column(warehouse, extract.STAGED_TRIPS, "ride_id") == ["R1", "R20"]


def test_detects_foreign_key_and_unique_constraint_violations(spark, warehouse):
    loader = Loader(warehouse)
    loader.load_trips(make_staging_df(spark, trip(1)))
    fact_df = loader.star().fact.withColumn("end_station_key", lit(99))
    with pytest.raises(ConstraintViolation) as exc_info:
        enforce_constraints(
            facts.find_constraint_violations(
                fact_df.union(fact_df), loader.design, warehouse
            )
        )
    assert sorted(name[:22] for name in exc_info.value.counts) == [
        "foreign key to station",
        "unique (ride_id)",
        "unique (start_time_key",
        "unique (trip_key)",
    ]


@pytest.mark.parametrize("step", [1, 2**60], ids=["dense line ids", "sparse line ids"])
def test_staged_rows_are_ordered_by_load_file_name_and_line(spark, warehouse, step):
    files = {
        "b.csv": make_csv_lines(trip(3), trip(4)),
        "a.csv": make_csv_lines(trip(1), trip(2)),
    }
    extract.stage_files(warehouse, make_lines_df(spark, files, step), 1)
    extract.stage_files(
        warehouse, make_lines_df(spark, {"0.csv": make_csv_lines(trip(5))}), 2
    )
    staged_rows = collect_sorted_rows(
        warehouse.read(extract.STAGED_TRIPS).select("src_row", "ride_id")
    )
    assert [ride_id for _, ride_id in staged_rows] == ["R1", "R2", "R3", "R4", "R5"]


def test_atomic_import_rejects_invalid_files_records_results_and_is_idempotent(
    spark, warehouse
):
    files = {
        "good.csv": make_csv_lines(trip(8, start_lat=44311232)),
        "bad.csv": JANUARY_FILE,
    }
    with stopping_at(extract.FILE_IMPORT_RESULTS.name):
        extract.import_files_atomically(warehouse, make_lines_df(spark, files))
    warehouse = reopen_warehouse(warehouse)
    assert extract.import_files_atomically(warehouse, make_lines_df(spark, files)) == 1
    results_df = warehouse.read(extract.FILE_IMPORT_RESULTS).drop(
        "first_bad_line", "digest"
    )
    assert collect_sorted_rows(results_df) == [
        ("bad.csv", False, 1, "bad_number"),
        ("good.csv", True, 0, None),
    ]

    corrected_files = {**files, "bad.csv": make_csv_lines(trip(9))}
    assert (
        extract.import_files_atomically(
            warehouse, make_lines_df(spark, corrected_files)
        )
        == 1
    )
    assert collect_column(warehouse, extract.IMPORTED_TRIPS, "start_lat") == [
        44.3,
        44.311232,
    ]
