"""Check that streaming matches batch results regardless of micro-batching, order and restarts."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from spokehouse import Star
from spokehouse.plans.designs import ALL_VERSIONS
from spokehouse.plans.extract import REJECTED_LINES, STAGED_TRIPS
from spokehouse.plans.facts import get_pending_trips
from spokehouse.plans.loader import Loader
from spokehouse.quality.integrity import find_unique_key_violations
from spokehouse.schema import FACT, STAGING, STATION, TRIP_TIMES
from spokehouse.sources.folder import read_table, table_path
from spokehouse.specification import get_specification_sql
from spokehouse.streaming import live, loads, queries
from spokehouse.streaming.feeds import read_trip_stream, replay_in_order
from tests.builders import (
    make_arrow_table,
    make_csv_lines,
    reopen_warehouse,
    stopping_at,
    trip,
)
from tests.compare import assert_matches_sql, collect_sorted_rows


def deliver(input_dir: Path, trips) -> None:
    pq.write_table(
        make_arrow_table(STAGING, trips),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


def run_interrupted_stream(warehouse, data_dir, input_dir, start_query, fail_at):
    """Stream the trips in random order as three micro-batches, failing and retrying the second."""
    trips = pq.read_table(table_path(data_dir, STAGING)).to_pylist()
    Random(0).shuffle(trips)
    stream_df = read_trip_stream(warehouse.spark, str(input_dir))
    for batch_index in range(3):
        deliver(input_dir, trips[batch_index::3])
        if batch_index == 1:
            with stopping_at(fail_at, written=True):
                start_query(stream_df, warehouse).awaitTermination()
            warehouse = reopen_warehouse(warehouse)
        start_query(stream_df, warehouse).awaitTermination()
    return warehouse


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        (live.HourlyDemand, queries.stream_station_hourly_demand),
        (live.RiderDemand, queries.stream_sliding_rider_demand),
        (live.StationDepartureSessions, queries.stream_station_rushes),
        (live.StationBalance, queries.stream_station_balance),
    ],
)
def test_live_table_matches_batch_result(
    spark, warehouse, data_dir, tmp_path, kind, query
):
    extra_args = (
        [read_table(spark, data_dir, STATION)] if kind is live.HourlyDemand else []
    )

    def start_query(stream_df, target_warehouse):
        return kind(target_warehouse, *extra_args).start(stream_df)

    warehouse = run_interrupted_stream(
        warehouse, data_dir, tmp_path, start_query, f"{kind.table.name}_changes"
    )
    assert_matches_sql(
        kind(warehouse, *extra_args).read(), get_specification_sql(query), data_dir
    )


def test_streaming_star_load_matches_batch_result(
    warehouse, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(loads, "COMPACT_AFTER", 2)
    warehouse = run_interrupted_stream(
        warehouse, awkward_dir, tmp_path, loads.load_star, FACT.name
    )
    assert warehouse.loads(FACT) == [2, 3]
    star = Star.read(warehouse.read)
    columns = (
        "ride_id",
        *TRIP_TIMES,
        "rider_type",
        "bike_type",
        "start_code",
        "end_code",
    )
    sql = get_specification_sql(queries.stream_star_load)
    assert_matches_sql(star.trips().select(*columns), sql, awkward_dir)
    tables_with_duplicates = {
        row.table_name for row in find_unique_key_violations(star).collect()
    }
    assert tables_with_duplicates <= {FACT.name, STATION.name}
    assert (
        star.station.count() == star.station.select("station_code").distinct().count()
    )


def test_trip_stays_pending_until_station_attributes_arrive(spark, warehouse, tmp_path):
    trips = [trip(1, end_station_id="C", end_lat=None), trip(2, start_station_id="C")]
    query = loads.load_star(
        read_trip_stream(spark, str(tmp_path)), warehouse, every="1 second"
    )
    try:
        for new_trip, expected_loaded, expected_pending in zip(trips, (0, 2), (1, 0)):
            deliver(tmp_path, [new_trip])
            query.processAllAvailable()
            assert warehouse.read(FACT).count() == expected_loaded
            assert (
                get_pending_trips(warehouse, ALL_VERSIONS).count() == expected_pending
            )
    finally:
        query.stop()


def test_rides_are_deduplicated_across_micro_batches_and_restarts(
    spark, warehouse, awkward_dir, monkeypatch
):
    monkeypatch.setattr(loads, "COMPACT_AFTER", 3)
    for stream_df in replay_in_order(read_table(spark, awkward_dir, STAGING), pieces=4):
        with stopping_at(loads.DEDUPLICATED_RIDES.name, written=True):
            loads.deduplicate_ride_stream(stream_df, warehouse).awaitTermination()
        loads.deduplicate_ride_stream(stream_df, warehouse).awaitTermination()
    sql = get_specification_sql(queries.stream_ride_dedup)
    assert_matches_sql(warehouse.read(loads.DEDUPLICATED_RIDES), sql, awkward_dir)
    assert warehouse.loads(loads.DEDUPLICATED_RIDES) == [3, 4]


def test_ingested_files_are_staged_exactly_once_and_can_be_loaded(warehouse, tmp_path):
    for i, fail_at in enumerate([STAGED_TRIPS.name, "load_ledger"]):
        # The second data line is intentionally truncated.
        (tmp_path / f"{9 - i}.csv").write_text(
            "\n".join([*make_csv_lines(trip(i)), "R9,cut"])
        )
        with stopping_at(fail_at, written=True):
            loads.ingest_files(str(tmp_path), warehouse).awaitTermination()
        warehouse = reopen_warehouse(warehouse)
        loads.ingest_files(str(tmp_path), warehouse).awaitTermination()

    Loader(warehouse).finish()
    staged_df = warehouse.read(STAGED_TRIPS).select("file_name", "ride_id")
    assert collect_sorted_rows(staged_df) == [("8.csv", "R1"), ("9.csv", "R0")]
    assert warehouse.read(REJECTED_LINES).count() == warehouse.read(FACT).count() == 2


def test_ingested_files_are_staged_again_after_reset(warehouse, tmp_path):
    (tmp_path / "rides.csv").write_text("\n".join(make_csv_lines(trip(1), trip(2))))
    for _ in range(2):
        loads.ingest_files(str(tmp_path), warehouse).awaitTermination()
        assert warehouse.read(STAGED_TRIPS).count() == 2
        Loader(warehouse).reset()
        warehouse = reopen_warehouse(warehouse)
