"""Test consolidating the flat table, staging table and CSV files into one star schema."""

from functools import partial

from spokehouse.plans.consolidation import consolidate_sources
from spokehouse.plans.loader import LEDGER
from spokehouse.sources.folder import read_table
from tests.builders import (
    make_csv_lines,
    make_line_records,
    reopen_warehouse,
    stopping_at,
    trip,
    write_tables,
)
from tests.compare import collect_sorted_rows


def test_restart_adds_no_duplicates_and_rerun_skips_completed_loads(
    spark, warehouse, tmp_path
):
    early_arriving_trip = trip(9, start_station_id="C", start_station_name=None)
    source_dir = write_tables(
        tmp_path,
        flat_trips=[trip(2), early_arriving_trip, trip(1)],
        stg_trips=[trip(2), trip(3, start_station_id="C")],
        trip_csv=make_line_records({"rides.csv": make_csv_lines(trip(4), trip(3))}),
    )
    read_source = partial(read_table, spark, source_dir)

    with stopping_at("load_ledger", after=1):
        consolidate_sources(warehouse, read_source)
    warehouse = reopen_warehouse(warehouse)

    for _ in range(2):
        fact_df = consolidate_sources(warehouse, read_source).star().fact
        assert collect_sorted_rows(fact_df.select("trip_key", "ride_id")) == [
            (n, f"R{n}") for n in (1, 2, 3, 4)
        ]
        ledger_df = warehouse.read(LEDGER).select(
            "load_no", "source", "staged_rows", "new_facts"
        )
        assert collect_sorted_rows(ledger_df) == [
            (1, "flat_trips", 3, 2),
            (2, "stg_trips", 2, 1),
            (3, "files", 2, 1),
        ]
