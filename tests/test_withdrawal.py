"""Tests for rolling back a loaded batch."""

import pytest

from spokehouse.plans.designs import RIDE_KEYED
from spokehouse.plans.extract import STAGED_TRIPS
from spokehouse.plans.facts import REJECTED_TRIPS
from spokehouse.plans.loader import LEDGER, BatchRollbackError, Loader
from tests.builders import (
    APRIL,
    FEBRUARY,
    MARCH,
    reopen_warehouse,
    make_staging_df,
    stopping_at,
    trip,
)
from tests.compare import collect_sorted_rows


def facts(loader):
    return collect_sorted_rows(
        loader.traced_facts().select("trip_key", "ride_id", "batch_date", "restored")
    )


def test_interrupted_rollback_resumes_and_restored_rides_can_be_rolled_back(
    spark, warehouse
):
    loader = Loader(warehouse, RIDE_KEYED)
    duplicate_trips = [trip(2, batch_date=month) for month in (MARCH, APRIL)]
    loader.run_batches(
        make_staging_df(
            spark, trip(1), trip(2), trip(3, batch_date=MARCH), *duplicate_trips
        )
    )
    original_time_rows = collect_sorted_rows(loader.star().time)

    with stopping_at("stored_fact", written=True):
        loader.withdraw(FEBRUARY)
    loader = Loader(reopen_warehouse(warehouse))
    loader.discard_unfinished()
    loader.finish()

    assert facts(loader) == [(3, "R3", MARCH, False), (4, "R2", MARCH, True)]
    assert loader.withdraw(FEBRUARY) == (0, 0)
    assert loader.withdraw(MARCH) == (2, 1)
    assert facts(loader) == [(5, "R2", APRIL, True)]
    assert collect_sorted_rows(
        loader.warehouse.read(STAGED_TRIPS).select("batch_date")
    ) == [(APRIL,)]
    assert loader.warehouse.read(REJECTED_TRIPS).isEmpty()
    assert max(loader.warehouse.read(LEDGER).collect()).total_facts == 1
    assert collect_sorted_rows(loader.star().time) == original_time_rows


def test_reloaded_batch_gets_new_keys_and_compaction_prevents_rollback(
    spark, warehouse
):
    loader = Loader(warehouse, RIDE_KEYED)
    loader.run_batches(make_staging_df(spark, trip(1), trip(2, batch_date=MARCH)))
    assert loader.withdraw(MARCH) == (1, 0)
    loader.run_batches(
        make_staging_df(spark, trip(2, batch_date=MARCH, member_casual="casual"))
    )

    loader.compact()
    for month in (FEBRUARY, MARCH):
        with pytest.raises(BatchRollbackError, match="compacted"):
            loader.withdraw(month)
    assert collect_sorted_rows(loader.star().fact.select("trip_key", "ride_id")) == [
        (1, "R1"),
        (3, "R2"),
    ]


def test_rollback_requires_ride_keyed_design(warehouse):
    with pytest.raises(BatchRollbackError, match="code_keyed"):
        Loader(warehouse).withdraw(MARCH)
