"""Consolidate trips from all sources into a single star schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from spokehouse.operators.constraints import enforce_constraints, find_duplicate_keys
from spokehouse.plans import maintenance
from spokehouse.plans.designs import RIDE_KEYED
from spokehouse.plans.loader import Loader
from spokehouse.schema import (
    FACT,
    FLAT_TRIPS,
    STAGING,
    STAR_TABLES,
    TRIP_CSV,
    TableSpec,
)
from spokehouse.scratch import ScratchDirectory
from spokehouse.sources.warehouse import BASE_LOAD, Warehouse


def consolidate_sources(
    warehouse: Warehouse, read_source: Callable[[TableSpec], DataFrame]
) -> Loader:
    """Bootstrap from the source's star schema, then load its flat table, staging table and files.

    Each ride is loaded once, from the first source in which both its stations are known. The ledger
    records each load's input rows and inserted facts. Completed loads are skipped, so a rerun adds
    nothing and does not retry rejected rows. Duplicates in the bootstrapped tables are left as is.
    """
    maintenance.bootstrap_tables(warehouse, STAR_TABLES.values(), read_source)
    loader = Loader(warehouse, RIDE_KEYED)
    for table in (FLAT_TRIPS, STAGING):
        loader.load_table(read_source(table), table.name)
    loader.run(read_source(TRIP_CSV))

    facts = warehouse.read(FACT, with_load_no=True)
    new_facts = facts.filter(f"load_no > {BASE_LOAD}")
    with ScratchDirectory(warehouse.spark) as scratch:
        # Materialize the duplicates so Spark knows they are small and avoids shuffling the facts.
        keys = ("trip_key", "ride_id")
        duplicates = {
            key: scratch.materialize(find_duplicate_keys(facts, [key])) for key in keys
        }
        enforce_constraints(
            {
                f"unique ({key})": new_facts.join(duplicates[key], key, "left_semi")
                for key in keys
            }
        )
    return loader
