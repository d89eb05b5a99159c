"""Roll back loads from a star schema that has one fact per ride.

Duplicates of a ride from other loads are kept in ``refused_trips`` with their six foreign keys, so
the ride can be restored without reading staging or repeating dimension lookups. The planned changes
are persisted first, so applying them can be safely retried after a failure.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from spokehouse.operators.constraints import enforce_constraints
from spokehouse.operators.dedup import first_per_key
from spokehouse.operators.numbering import assign_row_numbers
from spokehouse.plans.designs import UNIQUE_RIDE_ID, StarDesign
from spokehouse.plans.facts import (
    REJECTED_TRIPS,
    WITHDRAWN_FACTS,
    get_max_trip_key,
    find_constraint_violations,
)
from spokehouse.schema import FACT
from spokehouse.scratch import ScratchDirectory
from spokehouse.sources.warehouse import Warehouse

RESTORED_FACTS = replace(FACT, name="restored_facts").plus(
    origin="bigint", src_row="bigint"
)


class RollbackResult(NamedTuple):
    """Number of facts removed, and how many of those rides were restored from another load."""

    removed: int = 0
    restored: int = 0


def read_facts_with_lineage(warehouse: Warehouse) -> DataFrame:
    """Read facts with the load that wrote them (``load_no``) and their source load (``origin``).

    The two differ only for loads that restored facts, so all other loads skip the join.
    """
    facts = warehouse.read(FACT, with_load_no=True)
    restored = warehouse.read(RESTORED_FACTS, with_load_no=True)
    is_restore_load = col("load_no").isin(warehouse.loads(RESTORED_FACTS))
    with_origin = facts.filter(is_restore_load).join(
        restored.select("ride_id", "load_no", "origin"), ["ride_id", "load_no"], "left"
    )
    facts = with_origin.unionByName(
        facts.filter(~is_restore_load), allowMissingColumns=True
    )
    return facts.withColumn("origin", coalesce("origin", "load_no"))


def prepare(
    warehouse: Warehouse,
    design: StarDesign,
    rollback_loads: Collection[int],
    batch_dates: DataFrame,
    load_no: int,
) -> None:
    """Record the facts of ``rollback_loads`` and their replacement rows under ``load_no``.

    A ride's replacement is its earliest row from another load, ordered by that load's date in
    ``batch_dates`` and then by arrival order. Each replacement gets a new ``trip_key``.
    """
    is_rolled_back = col("origin").isin(list(rollback_loads))
    removed = (
        read_facts_with_lineage(warehouse)
        .filter(is_rolled_back)
        .withColumnRenamed("load_no", "written_by")
    )
    warehouse.write(WITHDRAWN_FACTS, removed, load_no)

    rejected_trips = warehouse.read(REJECTED_TRIPS, with_load_no=True)
    candidates = (
        rejected_trips.filter(col("outcome") == UNIQUE_RIDE_ID.outcome)
        .join(warehouse.read(WITHDRAWN_FACTS, load=load_no), "ride_id", "left_semi")
        .join(batch_dates, "load_no")
        .withColumnRenamed("load_no", "origin")
        .filter(~is_rolled_back)
    )
    replacements = first_per_key(
        candidates, ["ride_id"], ["batch_date", "origin", "src_row"]
    )
    max_trip_key = get_max_trip_key(warehouse, design, load_no)
    with ScratchDirectory(warehouse.spark) as scratch:
        restored = assign_row_numbers(
            replacements,
            "trip_key",
            scratch,
            sections=["origin"],
            position="src_row",
            after=max_trip_key,
        )
        restored = scratch.materialize(restored)
        enforce_constraints(find_constraint_violations(restored, design, warehouse))
        warehouse.write(RESTORED_FACTS, restored, load_no)


def apply_rollback(warehouse: Warehouse, load_no: int) -> None:
    """Apply the rollback recorded under ``load_no``. Only loads that lose facts are rewritten."""
    removed = warehouse.read(WITHDRAWN_FACTS, load=load_no)
    restored = warehouse.read(RESTORED_FACTS, load=load_no)
    with ScratchDirectory(warehouse.spark) as scratch:
        for (affected_load_no,) in removed.select("written_by").distinct().collect():
            remaining = warehouse.read(FACT, load=affected_load_no).join(
                removed, "ride_id", "left_anti"
            )
            warehouse.write(FACT, scratch.materialize(remaining), affected_load_no)
    if warehouse.write(FACT, restored, load_no):
        restored_ids = restored.selectExpr("origin AS load_id", "src_row")
        warehouse.update(
            REJECTED_TRIPS,
            lambda df: df.join(restored_ids, restored_ids.columns, "left_anti"),
        )


def outcome(warehouse: Warehouse, load_no: int) -> RollbackResult:
    """Count the facts removed and restored by the rollback recorded under ``load_no``."""
    tables = (WITHDRAWN_FACTS, RESTORED_FACTS)
    return RollbackResult(
        *(warehouse.read(table, load=load_no).count() for table in tables)
    )
