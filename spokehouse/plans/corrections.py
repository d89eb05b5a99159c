"""Tables that track the latest version of each ride, handling late and redelivered records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnull,
    struct,
    to_date,
)

from spokehouse.concurrency import run_concurrently
from spokehouse.functions.nulls import all_not_null
from spokehouse.operators.dedup import last_per_key
from spokehouse.plans.batches import Batch, process_pending_batches
from spokehouse.schema import STAGING, TRIP_COLUMNS, TableSpec
from spokehouse.scratch import ScratchDirectory
from spokehouse.sources.keyed import KeyedTable
from spokehouse.sources.warehouse import Warehouse

CURRENT_RIDES = TableSpec(
    "current_rides",
    {
        **TRIP_COLUMNS,
        "first_batch": "date",
        "last_batch": "date",
        "deliveries": "bigint",
    },
    bucket_by="ride_id",
)
UNIDENTIFIED_TRIPS = replace(STAGING, name="trips_without_ride_id")

RIDE_ARRIVALS = TableSpec(
    "ride_arrivals",
    {
        "ride_id": "string",
        "batch_date": "date",
        "src_row": "bigint",
        "arrival_date": "date",
        "station_code": "string",
    },
    bucket_by="ride_id",
)
DAILY_ARRIVALS = TableSpec(
    "daily_arrivals",
    {"arrival_date": "date", "station_code": "string", "arrivals": "bigint"},
)


def upsert_rides(warehouse: Warehouse, staged: DataFrame) -> KeyedTable:
    """Upsert each new batch into ``current_rides``, overwriting a ride with its latest record.

    The table also tracks each ride's first and last batch dates and its delivery count. Rows
    without a ride id cannot be merged and are written to ``trips_without_ride_id``.
    """
    rides = KeyedTable(warehouse, CURRENT_RIDES, ["ride_id"])

    def upsert_latest(trips: DataFrame, load_no: int) -> None:
        latest = last_per_key(
            trips, ["ride_id"], ["src_row"], count("*").alias("copies")
        )
        with ScratchDirectory(warehouse.spark) as scratch:
            latest = scratch.materialize(latest)
            existing = rides.read(before=load_no, matching=latest.select("ride_id"))
            existing = existing.select("ride_id", "first_batch", "deliveries")
            merged = latest.join(existing, "ride_id", "left").selectExpr(
                *TRIP_COLUMNS,
                "coalesce(first_batch, batch_date) AS first_batch",
                "batch_date AS last_batch",
                "coalesce(deliveries, 0) + copies AS deliveries",
            )
            rides.merge(merged, load_no)

    def process_batch(batch: Batch, load_no: int) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: upsert_latest(batch.trips.filter(all_not_null("ride_id")), load_no),
            lambda: warehouse.write(
                UNIDENTIFIED_TRIPS, batch.trips.filter("ride_id IS NULL"), load_no
            ),
        )

    process_pending_batches(
        warehouse, STAGING.conform(staged), CURRENT_RIDES.name, process_batch
    )
    return rides


def refresh_arrivals(warehouse: Warehouse, staged: DataFrame) -> KeyedTable:
    """Incrementally refresh ``daily_arrivals``, the ride count per end date and station.

    A corrected ride is retracted from its previous group, and empty groups are deleted.
    """
    rides = KeyedTable(warehouse, RIDE_ARRIVALS, ["ride_id"])
    summary = KeyedTable(warehouse, DAILY_ARRIVALS, ["arrival_date", "station_code"])

    def process_batch(batch: Batch, load_no: int) -> None:
        versions = batch.trips.withColumns(
            {"arrival_date": to_date("ended_at"), "station_code": col("end_station_id")}
        )
        with ScratchDirectory(warehouse.spark) as scratch:
            changelog = build_changelog(
                rides, versions, ["batch_date", "src_row"], load_no
            )
            changelog = scratch.materialize(changelog)
            deltas = changelog.filter(all_not_null(*summary.keys)).withColumnRenamed(
                "sign", "arrivals"
            )
            apply_changelog(rides, changelog, summary, deltas, load_no)

    projected = staged.select(
        "src_row", "batch_date", "ride_id", "ended_at", "end_station_id"
    )
    process_pending_batches(warehouse, projected, DAILY_ARRIVALS.name, process_batch)
    return summary


def build_changelog(
    rides: KeyedTable, versions: DataFrame, order_by: Sequence[str], load_no: int
) -> DataFrame:
    """Build the changelog for applying ``versions`` to ``rides``, keeping the last by ``order_by``.

    An applied version has ``sign`` 1, and the stored version it replaces has -1. Versions without
    a ride id, or older than the stored version, are ignored.
    """
    valid_versions = rides.table.conform(versions).filter(all_not_null("ride_id"))
    latest = last_per_key(valid_versions, ["ride_id"], order_by)
    existing = rides.read(before=load_no, matching=latest.select("ride_id"))
    pairs = latest.selectExpr("ride_id", "struct(*, 1 AS sign) AS new").join(
        existing.selectExpr("ride_id", "struct(*, -1 AS sign) AS old"),
        "ride_id",
        "left",
    )
    new_sort_key, old_sort_key = (
        struct(*(f"{side}.{name}" for name in order_by)) for side in ("new", "old")
    )
    upserts = pairs.filter(isnull("old") | (new_sort_key > old_sort_key))
    return upserts.select(inline(array("new", "old"))).filter(all_not_null("sign"))


def apply_changelog(
    rides: KeyedTable,
    changelog: DataFrame,
    summary: KeyedTable,
    deltas: DataFrame,
    load_no: int,
) -> None:
    """Upsert the changelog's new versions into ``rides`` and add signed ``deltas`` to ``summary``.

    Only groups affected by the deltas are rewritten. Groups whose counts all drop to zero are
    deleted.
    """
    count_cols = [name for name in summary.table.columns if name not in summary.keys]
    affected = summary.read(
        before=load_no, matching=deltas.select(*summary.keys).distinct()
    )
    updated = (
        affected.unionByName(summary.table.conform(deltas))
        .groupBy(*summary.keys)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    is_empty = expr(" AND ".join(f"{name} = 0" for name in count_cols))
    run_concurrently(
        rides.warehouse.spark,
        lambda: rides.merge(changelog.filter("sign = 1"), load_no),
        lambda: summary.merge(updated, load_no, remove_if=is_empty),
    )
