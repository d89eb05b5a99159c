"""Append-only streams: file ingestion, star schema loading and ride deduplication.

Their state grows with every ride seen and can never expire, because a duplicate may arrive at any
time. They therefore use the output table as their state instead of a state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokehouse.functions.parsing import ParseOptions
from spokehouse.operators.dedup import first_per_key
from spokehouse.plans import maintenance
from spokehouse.plans.designs import ALL_VERSIONS
from spokehouse.plans.dimensions import extend_dimensions
from spokehouse.plans.facts import REJECTED_TRIPS, load_facts
from spokehouse.plans.loader import LEDGER, Loader
from spokehouse.schema import STAGING, TRIP_CODES, TRIP_TIMES, TableSpec
from spokehouse.scratch import ScratchDirectory
from spokehouse.sources.files import assign_line_ids, with_file_metadata
from spokehouse.sources.warehouse import Warehouse
from spokehouse.streaming.feeds import MICRO_BATCH_BYTES
from spokehouse.streaming.runner import start_micro_batch_stream

DEDUPLICATED_RIDES = TableSpec(
    "first_deliveries",
    {
        name: STAGING.columns[name]
        for name in ("ride_id", "src_row", "batch_date", *TRIP_TIMES, *TRIP_CODES)
    },
    bucket_by="ride_id",
)

# Compact a table once its load count reaches this threshold or an eighth of all micro-batches so
# far, whichever is larger. The growing interval keeps total write amplification at about 9x.
COMPACT_AFTER = 24


def ingest_files(
    input_dir: str,
    warehouse: Warehouse,
    every: str | None = None,
    notation: ParseOptions = ParseOptions(),
) -> StreamingQuery:
    """Stage each trip CSV file that arrives under ``input_dir`` and quarantine its invalid lines.

    Files must be moved into the directory atomically. Each micro-batch is recorded in the ledger
    as a staged load, which ``Loader.finish`` then loads into the fact table.
    """
    reader = warehouse.spark.readStream.option("recursiveFileLookup", True)
    lines_df = with_file_metadata(
        reader.option("maxBytesPerTrigger", MICRO_BATCH_BYTES).text(input_dir),
        input_dir,
    )
    loader = Loader(warehouse, notation=notation)

    def stage_batch(batch_df: DataFrame, _: int) -> None:
        # The ledger assigns the load IDs and detects a replayed micro-batch by its files.
        with ScratchDirectory(warehouse.spark) as scratch:
            loader.extract(assign_line_ids(batch_df, scratch))

    return start_micro_batch_stream(
        lines_df, warehouse, LEDGER, stage_batch, every=every
    )


def load_star(
    trips: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally load every distinct version of each ride into the dimension and fact tables.

    A trip that references a late-arriving station is held in ``refused_trips`` and loaded by the
    micro-batch that supplies the station's attributes.
    """

    def load_batch(batch_df: DataFrame, load: int) -> None:
        _compact_if_needed(
            warehouse, load, *ALL_VERSIONS.tables.values(), REJECTED_TRIPS
        )
        with ScratchDirectory(warehouse.spark) as scratch:
            materialized_df = scratch.materialize(batch_df)
            extend_dimensions(warehouse, ALL_VERSIONS, materialized_df, load)
            load_facts(warehouse, ALL_VERSIONS, materialized_df, load)

    return start_micro_batch_stream(
        trips, warehouse, ALL_VERSIONS.fact, load_batch, every=every
    )


def deduplicate_ride_stream(
    trips: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each ride's first row to ``first_deliveries``. Trips must be in arrival order."""

    def append_new_rides(batch_df: DataFrame, load: int) -> None:
        _compact_if_needed(warehouse, load, DEDUPLICATED_RIDES)
        with ScratchDirectory(warehouse.spark) as scratch:
            deduped_df = scratch.materialize(
                first_per_key(batch_df, ["ride_id"], ["src_row"])
            )
            existing_df = warehouse.read(DEDUPLICATED_RIDES, before=load)
            # Only the micro-batch is broadcast or shuffled; the bucketed table is never shuffled.
            duplicates_df = existing_df.join(deduped_df, "ride_id", "left_semi")
            warehouse.write(
                DEDUPLICATED_RIDES,
                deduped_df.join(duplicates_df, "ride_id", "left_anti"),
                load,
            )

    valid_df = DEDUPLICATED_RIDES.conform(trips).filter("ride_id IS NOT NULL")
    return start_micro_batch_stream(
        valid_df, warehouse, DEDUPLICATED_RIDES, append_new_rides, every=every
    )


def _compact_if_needed(warehouse: Warehouse, load: int, *tables: TableSpec) -> None:
    for table in tables:
        if len(warehouse.loads(table)) >= max(COMPACT_AFTER, load // 8):
            maintenance.compact(warehouse, table, before=load)
