"""Write a stream to a warehouse, with one load per micro-batch.

On restart, Spark replays the unfinished micro-batch with the same rows and batch ID. The jobs read
only earlier loads and overwrite their own, so replays are idempotent and rows apply exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokehouse.schema import TableSpec
from spokehouse.sources.warehouse import FIRST_LOAD, Warehouse


def start_micro_batch_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: TableSpec,
    process_batch: Callable[[DataFrame, int], object],
    *,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a stream into ``table``, calling ``process_batch(df, load)`` per micro-batch.

    If ``every`` is a trigger interval such as ``"1 minute"``, the stream runs until it is stopped.
    Otherwise it terminates after processing all available data. ``process_batch`` must be the only
    writer to its tables. If ``table`` has been dropped, the stream restarts from the beginning.
    """
    stream_name = f"{table.name}_{warehouse.times_dropped(table)}"
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.queryName(f"{warehouse.database}_{stream_name}")
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.location}/_streams/{stream_name}")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, FIRST_LOAD + batch_id)
        )
        .trigger(**trigger)
        .start()
    )
