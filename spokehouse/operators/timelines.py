"""Wall-clock time series operators that split a hot key's events into blocks of an hour or less."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, struct, to_date, when

from spokehouse.functions import wallclock
from spokehouse.operators.totals import (
    TIMESTAMP_BLOCK_BITS,
    min_of,
    with_preceding_aggregates,
)
from spokehouse.scratch import materialize


def join_next_event(
    probes: DataFrame, events: DataFrame, by: Sequence[str], event_id: str
) -> DataFrame:
    """Forward as-of join each probe row to the first event for its key strictly after its ``ts``.

    Adds ``next_ts`` and ``next_<event_id>``, both null if there is no later event. Timestamp ties
    are broken by the lowest id. Keys and timestamps must not be null. ``probes`` is read twice.
    """
    join_keys = [*by, "ts"]
    combined = events.select(*join_keys, event_id).unionByName(
        probes.select(*join_keys), allowMissingColumns=True
    )
    timeline = materialize(
        combined.groupBy(*join_keys).agg(F.min(event_id).alias("_event"))
    )

    event = struct(col("ts").alias("next_ts"), col("_event").alias(f"next_{event_id}"))
    next_events = with_preceding_aggregates(
        timeline,
        {"_next": min_of(when(isnotnull("_event"), event))},
        by=by,
        position=-wallclock.epoch_micros("ts"),
        block_bits=TIMESTAMP_BLOCK_BITS,
    )
    return probes.join(next_events.select(*join_keys, "_next.*"), join_keys)


def compute_daily_balance(
    events: DataFrame, by: Sequence[str] = (), block_minutes: int = 1
) -> DataFrame:
    """Summarize the running balance for each key and ``day`` with events, starting each day at 0.

    An event at ``ts`` adds ``rises`` and subtracts ``falls``; events with the same timestamp are
    applied together. Returns the daily totals of both, the ``lowest`` balance after any timestamp,
    the ``highest`` after a timestamp with a rise, and ``highest_at``, when that is first reached.

    Each block of ``block_minutes`` is summed independently from 0, then offset by the net change
    of the preceding blocks.
    """
    sum_exprs = [F.sum("rises").alias("rises"), F.sum("falls").alias("falls")]
    net_change = col("rises") - col("falls")
    day_keys = [*by, "day"]
    block_keys = [*by, "day", "block"]
    block_number = expr(f"(hour(ts) * 60 + minute(ts)) div {block_minutes}")

    def min_max_exprs(min_col: str, max_col: str, ts_col: str) -> list[Column]:
        return [
            F.min(min_col).alias("lowest"),
            F.max(max_col).alias("highest"),
            expr(
                f"min_by({ts_col}, if({max_col} IS NULL, NULL, (-{max_col}, {ts_col}))) AS highest_at"
            ),
        ]

    blocks = (
        events.groupBy(*by, "ts")
        .agg(*sum_exprs)
        .withColumns({"day": to_date("ts"), "block": block_number})
        .withColumn(
            "balance",
            F.sum(net_change).over(Window.partitionBy(*block_keys).orderBy("ts")),
        )
        .withColumn("after_rise", when(col("rises") > 0, col("balance")))
        .groupBy(*block_keys)
        .agg(*sum_exprs, *min_max_exprs("balance", "after_rise", "ts"))
    )
    opening_balance = (
        F.sum(net_change).over(Window.partitionBy(*day_keys).orderBy("block"))
        - net_change
    )
    adjusted = blocks.withColumns(
        {name: col(name) + opening_balance for name in ("lowest", "highest")}
    )
    return adjusted.groupBy(*day_keys).agg(
        *sum_exprs, *min_max_exprs("lowest", "highest", "highest_at")
    )


def with_session_start(
    intervals: DataFrame,
    by: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
) -> DataFrame:
    """Sessionize intervals at most ``gap_seconds`` apart and add each session's ``run_start``.

    All of a key's intervals go into one window partition, so their count should be bounded by the
    time range, for example by pre-aggregating events into time buckets as long as the gap.
    """
    window = Window.partitionBy(*by).orderBy(start_col, end_col)
    max_prior_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    in_session = col(start_col) <= max_prior_end + expr(
        f"INTERVAL {gap_seconds} SECONDS"
    )
    with_starts = intervals.withColumn(
        "run_start", when(in_session, None).otherwise(col(start_col))
    )
    return with_starts.withColumn("run_start", F.max("run_start").over(window))
