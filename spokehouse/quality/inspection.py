"""Ad hoc warehouse inspection: trace rides, look up stations and preview tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, posexplode, struct, to_json

from spokehouse.operators.joins import stack_columns, union_all
from spokehouse.schema import TRIP_CODES, TRIP_TIMES, TableSpec
from spokehouse.scratch import materialize
from spokehouse.star import Star, get_foreign_key_columns


def trace_rides(staged: DataFrame, star: Star, ride_ids: Sequence[str]) -> DataFrame:
    """Return the union of all staging rows and fact rows for the given ride IDs."""
    is_requested = col("ride_id").isin(list(ride_ids))
    facts = materialize(star.fact.filter(is_requested))

    # A left join cannot broadcast its small left side, so semi-join the time dimension first.
    time_keys = stack_columns(
        facts, get_foreign_key_columns("time"), "time_key"
    ).distinct()
    pruned = replace(
        star, fact=facts, time=star.time.join(time_keys, "time_key", "left_semi")
    )
    resolved = pruned.trips(
        "start_time", "end_time", "start_station", "end_station", how="left"
    )

    columns = ("ride_id", *TRIP_TIMES)
    in_staging = staged.filter(is_requested).select(
        lit("staging"), "src_row", *columns, *TRIP_CODES
    )
    in_fact = resolved.select(
        lit("fact"), "trip_key", *columns, "start_code", "end_code"
    )
    return in_staging.union(in_fact).toDF(
        "found_in", "row_key", *columns, "start_code", "end_code"
    )


def find_station(stations: DataFrame, station_key: str | int) -> DataFrame:
    """Look up a station by surrogate key (int or string). Station codes are not searched."""
    return stations.filter(col("station_key") == int(station_key))


def preview_tables(
    read_table: Callable[[TableSpec], DataFrame],
    tables: Iterable[TableSpec],
    num_rows: int = 10,
) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows per table as JSON, with its ``row_count``."""

    def preview_table(table: TableSpec) -> DataFrame:
        df = read_table(table)
        # Unlike a limit inside a query, take() stops scanning files once it has enough rows.
        rows = df.select(to_json(struct("*"), {"ignoreNullFields": "false"})).take(
            num_rows
        )
        json_rows = lit([text for (text,) in rows]).cast("array<string>")
        return (
            df.agg(count("*").alias("row_count"))
            .select("row_count", posexplode(json_rows))
            .selectExpr(
                f"'{table.name}' AS table_name",
                "pos + 1 AS slot",
                "row_count",
                f"bigint(get_json_object(col, '$.{table.row_key}')) AS row_key",
                "col AS row_text",
            )
        )

    return union_all(map(preview_table, tables))
