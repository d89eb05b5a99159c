"""Streaming aggregates over trips. Each micro-batch rewrites only the affected keys."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, to_date, window
from pyspark.sql.streaming import StreamingQuery

from spokehouse.functions.nulls import all_not_null
from spokehouse.functions.wallclock import MINUTE
from spokehouse.operators.timelines import with_session_start
from spokehouse.plans.corrections import apply_changelog, build_changelog
from spokehouse.schema import TRIP_CODES, TableSpec
from spokehouse.scratch import ScratchDirectory
from spokehouse.sources.keyed import KeyedTable
from spokehouse.sources.warehouse import Warehouse
from spokehouse.streaming.runner import start_micro_batch_stream
from spokehouse.trips import rider_type


class StreamingTable(ABC):
    """A keyed warehouse table that is updated incrementally from a stream of trips.

    Late data is always accepted, so there are no watermarks and arrival order does not matter.
    """

    table: ClassVar[TableSpec]
    keys: ClassVar[tuple[str, ...]]

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.output = KeyedTable(warehouse, self.table, self.keys)

    def start(
        self, trips_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query on ``trips_df``, or resume where an earlier run stopped."""
        return start_micro_batch_stream(
            self.prepare(trips_df),
            self.warehouse,
            self.table,
            self.apply,
            every=trigger_interval,
            output_mode="update",
        )

    def read(self) -> DataFrame:
        """Return the results as of the last completed micro-batch."""
        return self.output.read()

    @abstractmethod
    def prepare(self, trips_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    def apply(self, batch_df: DataFrame, load: int) -> None:
        """Upsert one micro-batch of the prepared stream."""
        self.output.merge(batch_df, load)


class HourlyDemand(StreamingTable):
    """Departures per station and hour. State size scales with stations and hours, not trips."""

    table = TableSpec(
        "hourly_demand",
        {
            "station_code": "string",
            "hour_start": "timestamp_ntz",
            "station_name": "string",
            "departures": "bigint",
            "casual_departures": "bigint",
        },
    )
    keys = ("station_code", "hour_start")

    def __init__(self, warehouse: Warehouse, stations_df: DataFrame) -> None:
        super().__init__(warehouse)
        self._names = stations_df.select("station_code", "station_name")

    def prepare(self, trips_df: DataFrame) -> DataFrame:
        """Count departures with a stateful aggregation that emits only the updated hours."""
        return (
            trips_df.filter(all_not_null("start_station_id", "started_at"))
            .withColumnRenamed("start_station_id", "station_code")
            .groupBy("station_code", window("started_at", "1 hour"))
            .agg(
                count("*").alias("departures"),
                count_if(rider_type() == "casual").alias("casual_departures"),
            )
            .withColumn("hour_start", col("window.start"))
        )

    def apply(self, batch_df: DataFrame, load: int) -> None:
        """Join station names after aggregation, when there are few rows, and upsert the result."""
        super().apply(batch_df.join(self._names, "station_code", "left"), load)


class RiderDemand(StreamingTable):
    """Trips per rider type over a one-hour window that slides every 15 minutes."""

    table = TableSpec(
        "rider_demand",
        {
            "window_start": "timestamp_ntz",
            "rider_type": "string",
            "window_end": "timestamp_ntz",
            "trips": "bigint",
        },
    )
    keys = ("window_start", "rider_type")

    def prepare(self, trips_df: DataFrame) -> DataFrame:
        """Count trips with a stateful aggregation that emits only the updated windows."""
        grouped = trips_df.groupBy(
            window("started_at", "60 minutes", "15 minutes"), rider_type()
        )
        return grouped.agg(count("*").alias("trips")).withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )


class StationDepartureSessions(StreamingTable):
    """Sessions of departures per station, split at gaps longer than ``gap_seconds``.

    Short sessions are stored too, since a late trip may extend one or merge two. Spark's session
    windows would sort all of a station's trips in one task and, without a watermark, re-emit every
    session in each micro-batch.
    """

    table = TableSpec(
        "departure_runs",
        {
            "station_code": "string",
            "first_start": "timestamp_ntz",
            "last_start": "timestamp_ntz",
            "departures": "bigint",
        },
    )
    keys = ("station_code", "first_start")

    def __init__(
        self,
        warehouse: Warehouse,
        gap_seconds: int = 10 * MINUTE,
        min_departures: int = 3,
    ) -> None:
        super().__init__(warehouse)
        self._pause_seconds = gap_seconds
        self._at_least = min_departures

    def read(self) -> DataFrame:
        """Return the sessions with at least ``min_departures`` departures."""
        return super().read().filter(col("departures") >= self._at_least)

    def prepare(self, trips_df: DataFrame) -> DataFrame:
        """Select the departures with a non-null station code and start time."""
        departures_df = trips_df.selectExpr(
            "start_station_id AS station_code", "started_at"
        )
        return departures_df.filter(all_not_null("station_code", "started_at"))

    def apply(self, batch_df: DataFrame, load: int) -> None:
        """Sessionize new departures and merge them with overlapping or adjacent stored sessions."""
        # Pre-aggregate by tumbling window. Each window is only as long as the session gap, so all
        # its departures belong to the same session.
        time_window = window("started_at", f"{self._pause_seconds} seconds")
        windowed_df = batch_df.groupBy("station_code", time_window).agg(
            F.min("started_at").alias("first_start"),
            F.max("started_at").alias("last_start"),
            count("*").alias("departures"),
        )
        with ScratchDirectory(self.warehouse.spark) as scratch:
            new_intervals_df = scratch.materialize(windowed_df.drop("window"))
            intervals_df = new_intervals_df.withColumn("is_new", lit(True)).unionByName(
                self._runs_near(new_intervals_df, load).withColumn("is_new", lit(False))
            )
            is_superseded = expr("first_start <> run_start")
            self.output.merge(
                self._changed_runs(intervals_df), load, remove_if=is_superseded
            )

    def _runs_near(self, new_intervals_df: DataFrame, load: int) -> DataFrame:
        """Return stored sessions within one gap of the batch's time range per station and day."""
        gap = expr(f"INTERVAL {self._pause_seconds} SECONDS")
        ranges_df = new_intervals_df.groupBy(
            col("station_code").alias("code"), to_date("first_start")
        ).agg(
            (F.min("first_start") - gap).alias("since"),
            (F.max("last_start") + gap).alias("until"),
        )
        overlaps = expr(
            "station_code = code AND last_start >= since AND first_start <= until"
        )
        return self.output.read(before=load, matching=ranges_df, on=overlaps)

    def _changed_runs(self, intervals_df: DataFrame) -> DataFrame:
        """Return one row per session with new departures, and one per stored session it replaces."""
        session_window = Window.partitionBy("station_code", "run_start")
        return (
            with_session_start(
                intervals_df,
                ["station_code"],
                "first_start",
                "last_start",
                self._pause_seconds,
            )
            .withColumns(
                {
                    "has_changed": F.max("is_new").over(session_window),
                    "last_start": F.max("last_start").over(session_window),
                    "departures": F.sum("departures").over(session_window),
                }
            )
            .filter("has_changed AND (first_start = run_start OR NOT is_new)")
            .drop("is_new")
            .distinct()
        )


class StationBalance(StreamingTable):
    """Arrivals minus departures per station, counting only the latest version of each ride."""

    table = TableSpec(
        "station_balance",
        {
            "station_code": "string",
            "departures": "bigint",
            "arrivals": "bigint",
            "balance": "bigint",
        },
    )
    keys = ("station_code",)

    _ROUTES = TableSpec(
        "ride_routes",
        {
            "ride_id": "string",
            "src_row": "bigint",
            **dict.fromkeys(TRIP_CODES, "string"),
        },
        bucket_by="ride_id",
    )

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._rides = KeyedTable(warehouse, self._ROUTES, ["ride_id"])

    def prepare(self, trips_df: DataFrame) -> DataFrame:
        """Select the columns needed to compute balances."""
        return self._ROUTES.conform(trips_df)

    def apply(self, batch_df: DataFrame, load: int) -> None:
        """Add the counts of new ride versions and retract those of the versions they supersede."""
        with ScratchDirectory(self.warehouse.spark) as scratch:
            versions_df = scratch.materialize(batch_df)
            changelog_df = scratch.materialize(
                build_changelog(self._rides, versions_df, ["src_row"], load)
            )
            deltas_df = changelog_df.selectExpr(
                "stack(2, start_station_id, sign, 0, -sign, end_station_id, 0, sign, sign)"
                " AS (station_code, departures, arrivals, balance)"
            )
            station_deltas_df = deltas_df.filter(all_not_null("station_code"))
            apply_changelog(
                self._rides, changelog_df, self.output, station_deltas_df, load
            )
