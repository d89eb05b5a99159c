"""Transform: insert the new dimension members found in a batch of trips."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, to_date

from spokehouse.concurrency import map_concurrently
from spokehouse.functions import wallclock
from spokehouse.functions.nulls import all_not_null
from spokehouse.operators.constraints import exceeds_length_limits, enforce_constraints
from spokehouse.operators.joins import join_null_safe, bloom_prefilter
from spokehouse.operators.numbering import assign_row_numbers
from spokehouse.plans.designs import StarDesign, DimensionSpec
from spokehouse.schema import TableSpec
from spokehouse.scratch import ScratchDirectory
from spokehouse.sources.warehouse import Warehouse
from spokehouse.trips import OCCURRENCE_ORDER, get_first_occurrences

PURGED_MEMBERS = TableSpec(
    "purged_members", {"dimension": "string", "member_key": "bigint"}
)

# A Bloom filter only pays off when the time dimension exceeds this row count, and only for days
# that exceed this ratio of stored rows to timestamp references in the batch.
_SMALL_TIME_DIMENSION_ROWS = 50_000
_MAX_TIME_ROWS_PER_REFERENCE = 4


def extend_dimensions(
    warehouse: Warehouse,
    design: StarDesign,
    trips: DataFrame,
    load: int,
    *,
    only: Iterable[str] | None = None,
    load_time: date | datetime | None = None,
) -> dict[str, int]:
    """Insert the trips' new members under ``load`` and return the count per dimension.

    Existing rows are never updated, a missing table is treated as empty, and no files are written
    for a dimension without new members. Surrogate keys continue the existing sequence without gaps,
    in order of first occurrence. Only earlier loads are read, so rerunning a load assigns the same
    keys. For dimensions with ``valid_from``, it is set to ``load_time`` (default: now).
    """
    names = list(only or design.dimensions)
    conformed = design.conform(trips)

    def extend_dimension(name: str) -> int:
        dimension = design.dimensions[name]
        existing_members = _read_pruned_members(warehouse, dimension, conformed, load)
        max_key = _get_max_assigned_key(warehouse, name, dimension, load)
        with ScratchDirectory(warehouse.spark, dense=True) as scratch:
            members = _build_new_members(
                dimension, conformed, existing_members, max_key, scratch
            )
            if dimension.max_lengths:
                length_violations = members.filter(
                    exceeds_length_limits(dimension.max_lengths)
                )
                enforce_constraints({f"text length in {name}": length_violations})
            if load_time is not None:
                members = members.withColumn(
                    "valid_from", wallclock.timestamp_literal(load_time)
                )
            return warehouse.write(dimension.table, members, load)

    return dict(zip(names, map_concurrently(warehouse.spark, extend_dimension, names)))


def _get_max_assigned_key(
    warehouse: Warehouse, name: str, dimension: DimensionSpec, load: int
) -> int:
    """Return the highest assigned key, including purged keys that downstream copies may still use."""
    keys = [warehouse.last_key(dimension.table, before=load)]
    if warehouse.exists(PURGED_MEMBERS):
        purged = warehouse.read(PURGED_MEMBERS).filter(col("dimension") == name)
        keys += [row.member_key for row in purged.orderBy(desc("member_key")).take(1)]
    return max(keys)


def _build_new_members(
    dimension: DimensionSpec,
    trips: DataFrame,
    existing: DataFrame,
    max_key: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    occurrences = dimension.mentions(trips)
    if not dimension.has_null_member:
        occurrences = occurrences.filter(all_not_null(dimension.member))

    new_values = get_first_occurrences(
        occurrences, dimension.member, known=existing
    ).drop("mentions")
    members = assign_row_numbers(
        new_values,
        dimension.key,
        scratch,
        sections=["is_end"],
        position="src_row",
        after=max_key,
    )
    if dimension.attributes:
        attributes = occurrences.select(*OCCURRENCE_ORDER, *dimension.attributes)
        # Rebalance to avoid writing one small file per scan task.
        members = members.join(attributes, list(OCCURRENCE_ORDER)).hint("rebalance")
    if dimension.derived:
        members = members.withColumns(dimension.derived(dimension.member))
    return members


def read_member_keys(
    warehouse: Warehouse, dimension: DimensionSpec, trips: DataFrame, load: int
) -> DataFrame:
    """Return the stored members that a load's conformed trips may reference, with one key each."""
    existing_members = _read_pruned_members(warehouse, dimension, trips, load)
    new_members = warehouse.read(dimension.table, load=load).select(
        dimension.member, dimension.key
    )
    return get_min_key_per_member(dimension, existing_members).unionByName(new_members)


def get_min_key_per_member(dimension: DimensionSpec, members: DataFrame) -> DataFrame:
    """Return the lowest key for each member, so duplicate members cannot cause join fan-out."""
    return members.groupBy(dimension.member).agg(
        F.min(dimension.key).alias(dimension.key)
    )


def join_dimension_keys(
    trips: DataFrame,
    dimension: DimensionSpec,
    member_keys: DataFrame,
    how: str = "left",
) -> DataFrame:
    """Add one dimension's foreign keys to conformed trips by joining its (member, key) pairs.

    The join is null-safe, so a null value matches the null member. If the dimension is too large
    to broadcast, adaptive query execution splits skewed partitions across several tasks.
    """
    for key, member in dimension.lookups.items():
        trips = join_null_safe(trips, member_keys.toDF(member, key), [member], how)
    return trips


def _read_pruned_members(
    warehouse: Warehouse, dimension: DimensionSpec, trips: DataFrame, load: int
) -> DataFrame:
    """Read members from earlier loads, pruning the time dimension to the days in ``trips``.

    The time dimension grows with the full history while a batch covers little of it, so pruning
    keeps the shuffle proportional to the batch. A few late-arriving trips can span every past day,
    so sparsely referenced days are also Bloom-filtered on the trips' timestamps.
    """
    table, member = dimension.table, dimension.member
    read_existing = partial(warehouse.read, table, before=load)
    if not table.monthly_by or min(warehouse.loads(table), default=load) >= load:
        return read_existing()

    occurrences = dimension.mentions(trips).select(member)
    batch_counts = _count_rows_per_day(occurrences, member)
    if warehouse.last_key(table, before=load) <= _SMALL_TIME_DIMENSION_ROWS:
        return read_existing(days=batch_counts)
    stored_counts = _count_rows_per_day(read_existing(days=batch_counts), member)
    sparse_days = {
        day
        for day in stored_counts
        if day and stored_counts[day] > _MAX_TIME_ROWS_PER_REFERENCE * batch_counts[day]
    }
    dense_day_members = read_existing(days=stored_counts.keys() - sparse_days)
    if not sparse_days:
        return dense_day_members
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(sparse_days))
    sparse_day_times = occurrences.filter(f"to_date({member}) IN ({date_literals})")
    return dense_day_members.unionByName(
        bloom_prefilter(read_existing(days=sparse_days), sparse_day_times)
    )


def _count_rows_per_day(df: DataFrame, time_column: str) -> dict[date | None, int]:
    """Collect row counts by date. The result has at most one entry per day, whatever the input size."""
    return dict(df.groupBy(to_date(time_column)).count().collect())
