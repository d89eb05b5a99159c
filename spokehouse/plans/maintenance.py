"""Table maintenance jobs: bootstrap, reset, compact, rescale, deduplicate and purge."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, lit

from spokehouse.concurrency import map_concurrently
from spokehouse.operators.joins import key_difference, stack_columns, union_all
from spokehouse.operators.totals import min_of, with_group_aggregates
from spokehouse.plans.designs import CODE_KEYED, StarDesign, DimensionSpec
from spokehouse.plans.dimensions import PURGED_MEMBERS
from spokehouse.plans.extract import IMPORTED_TRIPS
from spokehouse.schema import FLAT_TRIPS, TableSpec
from spokehouse.scratch import ScratchDirectory
from spokehouse.sources.warehouse import BASE_LOAD, Warehouse
from spokehouse.trips import deduplicate_with_counts, rescale_coordinates

DISTINCT_TRIPS = replace(FLAT_TRIPS, name="distinct_trips").plus(copies="bigint")
REPOINTED_FACTS = TableSpec("repointed_facts", {"trip_key": "bigint"})

# Station codes are unique by construction; only these dimensions get duplicates from a faulty load.
DEDUPLICATED_DIMENSIONS = ("time", "rider", "bike")


def bootstrap_tables(
    warehouse: Warehouse,
    tables: Iterable[TableSpec],
    read_source: Callable[[TableSpec], DataFrame],
) -> None:
    """Copy external tables into the warehouse as the base load, skipping populated tables."""
    empty_tables = [table for table in tables if not warehouse.loads(table)]
    map_concurrently(
        warehouse.spark,
        lambda table: warehouse.write(table, read_source(table), BASE_LOAD),
        empty_tables,
    )


def append_tables(
    warehouse: Warehouse,
    tables: Iterable[TableSpec],
    read_source: Callable[[TableSpec], DataFrame],
) -> None:
    """Append the rows returned by ``read_source`` to each table, matching columns by name."""
    map_concurrently(
        warehouse.spark,
        lambda table: warehouse.append(table, read_source(table)),
        tables,
    )


def reset(warehouse: Warehouse, tables: Sequence[TableSpec]) -> None:
    """Drop the tables and their data in reverse order, then recreate them."""
    warehouse.drop(*reversed(tables))
    warehouse.create(*tables)


def count_table_rows(warehouse: Warehouse, tables: Iterable[TableSpec]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )
        for table in tables
    )


def compact(warehouse: Warehouse, table: TableSpec, before: int) -> None:
    """Merge the completed loads numbered below ``before`` into one load with rebalanced files."""
    completed_loads = [
        load_no for load_no in warehouse.loads(table) if load_no < before
    ]
    if len(completed_loads) > 1:
        merged_load_id = greatest("load_id", lit(completed_loads[-1]))
        warehouse.update(
            table, lambda df: df.withColumn("load_id", merged_load_id).hint("rebalance")
        )


def rescale_flat_table(
    warehouse: Warehouse, divisors: Mapping[str, float] | None = None
) -> None:
    """Convert the flat table's coordinates from microdegrees to degrees. Reruns are a no-op."""
    rescale = partial(rescale_coordinates, divisors=divisors)
    warehouse.update(IMPORTED_TRIPS, rescale, once="rescale_coordinates")


def store_distinct_trips(warehouse: Warehouse, trips: DataFrame) -> None:
    """Overwrite ``distinct_trips`` with the deduplicated trips and their occurrence counts."""
    warehouse.replace(DISTINCT_TRIPS, deduplicate_with_counts(trips))


def deduplicate_members(warehouse: Warehouse, design: StarDesign = CODE_KEYED) -> None:
    """Deduplicate the time, rider and bike dimensions, keeping the lowest key for each value.

    Fact foreign keys are remapped to the surviving members before any duplicate is deleted, so a
    failure in between leaves no dangling keys. Updated facts are recorded in ``repointed_facts``.
    """
    spark = warehouse.spark
    dimensions = [design.dimensions[name] for name in DEDUPLICATED_DIMENSIONS]
    with ScratchDirectory(spark) as scratch:

        def build_key_mapping(
            dimension: DimensionSpec,
        ) -> tuple[DimensionSpec, DataFrame]:
            members = warehouse.read(dimension.table)
            return dimension, scratch.materialize(
                _find_duplicate_members(dimension, members)
            )

        key_mappings = map_concurrently(spark, build_key_mapping, dimensions)
        affected_facts = _remap_foreign_keys(
            warehouse.read(design.fact), key_mappings
        ).filter("changed")
        warehouse.append(REPOINTED_FACTS, affected_facts)
        warehouse.update(
            design.fact, lambda facts: _remap_foreign_keys(facts, key_mappings)
        )
        map_concurrently(
            spark, lambda pair: _remove_members(warehouse, *pair), key_mappings
        )


def purge_members(warehouse: Warehouse, design: StarDesign = CODE_KEYED) -> DataFrame:
    """Delete dimension members that no fact references and return their ``purged_members`` rows.

    Complete any interrupted load first: its members appear unused until its facts are written.
    """
    facts = warehouse.read(design.fact)

    def find_unused(name: str, dimension: DimensionSpec) -> DataFrame:
        members = warehouse.read(dimension.table).select(
            col(dimension.key).alias("member_key")
        )
        referenced_keys = stack_columns(facts, dimension.lookups, "member_key")
        return key_difference(members, referenced_keys).withColumn(
            "dimension", lit(name)
        )

    load_no = warehouse.next_load(PURGED_MEMBERS)
    unused = union_all(
        find_unused(name, dimension) for name, dimension in design.dimensions.items()
    )
    warehouse.write(PURGED_MEMBERS, unused, load_no)
    purged = warehouse.read(PURGED_MEMBERS, load=load_no)

    def purge_dimension(name: str) -> None:
        members = purged.filter(col("dimension") == name)
        _remove_members(warehouse, design.dimensions[name], members)

    map_concurrently(warehouse.spark, purge_dimension, design.dimensions)
    return purged


def _find_duplicate_members(dimension: DimensionSpec, members: DataFrame) -> DataFrame:
    """Map the ``member_key`` of each duplicate member to the ``survivor`` key that replaces it."""
    keyed_members = members.select(
        col(dimension.key).alias("member_key"), dimension.member
    )
    with_survivors = with_group_aggregates(
        keyed_members,
        {"survivor": min_of("member_key")},
        by=[dimension.member],
        row_key="member_key",
    )
    return with_survivors.filter("member_key <> survivor").select(
        "member_key", "survivor"
    )


def _remap_foreign_keys(
    facts: DataFrame, key_mappings: Iterable[tuple[DimensionSpec, DataFrame]]
) -> DataFrame:
    facts = facts.withColumn("changed", lit(False))
    for dimension, key_mapping in key_mappings:
        for foreign_key in dimension.lookups:
            changed = expr("changed OR survivor IS NOT NULL")
            facts = (
                facts.join(
                    key_mapping.withColumnRenamed("member_key", foreign_key),
                    foreign_key,
                    "left",
                )
                .withColumns(
                    {foreign_key: coalesce("survivor", foreign_key), "changed": changed}
                )
                .drop("survivor")
            )
    return facts


def _remove_members(
    warehouse: Warehouse, dimension: DimensionSpec, members: DataFrame
) -> None:
    keys = members.select(col("member_key").alias(dimension.key))
    if not keys.isEmpty():
        warehouse.update(
            dimension.table, lambda df: df.join(keys, dimension.key, "left_anti")
        )
