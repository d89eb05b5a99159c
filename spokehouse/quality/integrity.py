"""Find key constraint violations in a stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from spokehouse.concurrency import map_concurrently
from spokehouse.functions.nulls import all_not_null
from spokehouse.operators import constraints
from spokehouse.operators.joins import union_all
from spokehouse.schema import DIMENSION_KEYS, DIMENSION_TABLES, STAR_TABLES
from spokehouse.scratch import materialize
from spokehouse.star import Star, get_foreign_key_columns

# Station codes are always unique. Names may not be, but a name-keyed schema requires it.
BUSINESS_KEYS = {
    "fact": "ride_id",
    "time": "ts",
    "station": "station_name",
    "rider": "rider_type",
    "bike": "bike_type",
}


def find_unique_key_violations(star: Star) -> DataFrame:
    """Return all rows with a duplicate business key in the five star schema tables."""

    def find_duplicates(name: str) -> DataFrame:
        table = STAR_TABLES[name]
        rows = constraints.find_duplicate_rows(
            star[name], [BUSINESS_KEYS[name]], table.row_key
        )
        return rows.selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.row_key} AS row_key",
            "first_key",
            "occurrences",
        )

    return union_all(
        map_concurrently(star.fact.sparkSession, find_duplicates, BUSINESS_KEYS)
    )


def find_primary_key_violations(fact: DataFrame) -> DataFrame:
    """Return fact rows whose composite key (six dimension keys) has a null or is duplicated."""
    duplicates = constraints.find_duplicate_rows(
        fact, DIMENSION_KEYS, "trip_key"
    ).selectExpr(
        "trip_key",
        "'repeated' AS problem",
        "first_key AS first_trip_key",
        "occurrences AS group_size",
    )
    null_key_rows = fact.filter(~all_not_null(*DIMENSION_KEYS))
    null_key_rows = null_key_rows.selectExpr("trip_key", "'null_key' AS problem")
    return duplicates.unionByName(null_key_rows, allowMissingColumns=True)


def foreign_key_violations(star: Star) -> DataFrame:
    """Return one row per fact row and foreign key with no dimension match. Null keys are allowed.

    The missing keys are computed first. There are usually few, which avoids shuffling the facts.
    """

    def find_missing(dimension: str) -> DataFrame:
        columns = get_foreign_key_columns(dimension)
        dimension_keys = star[dimension].select(DIMENSION_TABLES[dimension].row_key)
        missing_keys = constraints.find_foreign_key_violations(
            star.fact, columns, dimension_keys
        )
        return missing_keys.withColumn("column_name", explode(lit(columns)))

    join_keys = ["column_name", "missing_key"]
    fact_keys = star.fact.unpivot(
        ["trip_key", "ride_id"], list(DIMENSION_KEYS), *join_keys
    )
    orphans = fact_keys.join(
        materialize(union_all(map(find_missing, DIMENSION_TABLES))),
        join_keys,
        "left_semi",
    )
    return orphans.select("trip_key", "column_name", "ride_id", "missing_key")


def count_missing_keys(fact: DataFrame) -> DataFrame:
    """Count the nulls in each of the fact table's six dimension keys."""
    null_counts = constraints.count_nulls(fact, DIMENSION_KEYS, "trip_key")
    return null_counts.withColumn("passed", col("null_rows") == 0)
