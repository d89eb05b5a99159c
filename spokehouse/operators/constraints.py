"""Table constraint checks, written as queries for violations because Parquet enforces none."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from spokehouse.functions.nulls import all_not_null
from spokehouse.operators.joins import key_difference, stack_columns, union_all
from spokehouse.operators.lookups import build_duplicate_key_lookup
from spokehouse.scratch import ScratchDirectory


class ConstraintViolation(ValueError):
    """Raised when rows to be written violate constraints; ``counts`` has a total per constraint."""

    def __init__(self, counts: Mapping[str, int]) -> None:
        self.counts = dict(counts)
        details = ", ".join(
            f"{name} ({count})" for name, count in sorted(counts.items())
        )
        super().__init__(f"violated constraints: {details}")


def enforce_constraints(violations: Mapping[str, DataFrame]) -> None:
    """Raise if any DataFrame of violations is non-empty. All are evaluated in a single query."""
    violation_names = union_all(
        df.select(lit(name).alias("name")) for name, df in violations.items()
    )
    counts = dict(violation_names.groupBy("name").count().collect())
    if counts:
        raise ConstraintViolation(counts)


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, treating nulls as equal."""
    return (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def find_duplicate_rows(
    df: DataFrame, key_columns: Sequence[str], row_key: str
) -> DataFrame:
    """Check UNIQUE: find every row that shares its key with another. Keys with nulls are ignored.

    Returns ``row_key``, the lowest row key among the duplicates as ``first_key``, and their count
    as ``occurrences``.
    """
    non_null_df = df.filter(all_not_null(*key_columns)).select(row_key, *key_columns)
    duplicate_lookup = build_duplicate_key_lookup(
        non_null_df,
        key_columns,
        ScratchDirectory(df.sparkSession),
        first_key=F.min(row_key),
    )
    return duplicate_lookup.join(non_null_df).selectExpr(
        row_key, "first_key", "uses AS occurrences"
    )


def find_foreign_key_violations(
    df: DataFrame, columns: Iterable[str], parent_keys: DataFrame
) -> DataFrame:
    """Check FOREIGN KEY: return each ``missing_key`` in ``columns`` but not in ``parent_keys``."""
    return key_difference(stack_columns(df, columns, "missing_key"), parent_keys)


def count_nulls(df: DataFrame, columns: Sequence[str], row_key: str) -> DataFrame:
    """Check NOT NULL: return ``null_rows``, ``total_rows`` and the first failing key per column."""
    summaries = [
        struct(
            lit(column).alias("column_name"),
            count_if(isnull(column)).alias("null_rows"),
            F.count("*").alias("total_rows"),
            F.min(when(isnull(column), col(row_key))).alias(f"first_{row_key}"),
        )
        for column in columns
    ]
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def exceeds_length_limits(limits: Mapping[str, int]) -> Column:
    """Return a condition that is true when any column exceeds its character limit."""
    return expr(
        " OR ".join(f"length({column}) > {limit}" for column, limit in limits.items())
    )


def find_length_violations(
    df: DataFrame, limits_by_target: Mapping[str, Mapping[str, int]], row_key: str
) -> DataFrame:
    """Check VARCHAR(n): return one row per value and target whose length limit it exceeds."""
    min_limits: dict[str, int] = {}
    length_checks = []
    for target, limits in limits_by_target.items():
        for column, limit in limits.items():
            min_limits[column] = min(limit, min_limits.get(column, limit))
            length_checks.append(
                struct(
                    lit(column).alias("column_name"),
                    lit(target).alias("target"),
                    length(column).alias("text_length"),
                    lit(limit).alias("max_length"),
                )
            )
    violating_df = df.filter(exceeds_length_limits(min_limits))
    checks_df = violating_df.select(row_key, inline(array(*length_checks)))
    return checks_df.filter("text_length > max_length")
