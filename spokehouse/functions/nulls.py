"""Column expressions for null and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, nanvl


def all_not_null(*columns: str) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this treats NaN as non-null."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since some exports encode missing numbers as NaN."""
    return nanvl(value, lit(None))
