"""Convert station codes to numbers.

Codes are strings: ``4275.20`` and ``4275.2`` are different stations, and ``QX013`` is also valid.
Every conversion here is lossy, so loads apply them only on request.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, substring_index, when

from spokehouse.functions.parsing import parse_integer, require_parsed

NUMERIC_CODE_PATTERN = r"^[+-]?\d{1,18}(?:\.\d++)?\z"

# Fallback value for missing or non-numeric codes.
NON_NUMERIC_SENTINEL = 0


def _numeric_code_or_null(code: Column) -> Column:
    return when(code.rlike(NUMERIC_CODE_PATTERN), code)


def as_number(code: Column) -> Column:
    """Cast a code to double (``4275.20`` becomes 4275.2). Non-numeric codes become null."""
    return _numeric_code_or_null(code).cast("double")


def truncated(code: Column, *, strict: bool = False) -> Column:
    """Truncate ``4275.96`` to 4275. Non-numeric codes become 0, or fail the job if ``strict``."""
    integer_part = substring_index(_numeric_code_or_null(code), ".", 1).cast("bigint")
    return (
        require_parsed(integer_part, code, "station code")
        if strict
        else coalesce(integer_part, lit(NON_NUMERIC_SENTINEL))
    )


def dotless(code: Column) -> Column:
    """Strip dots and parse as an integer (``4275.20`` becomes 427520), falling back to 0."""
    return coalesce(parse_integer(replace(code, lit("."))), lit(NON_NUMERIC_SENTINEL))
