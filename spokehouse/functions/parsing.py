"""Parse timestamps and numbers from raw string fields.

Spark's casts accept values that are invalid in a trip file (whitespace, ``12d``, a date without a
time, a time zone), so each cast is guarded by a regex that must match the entire string.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_replace,
    when,
)

# Field values that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

# Default timestamp formats for trip files: 2025-01-02 22:19:03.123 and day-first 02.01.2025 22:19.
TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "dd.MM.yyyy HH:mm")

# Regex for each field of a timestamp format. Fractional seconds are optional.
_TIME_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "dd": r"\d\d",
    "HH": r"\d\d",
    "mm": r"\d\d",
    "ss": r"\d\d(?:\.\d{1,6})?",
}
_FORMAT_TOKEN_PATTERN = re.compile(r"('[^']*'|yyyy|MM?|dd?|HH?|mm|ss(?:\.S+)?)")

NUMBER_PATTERN = r"^[+-]?\d++(?:\.\d++)?\z"

# Eighteen digits always fit in a 64-bit integer.
INTEGER = r"^[+-]?\d{1,18}\z"


class ParseOptions(NamedTuple):
    """Timestamp formats and missing-value tokens used to parse input files.

    A format must contain ``yyyy``, ``MM`` and ``dd``, and may contain ``HH``, ``mm`` and ``ss``.
    Other characters are matched literally. ``M``, ``d`` and ``H`` also accept a single digit.
    ``ss`` allows up to six fractional digits; ``ss.SSS`` requires a fraction, with at most one digit
    per ``S``. Single-quoted text, such as ``'T'``, is a literal even if it contains pattern letters.
    """

    time_formats: Sequence[str] = TIME_FORMATS
    missing_tokens: Sequence[str] = MISSING_TOKENS


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(*tokens), text)


def require_parsed(parsed: Column, text: Column, field_name: str) -> Column:
    """Return ``parsed``, or fail the job with an error reporting the raw ``text`` if it is null."""
    message = concat(lit(f"unreadable {field_name}: "), coalesce(text, lit("null")))
    return coalesce(parsed, raise_error(message))


def parse_time(
    text: Column, formats: Sequence[str] = TIME_FORMATS, *, strict: bool = False
) -> Column:
    """Parse a ``timestamp_ntz`` using the first match in ``formats`` (see ``ParseOptions``).

    Unparseable values, including invalid dates, become null, or fail the job if ``strict``.
    Null input returns null in both modes.
    """
    parsed = coalesce(*(_to_iso_string(text, fmt) for fmt in formats)).try_cast(
        "timestamp_ntz"
    )
    return (
        when(text.isNotNull(), require_parsed(parsed, text, "time"))
        if strict
        else parsed
    )


def _to_iso_string(text: Column, time_format: str) -> Column:
    """Rewrite matching text in ISO order for Spark's cast, which unlike its parser needs no zone."""
    pattern = ""
    fields = {"HH": "00", "mm": "00", "ss": "00"}
    group_refs = (f"${group_number}" for group_number in itertools.count(1))
    for index, token in enumerate(_FORMAT_TOKEN_PATTERN.split(time_format)):
        if index % 2 == 0:
            pattern += re.escape(token)
        elif token.startswith("'"):
            pattern += re.escape(token[1:-1] or "'")
        elif fraction_digits := token.count("S"):
            pattern += rf"(\d\d\.\d{{1,{fraction_digits}}})"
            fields["ss"] = next(group_refs)
        else:
            pattern += f"({_TIME_FIELD_PATTERNS.get(token, '[0-9]{1,2}')})"
            fields[token.ljust(2, token[0])] = next(group_refs)
    if fields.keys() != _TIME_FIELD_PATTERNS.keys():
        raise ValueError(f"the time format {time_format!r} lacks a year, month or day")

    anchored_pattern = rf"^{pattern}\z"
    iso_text = regexp_replace(
        text, anchored_pattern, "{yyyy}-{MM}-{dd} {HH}:{mm}:{ss}".format(**fields)
    )
    return when(
        text.rlike(anchored_pattern),
        text if time_format == TIME_FORMATS[0] else iso_text,
    )


def parse_number(text: Column) -> Column:
    """Parse plain decimal notation as a double. Any other input becomes null."""
    return when(text.rlike(NUMBER_PATTERN), text).cast("double")


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer as a bigint. Any other input becomes null."""
    return when(text.rlike(INTEGER), text).cast("bigint")
