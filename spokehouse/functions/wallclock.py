"""Wall-clock timestamp arithmetic that is independent of the session time zone.

``date_trunc``, ``date_format``, ``timestampdiff`` and ``unix_micros`` first convert a
``timestamp_ntz`` to an instant, which shifts timestamps that fall in a daylight-saving gap. The
expressions here are their time-zone-independent equivalents.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    dayofmonth,
    expr,
    hour,
    lit,
    minute,
    month,
    second,
    substring_index,
    to_date,
    weekday,
    weekofyear,
    year,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def _seconds_between_sql(start: str, end: str) -> str:
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def seconds_between(start: str, end: str) -> Column:
    """Return the fractional seconds from the ``start`` timestamp column to ``end``."""
    return expr(f"CAST({_seconds_between_sql(start, end)} AS DOUBLE)")


def micros_between(start: str, end: str) -> Column:
    """Return the whole microseconds from the ``start`` timestamp column to ``end``."""
    return expr(
        f"CAST({_seconds_between_sql(start, end)} * {MICROS_PER_SECOND} AS BIGINT)"
    )


def epoch_micros(ts: str) -> Column:
    """Return wall-clock microseconds since the epoch, preserving ordering and differences."""
    return micros_between("TIMESTAMP_NTZ '1970-01-01 00:00:00'", ts)


def calendar_fields(ts: str) -> dict[str, Column]:
    """Return the time dimension attributes, using the calendar year rather than the ISO year."""
    return {
        "cal_day": dayofmonth(ts),
        "iso_week": weekofyear(ts),
        "cal_month": month(ts),
        "cal_year": year(ts),
        "clock_hour": hour(ts),
        "clock_minute": minute(ts),
        "clock_second": second(ts),
    }


def format_month(ts: str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return substring_index(to_date(ts).cast("string"), "-", 2)


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def is_weekend(day: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(day) >= 5
