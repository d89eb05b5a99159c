"""Tests for column expressions using hand-picked values."""

import math
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql.functions import array, col

from spokehouse.functions import codes, parsing, wallclock
from spokehouse.trips import rescale_coordinates
from tests.builders import make_df, make_staging_df, trip


def apply_to_values(spark, function, values, sql_type="string"):
    df = make_df(spark, f"value {sql_type}", [(value,) for value in values])
    return dict(df.select("value", function(col("value"))).collect())


CASES = {
    codes.as_number: {
        "6483.06": 6483.06,
        "JC013": None,
        "12d": None,
        " 1": None,
        None: None,
    },
    codes.dotless: {
        "6483.06": 648306,
        "5000.10": 500010,
        "-1.2.3": -123,
        "JC013": 0,
        None: 0,
    },
    codes.truncated: {
        "6483.96": 6483,
        "-7.9": -7,
        f"{'9' * 18}.5": 10**18 - 1,
        "x": 0,
        None: 0,
    },
    parsing.parse_number: {
        "-41.60": -41.6,
        "+3": 3,
        "1e3": None,
        "4,5": None,
        "5 ": None,
    },
    parsing.null_if_missing: {"NA": None, "": None, "nan": None, "na": "na", " ": " "},
    parsing.parse_time: {
        "2025-01-01 22:19:03.123": datetime(2025, 1, 1, 22, 19, 3, 123000),
        "02.01.2025 22:19": datetime(2025, 1, 2, 22, 19),
        "09.03.2025 02:30": datetime(2025, 3, 9, 2, 30),
        "29.02.2025 10:00": None,
        "2025-01-01 23:59:60": None,
        "2025-01-01 10:00:00Z": None,
        "0000-01-01 00:00:00": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_conversions(spark, function):
    assert apply_to_values(spark, function, CASES[function]) == CASES[function]


@pytest.mark.parametrize(
    ("function", "text"),
    [(parsing.parse_time, "soon"), (codes.truncated, "JC013"), (codes.truncated, None)],
)
def test_strict_conversion_errors_include_invalid_value(spark, function, text):
    with pytest.raises(Exception, match=f"unreadable .*: {text or 'null'}"):
        apply_to_values(spark, partial(function, strict=True), [text])


def test_strict_parse_time_accepts_null(spark):
    assert apply_to_values(spark, partial(parsing.parse_time, strict=True), [None]) == {
        None: None
    }


def test_calendar_fields_use_iso_week_and_calendar_year(spark):
    expected = {
        datetime(2024, 12, 30, 0, 0, 59, 999000): [30, 1, 12, 2024, 0, 0, 59],
        datetime(2021, 1, 3, 23, 59): [3, 53, 1, 2021, 23, 59, 0],
        datetime(2025, 3, 9, 2, 30): [9, 10, 3, 2025, 2, 30, 0],
    }
    fields = array(*wallclock.calendar_fields("value").values())
    assert (
        apply_to_values(spark, lambda _: fields, expected, "timestamp_ntz") == expected
    )


def test_durations_ignore_daylight_saving(spark):
    times = [(datetime(2025, 3, 9, 2, 30, 0, 250000), datetime(2025, 3, 9, 3, 10))]
    df = make_df(spark, "a timestamp_ntz, b timestamp_ntz", times)
    assert df.select(wallclock.seconds_between("a", "b")).first()[0] == 2399.75


def test_rescale_coordinates_supports_per_column_divisors(spark):
    trips = make_staging_df(spark, trip(1, start_lat=44752149.0, end_lat=4474487634.0))
    rescaled = rescale_coordinates(trips, {"end_lat": 1e8}).first()
    assert (rescaled.start_lat, rescaled.end_lat) == (44.752149, 44.74487634)


def test_time_formats_support_quoted_literals_and_required_fractional_seconds(spark):
    formats = ["yyyy-MM-dd'T'HH:mm:ss.SSS", "'day' d.M.yyyy"]
    expected = {
        "2025-03-09T02:30:01.25": "2025-03-09 02:30:01.25",
        "2025-03-09T02:30:01": None,
        "2025-03-09T02:30:01.2500": None,
        "2025-02-30T02:30:01.25": None,
        "day 9.3.2025": "2025-03-09 00:00:00",
    }
    actual = apply_to_values(
        spark, lambda text: parsing.parse_time(text, formats).cast("string"), expected
    )
    assert actual == expected
