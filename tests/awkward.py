"""Generate random tables from small pools of edge-case values, so ties and collisions are common.

All data here, including the deliberately corrupted CSV lines, is synthetic.
"""

from __future__ import annotations

import csv
import math
from datetime import datetime, timedelta
from random import Random

from spokehouse.schema import DIMENSION_KEYS, TRIP_COLUMNS, TRIP_COORDINATES, TRIP_TIMES
from tests.builders import APRIL, FEBRUARY, MARCH, make_csv_lines, make_line_records

STATION_CODES = [
    *(
        "4275.20",
        "4275.2",
        "4275.96",
        "42752.0",
        "-7.50",
        "+7",
        "0",
        "1.2.3",
        "9" * 18,
        "9" * 19,
    ),
    *(
        "QX013",
        "qx013",
        "41d",
        " 12",
        "12 ",
        "",
        "１２",
        "Ω",
        "\U0001f6b2",
        "～",
        "Unknown",
    ),
]
STATION_NAMES = [
    "Alder St",
    "alder st",
    'Pier "7", East',
    "Yard \\",
    "Unknown",
    "",
    "QX013",
    "é" * 101,
]
TYPE_VALUES = [
    "member",
    "Member",
    "member ",
    "casual",
    "CASUAL",
    "ÉLÈVE",
    "",
    "x" * 21,
    None,
]
COORDINATES = [
    *(
        (44.3, -41.6),
        (44.3, -41.6),
        (44.3005, -41.6),
        (44.301, -41.601),
        (44.304, -41.598),
    ),
    *((0.0, 0.0), (0.0, 0.0005), (89.9995, 10.0), (89.9996, -170.0), (10.0, 179.9996)),
    *((10.0, -179.9997), (44311232.0, -4161914.0), (None, -41.6), (None, None)),
]

# An ISO year boundary, New York's DST gap and overlap, a clock reset, and a pre-epoch time.
TIMESTAMPS = [
    datetime(2024, 12, 29, 23, 59),
    datetime(2025, 3, 9, 1, 59),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 0, 59, 30),
    datetime(2001, 1, 1),
    datetime(1969, 12, 31, 23, 49),
]
# Boundary values at and around the thresholds that the jobs use.
OFFSET_SECONDS = [
    0,
    0,
    0.000001,
    59.999999,
    60,
    60.000001,
    120,
    600,
    600.5,
    3600,
    86400,
    259200,
    -60,
]

INVALID_FIELD_VALUES = {
    "started_at": [
        "2025-02-30 10:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01",
        "1.1.2025 10:00",
    ],
    "ended_at": [
        "2025-01-01T10:00:00",
        "2025-01-01 10:00:00.1234567",
        "31.04.2025 10:00",
        " NA",
    ],
    "start_lat": ["44,3", "1e5", ".5", "5.", " 44.3", "12d", "Infinity", "٤٤"],
    "end_station_name": ["n" * 256, '"' * 9000],
    "ride_id": ["r" * 51],
}


def tables(seed: int, size: int = 400) -> dict[str, list[dict]]:
    """Generate rows for each of the eight input tables."""
    rng = Random(seed)
    return {
        "stg_trips": _staged(rng, size),
        "flat_trips": _generate_flat_trips(rng, size // 4),
        "trip_csv": make_line_records(_generate_csv_files(rng, size // 8)),
        **_generate_star_schema(rng, size),
    }


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.08 else value


def _add_random_offset(rng: Random, ts: datetime) -> datetime:
    return ts + timedelta(seconds=rng.choice(OFFSET_SECONDS))


def _generate_ride_id(rng: Random, size: int) -> str | None:
    edge_case_id = rng.choice(["7A10C4E92B5D3F68", "7a10c4e92b5d3f68", ""])
    return _maybe_null(
        rng, edge_case_id if rng.random() < 0.03 else f"R{rng.randrange(size * 2)}"
    )


def _generate_trips(rng: Random, size: int) -> list[dict]:
    rows: list[dict] = []
    while len(rows) < size:
        start = _add_random_offset(rng, rng.choice(TIMESTAMPS))
        row = {
            "ride_id": _generate_ride_id(rng, size),
            "rideable_type": rng.choice(
                ["classic_bike", "Classic_Bike", "cargo", None]
            ),
            "member_casual": rng.choice(TYPE_VALUES),
            "started_at": _maybe_null(rng, start),
            "ended_at": _maybe_null(rng, _add_random_offset(rng, start)),
        }
        for endpoint in ("start", "end"):
            rare_code = f"S{rng.randrange(size // 4)}"
            code = rng.choice(
                [
                    STATION_CODES[0],
                    STATION_CODES[0],
                    rng.choice(STATION_CODES),
                    rare_code,
                ]
            )
            name = (
                f"Stop {rng.randrange(size)}"
                if code == rare_code
                else rng.choice(STATION_NAMES)
            )
            row[f"{endpoint}_station_id"] = _maybe_null(rng, code)
            row[f"{endpoint}_station_name"] = _maybe_null(rng, name)
            row[f"{endpoint}_lat"], row[f"{endpoint}_lng"] = rng.choice(COORDINATES)
        rows.append(row)
        if rng.random() < 0.25:
            overrides = rng.choice(
                [{}, {"ride_id": row["ride_id"]}, {"ended_at": start}]
            )
            rows.append({**rng.choice(rows), **overrides})
    return rows


def _keys(rng: Random, count: int) -> list[int]:
    """Generate distinct 64-bit keys: a mix of consecutive, negative and widely spaced values."""
    sparse_keys = [rng.randrange(-(2**61), 2**61) for _ in range(count)]
    return rng.sample([*range(1720, 1720 + count), *sparse_keys], count)


def _staged(rng: Random, size: int) -> list[dict]:
    rows = _generate_trips(rng, size)
    return [
        {**row, "src_row": key, "batch_date": rng.choice([FEBRUARY, MARCH, APRIL])}
        for row, key in zip(rows, _keys(rng, len(rows)))
    ]


def _generate_flat_trips(rng: Random, size: int) -> list[dict]:
    extreme_values = [
        math.nan,
        math.inf,
        -math.inf,
        99.999,
        100.0,
        -1000.0,
        999999999999999.9,
        1e15,
    ]
    rows = _generate_trips(rng, size)
    corrupted_rows = [
        {**row, rng.choice(TRIP_COORDINATES): rng.choice(extreme_values)}
        for row in rows
    ]
    return [
        *rows,
        *corrupted_rows,
        *({**rows[0], "end_lat": value} for value in (None, math.nan)),
    ]


def _generate_csv_files(rng: Random, size: int) -> dict[str, list[str]]:
    def generate_valid_rows(count: int = size) -> list[dict]:
        rows = [
            row
            for row in _generate_trips(rng, count)
            if len(row["member_casual"] or "") <= 20
        ]
        null_markers = ["", "NA", "N/A", "NULL", "null", "NaN", "nan"]
        return [
            {
                name: rng.choice(null_markers) if value is None else value
                for name, value in row.items()
            }
            for row in rows
        ]

    def format_day_first(row: dict) -> dict:
        timestamp_cols = [
            name for name in TRIP_TIMES if isinstance(row[name], datetime)
        ]
        return {
            **row,
            **{name: f"{row[name]:%d.%m.%Y %H:%M}" for name in timestamp_cols},
        }

    header, line = make_csv_lines(generate_valid_rows()[0])
    invalid_rows = [
        {**generate_valid_rows()[0], name: text}
        for name in INVALID_FIELD_VALUES
        for text in INVALID_FIELD_VALUES[name]
    ]
    malformed_lines = [
        header,
        f"{line},",
        line.rpartition(",")[0],
        f'"{line}',
        f'x"{line}',
        " ",
        '""x',
    ]
    return {
        "b, late+odd %20 ü/.csv": [
            "",
            *make_csv_lines(*generate_valid_rows()),
            "",
            "," * 12,
        ],
        "a.csv": make_csv_lines(
            *generate_valid_rows(),
            columns=rng.sample(list(TRIP_COLUMNS), len(TRIP_COLUMNS)),
        ),
        "quoted.csv": make_csv_lines(
            *map(format_day_first, generate_valid_rows()), quoting=csv.QUOTE_ALL
        ),
        "spoiled.csv": [
            *make_csv_lines(*generate_valid_rows(), *invalid_rows),
            *malformed_lines,
        ],
        "foreign.csv": [header.replace("rideable_type", "vehicle"), line],
        "doubled.csv": [header.replace("end_lat", "end_lng"), line],
        "headless.csv": [line, header, line],
        "header_only.csv": [header],
        "blank.csv": [""],
    }


def _generate_star_schema(rng: Random, size: int) -> dict[str, list[dict]]:
    times = []
    for key in _keys(rng, size // 2):
        ts = _maybe_null(
            rng,
            _add_random_offset(rng, rng.choice([*TIMESTAMPS, *[TIMESTAMPS[1]] * 8])),
        )
        times.append(
            {"time_key": key, "ts": ts, "clock_hour": _maybe_null(rng, ts and ts.hour)}
        )
    stations = [
        {
            "station_key": key,
            "station_code": code,
            "station_name": _maybe_null(rng, rng.choice(STATION_NAMES)),
            **dict(zip(("latitude", "longitude"), rng.choice(COORDINATES))),
        }
        for key, code in zip(_keys(rng, 15), rng.sample(STATION_CODES, 15))
    ]
    riders = [
        {"rider_key": key, "rider_type": rng.choice(TYPE_VALUES)}
        for key in _keys(rng, 6)
    ]
    bikes = [
        {"bike_key": key, "bike_type": rng.choice(TYPE_VALUES[-3:])}
        for key in _keys(rng, 5)
    ]
    dimensions = {"time": times, "station": stations, "rider": riders, "bike": bikes}

    def sample_foreign_key(column: str) -> int | None:
        dimension = column.split("_")[-2]
        valid_keys = [
            member[f"{dimension}_key"] for member in dimensions[dimension][1:]
        ]
        return rng.choices(
            [None, 404, valid_keys[0], rng.choice(valid_keys)], [1, 1, 6, 16]
        )[0]

    facts: list[dict] = []
    for key in _keys(rng, size):
        fact = {column: sample_foreign_key(column) for column in DIMENSION_KEYS}
        if facts and rng.random() < 0.1:
            fact = rng.choice(facts)
        facts.append({**fact, "trip_key": key, "ride_id": _generate_ride_id(rng, size)})
    return {
        "stored_fact": facts,
        **{f"stored_{name}": rows for name, rows in dimensions.items()},
    }
