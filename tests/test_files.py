"""Tests for reading and writing files on disk. The malformed lines are synthetic test data."""

import gzip
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import col

from spokehouse.functions.parsing import ParseOptions
from spokehouse.quality.deliveries import (
    AUDIT_FAILED_LINES,
    audit_lines,
    parse_with_inferred_types,
    time_formats,
)
from spokehouse.schema import FLAT_TRIPS
from spokehouse.sources.files import (
    read_csv,
    read_lines,
    restore_files,
    original_file_name,
    write_csv,
)
from spokehouse.sources.folder import read_table
from spokehouse.sources.trip_csv import split_fields, parse_text_records, cast_records
from tests.builders import make_csv_lines, make_lines_df, make_df, settings, trip
from tests.compare import assert_same_rows, collect_sorted_rows


def group_lines_by_file(lines_df):
    lines_by_file = {}
    for file_name, _, text in collect_sorted_rows(
        lines_df.select("file_name", "line_id", "line_text")
    ):
        lines_by_file.setdefault(file_name, []).append(text)
    return lines_by_file


def test_split_fields_follows_rfc_4180(spark):
    expected = {
        "a, b,,\\": ["a", " b", "", "\\"],
        '"a,b","say ""hi""","","""",c\\': ["a,b", 'say "hi"', "", '"', "c\\"],
        '"\\",': ["\\", ""],
        '"' + '""x' * 50_000 + '"': ['"x' * 50_000],
        '"open,end': None,
        'in"side,b': None,
        '"closed" ,b': None,
    }
    lines_df = make_df(spark, "line string", zip(expected))
    assert (
        dict(lines_df.select("line", split_fields(col("line"))).collect()) == expected
    )


def test_split_fields_accepts_all_and_only_well_formed_lines(spark):
    def generate_strings(max_length):
        return [
            "".join(chars)
            for n in range(max_length + 1)
            for chars in product('a,"', repeat=n)
        ]

    max_length = 7
    encoded_fields = {
        '"' + text.replace('"', '""') + '"': text
        for text in generate_strings(max_length - 2)
    }
    encoded_fields |= {"a" * n: "a" * n for n in range(max_length + 1)}
    expected = dict.fromkeys(generate_strings(max_length))
    stack = [(encoded, [text]) for encoded, text in encoded_fields.items()]
    while stack:
        line, fields = stack.pop()
        if len(line) <= max_length:
            expected[line] = fields
            stack += [
                (f"{line},{encoded}", [*fields, text])
                for encoded, text in encoded_fields.items()
            ]

    lines_df = make_df(spark, "line string", zip(expected))
    assert (
        dict(lines_df.select("line", split_fields(col("line"))).collect()) == expected
    )


def test_read_lines_preserves_order_across_input_splits(spark, tmp_path):
    lines = [str(number * 7919 % 10_007) for number in range(3000)]
    (tmp_path / "may").mkdir()
    (tmp_path / "may" / "a+b ü.csv").write_text(
        "﻿" + "\r\n\r\n".join(lines), encoding="utf-8"
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_lines(spark, tmp_path)
    assert group_lines_by_file(lines_df) == {
        "may/a+b ü.csv": lines,
        "packed.csv.gz": lines,
    }


def test_read_lines_rejects_duplicate_file_names(spark, tmp_path):
    for month in ("may", "june"):
        (tmp_path / month).mkdir()
        (tmp_path / month / "rides.csv").write_text(month)
    assert group_lines_by_file(read_lines(spark, tmp_path / "may" / "rides.csv")) == {
        "rides.csv": ["may"]
    }
    with pytest.raises(ValueError, match="several files are named rides.csv"):
        read_lines(spark, tmp_path / "*" / "rides.csv")


def test_restore_files_splits_large_file_and_repeats_header(spark, tmp_path):
    archived_df = make_lines_df(
        spark, {"a/b.csv": ["", "head", "one", "two", "three"]}, step=400_000
    )
    restore_files(archived_df, str(tmp_path / "out"), lines_per_part=2)
    lines_df = read_lines(spark, tmp_path / "out")
    assert list(group_lines_by_file(lines_df).values()) == [
        ["head", "one"],
        ["head", "two", "three"],
    ]
    assert collect_sorted_rows(
        lines_df.select(original_file_name("file_name")).distinct()
    ) == [("a/b.csv",)]


def test_schema_inference_corrupts_codes_but_preserves_timestamps(spark, tmp_path):
    row = ("4275.20", ' Pier "7", \\ ', datetime(2025, 3, 9, 2, 30))
    write_csv(
        make_df(spark, "code string, name string, ts timestamp_ntz", [row]),
        tmp_path / "out",
    )
    assert collect_sorted_rows(read_csv(spark, tmp_path / "out")) == [
        (*row[:2], "2025-03-09 02:30:00.000000")
    ]
    assert collect_sorted_rows(read_csv(spark, tmp_path / "out", infer_types=True)) == [
        (4275.2, *row[1:])
    ]


def test_flat_table_round_trips_through_csv(spark, data_dir, tmp_path):
    flat_df = read_table(spark, data_dir, FLAT_TRIPS)
    write_csv(flat_df, tmp_path / "out")
    round_trip_df = read_csv(spark, tmp_path / "out", infer_types=True)
    assert round_trip_df.dtypes == flat_df.dtypes
    assert_same_rows(collect_sorted_rows(round_trip_df), collect_sorted_rows(flat_df))


def test_types_are_inferred_per_file(spark):
    numeric_trip = trip(1, ride_id="007", start_station_id="4275.20")
    files = {
        "mixed.csv": make_csv_lines(numeric_trip, trip(2)),
        "numeric.csv": make_csv_lines(numeric_trip),
    }
    records = parse_with_inferred_types(make_lines_df(spark, files))
    assert collect_sorted_rows(
        records.select("file_name", "ride_id", "start_station_id", "started_at")
    ) == [
        ("mixed.csv", "007", "4275.20", numeric_trip["started_at"]),
        ("mixed.csv", "R2", "A", trip(2)["started_at"]),
        ("numeric.csv", "7", "4275.2", numeric_trip["started_at"]),
    ]


def test_time_formats_and_null_tokens_are_configurable(spark):
    options = ParseOptions(
        ["yyyy-MM-ddTHH:mm:ss", "d.M.yyyy (H:mm)", "yyyyMMdd"], ["-"]
    )
    times = [
        "2025-03-09T02:30:00.5",
        "9.3.2025 (2:30)",
        "20250309",
        "-",
        "2025-03-09 02:30:00",
    ]
    csv_lines = make_csv_lines(
        *(trip(1, ride_id="NA", started_at=time, ended_at="-") for time in times)
    )
    records = parse_text_records(
        make_lines_df(spark, {"a.csv": csv_lines}), notation=options
    )
    typed_df = cast_records(records, options).select(
        "line_id", "ride_id", "started_at", "defect"
    )
    assert [row[1:] for row in collect_sorted_rows(typed_df)] == [
        ("NA", datetime(2025, 3, 9, 2, 30, 0, 500_000), None),
        ("NA", datetime(2025, 3, 9, 2, 30), None),
        ("NA", datetime(2025, 3, 9), None),
        ("NA", None, None),
        ("NA", None, "bad_time"),
    ]


def test_invalid_lines_are_recorded_by_audit_and_fail_strict_parsing(spark, warehouse):
    csv_lines = make_csv_lines(trip(1), trip(2, ended_at="teatime"))
    lines_df = make_lines_df(spark, {"a.csv": csv_lines}, step=1)
    audit_lines(lines_df, warehouse)
    assert collect_sorted_rows(warehouse.read(AUDIT_FAILED_LINES)) == [
        ("a.csv", 2, csv_lines[2], "bad_time")
    ]
    with pytest.raises(Exception, match="unreadable time: teatime"):
        time_formats(lines_df, strict=True).collect()
