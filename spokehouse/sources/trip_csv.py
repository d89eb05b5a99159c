"""Parse trip CSV files from a DataFrame of lines: ``file_name``, ``line_id`` and ``line_text``.

Spark's CSV reader applies one header to all files by position and silently repairs bad quoting.
Column order varies between source files, and malformed lines must be rejected and reported, so
fields are split with string functions and mapped to columns using each file's own header. A file's
lines may span any number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    expr,
    get,
    isnull,
    lit,
    min_by,
    regexp_replace,
    replace,
    sort_array,
    split,
    substr,
    transform,
    when,
)

from spokehouse.functions.digests import content_digest
from spokehouse.functions.parsing import (
    ParseOptions,
    null_if_missing,
    parse_number,
    parse_time,
)
from spokehouse.operators.constraints import exceeds_length_limits
from spokehouse.schema import (
    STAGING_MAX_LENGTHS,
    TRIP_COLUMNS,
    TRIP_COORDINATES,
    TRIP_TIMES,
)
from spokehouse.scratch import materialize

# An RFC 4180 field and its trailing comma: either quoted, with inner quotes doubled, or unquoted.
_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|([^,"]*+)),'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is invalid."""
    terminated = concat(line, lit(","))
    # Fields never contain a newline, so it is safe to use as a temporary delimiter.
    delimited = regexp_replace(terminated, _FIELD_PATTERN, "\n$1$2")
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"^(?:{_FIELD_PATTERN})++\z"), split(unquoted, "\n")
    )


def parse_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``header_id``, ``last_id``, ``digest`` and ``layout``.

    The header is the first non-empty line. ``layout`` holds the position of each trip column, and
    is null unless the header contains exactly those columns.
    """
    file_stats_df = (
        lines_df.filter("line_text <> ''")
        .groupBy("file_name")
        .agg(
            F.min("line_id").alias("header_id"),
            F.max("line_id").alias("last_id"),
            content_digest("line_text"),
        )
    )
    # Split only the first line in each file that contains a known column name.
    header_candidates_df = (
        lines_df.filter(col("line_text").contains("start_station_name"))
        .groupBy("file_name")
        .agg(
            F.min("line_id").alias("header_id"),
            min_by("line_text", "line_id").alias("header"),
        )
        .withColumn("names", split_fields(col("header")))
    )
    positions = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in TRIP_COLUMNS
    )
    layouts_df = header_candidates_df.filter(
        sort_array("names") == lit(sorted(TRIP_COLUMNS))
    ).selectExpr("file_name", "header_id", f"array({positions}) AS layout")
    return file_stats_df.join(layouts_df, ["file_name", "header_id"], "left")


def parse_text_records(
    lines_df: DataFrame,
    headers_df: DataFrame | None = None,
    notation: ParseOptions = ParseOptions(),
) -> DataFrame:
    """Parse each data line of the files in ``headers_df`` into string-typed trip columns.

    Missing values become null and nothing is trimmed. ``defect`` is ``bad_header``, ``malformed``
    (invalid quoting or the wrong number of fields), or null for well-formed lines.
    Materialize ``headers_df`` first so that Spark knows whether it is small enough to broadcast.
    """
    if headers_df is None:
        headers_df = materialize(parse_file_headers(lines_df))
    data_lines_df = lines_df.join(headers_df, "file_name").filter(
        "line_id > header_id AND line_text <> ''"
    )
    defect = when(isnull("layout"), "bad_header").when(
        ~array_size("fields").eqNullSafe(len(TRIP_COLUMNS)), "malformed"
    )
    # Transforming one array, instead of using an expression per column, keeps the generated code
    # small enough for the JVM to compile.
    ordered_fields = transform("layout", lambda position: get("fields", position))
    values = transform(
        ordered_fields, lambda text: null_if_missing(text, notation.missing_tokens)
    )
    columns = {
        name: expr(f"values[{index}]") for index, name in enumerate(TRIP_COLUMNS)
    }
    return (
        data_lines_df.withColumn("fields", split_fields(col("line_text")))
        .withColumns({"values": values, "defect": defect})
        .withColumns(columns)
        .drop("fields", "layout", "values")
    )


def cast_records(
    records_df: DataFrame,
    notation: ParseOptions = ParseOptions(),
    *,
    lenient: bool = False,
) -> DataFrame:
    """Cast the timestamp and coordinate columns of string-typed records.

    For well-formed lines, ``defect`` is set to the first failed check: ``bad_time``, ``bad_number``
    or ``too_long``. If ``lenient``, these checks are skipped and unparseable values are left null.
    """
    parsers = {
        **dict.fromkeys(
            TRIP_TIMES, lambda text: parse_time(text, notation.time_formats)
        ),
        **dict.fromkeys(TRIP_COORDINATES, parse_number),
    }
    raw_columns = {name: f"{name}_text" for name in parsers}
    typed_df = records_df.withColumnsRenamed(raw_columns).withColumns(
        {name: parse(col(raw_columns[name])) for name, parse in parsers.items()}
    )

    def has_parse_error(names: tuple[str, ...]) -> Column:
        return expr(
            " OR ".join(
                f"({n} IS NULL AND {raw_columns[n]} IS NOT NULL)" for n in names
            )
        )

    if not lenient:
        value_defect = (
            when(has_parse_error(TRIP_TIMES), "bad_time")
            .when(has_parse_error(TRIP_COORDINATES), "bad_number")
            .when(exceeds_length_limits(STAGING_MAX_LENGTHS), "too_long")
        )
        typed_df = typed_df.withColumn("defect", coalesce("defect", value_defect))
    return typed_df.drop(*raw_columns.values())
