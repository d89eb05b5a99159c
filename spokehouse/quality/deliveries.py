"""Data quality checks on raw CSV files before they are loaded."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    when,
)

from spokehouse.functions import parsing
from spokehouse.plans.extract import REJECTED_LINES
from spokehouse.schema import TRIP_COLUMNS, TRIP_TIMES
from spokehouse.scratch import materialize
from spokehouse.sources.trip_csv import parse_text_records, cast_records
from spokehouse.sources.warehouse import Warehouse

AUDIT_FAILED_LINES = replace(REJECTED_LINES, name="lines_failing_audit")


def _unpivot_fields(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot well-formed lines to one row per line and column, with the raw value in ``text``."""
    well_formed = parse_text_records(lines).filter("defect IS NULL")
    return well_formed.unpivot("file_name", columns, "column_name", "text")


def audit_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count each file's data lines by ``outcome``: ``valid`` or the rejection reason.

    Overwrites ``lines_failing_audit`` with the invalid lines from this audit.
    """
    audited = cast_records(parse_text_records(lines)).selectExpr(
        "file_name",
        "defect",
        "if(defect IS NULL, NULL, struct(line_id, line_text)) AS line",
    )
    audited = materialize(audited)
    warehouse.replace(
        AUDIT_FAILED_LINES, audited.filter("defect IS NOT NULL").select("*", "line.*")
    )
    outcome = coalesce("defect", lit("valid")).alias("outcome")
    return audited.groupBy("file_name", outcome).agg(count("*").alias("line_count"))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the type of each column in each file from all of its values.

    ``lost_zeros`` counts the values that would lose trailing zeros. For example, parsing the
    station code ``4275.20`` as a number gives ``4275.2``, which is a different station.
    """
    text = col("text")
    type_counts = (
        _unpivot_fields(lines, list(TRIP_COLUMNS))
        .withColumn("is_number", text.rlike(parsing.NUMBER_PATTERN))
        .groupBy("file_name", "column_name")
        .agg(
            count(text).alias("present"),
            count_if("is_number").alias("numbers"),
            count_if(col("is_number") & text.rlike(parsing.INTEGER)).alias("integers"),
            count_if(col("is_number") & text.endswith("0") & text.contains(".")).alias(
                "zeros"
            ),
        )
    )
    inferred_type = (
        when(expr("present = 0"), "empty")
        .when(expr("integers = present"), "integer")
        .when(expr("numbers = present"), "decimal")
        .otherwise("text")
    )
    return type_counts.select(
        "file_name",
        "column_name",
        inferred_type.alias("inferred_type"),
        "present",
        when(inferred_type == "decimal", col("zeros")).otherwise(0).alias("lost_zeros"),
    )


def parse_with_inferred_types(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into staging records using per-file schema inference.

    A string column that is entirely numeric in a file is parsed as numbers and cast back to string,
    reproducing the data loss that ``infer_column_types`` counts. Unparseable values become null.
    """
    string_columns = [
        name for name, sql_type in TRIP_COLUMNS.items() if sql_type == "string"
    ]
    types = map_from_entries(collect_list(struct("column_name", "inferred_type")))
    schemas = materialize(
        infer_column_types(lines).groupBy("file_name").agg(types.alias("types"))
    )

    def round_trip_cast(name: str) -> Column:
        inferred_type = col("types")[name]
        text = col(name)
        return (
            when(inferred_type == "integer", parsing.parse_integer(text).cast("string"))
            .when(inferred_type == "decimal", parsing.parse_number(text).cast("string"))
            .otherwise(text)
        )

    records = cast_records(
        parse_text_records(lines).filter("defect IS NULL"), lenient=True
    )
    converted = {name: round_trip_cast(name) for name in string_columns}
    records = records.join(schemas, "file_name").withColumns(converted)
    return records.select("file_name", "line_id", *TRIP_COLUMNS)


def time_formats(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Profile timestamp formats, value range and parse failures per file and timestamp column.

    With ``strict``, the first unparseable timestamp fails the job instead of being counted.
    """
    text = col("text")
    raw_timestamps = _unpivot_fields(lines, list(TRIP_TIMES))
    parsed = raw_timestamps.withColumn("ts", parsing.parse_time(text, strict=strict))
    is_iso = text.contains("-")
    format_stats = parsed.groupBy("file_name", "column_name").agg(
        count_if(isnotnull("ts") & is_iso).alias("iso_values"),
        count_if(isnotnull("ts") & ~is_iso).alias("dotted_values"),
        count_if(text.isNull()).alias("missing_values"),
        count_if(text.isNotNull() & isnull("ts")).alias("unreadable_values"),
        F.min("ts").alias("earliest"),
        F.max("ts").alias("latest"),
    )
    return format_stats.withColumn("strict_ok", col("unreadable_values") == 0)
