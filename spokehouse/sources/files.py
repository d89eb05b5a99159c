"""Read and write text files as rows of ``file_name``, ``line_id`` and ``line_text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    floor,
    format_string,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    unhex,
    url_decode,
)
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from spokehouse import filesystem
from spokehouse.scratch import ScratchDirectory, materialize


def with_file_metadata(text_df: DataFrame, path: str) -> DataFrame:
    """Add source file metadata to each non-empty line of a batch or streaming scan of ``path``.

    ``file_name`` is relative to ``path`` if that is a directory, or the base name if ``path`` is a
    file or a glob.
    """
    spark = text_df.sparkSession
    file_name = col("_metadata.file_name")
    if filesystem.is_directory(spark, path):
        depth = filesystem.get_fs_and_path(spark, filesystem.qualify_path(spark, path))[
            1
        ].depth()
        prefix_pattern = rf"^[^:]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/"
        file_name = regexp_replace("_metadata.file_path", prefix_pattern, "")
    return text_df.filter("value <> ''").select(
        # Paths are URIs, where "+" is literal. Escape it so it is not decoded as a space.
        url_decode(replace(file_name, lit("+"), lit("%2B"))).alias("file_name"),
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def assign_line_ids(scanned_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Assign each line a ``line_id`` that preserves its order in the file, without a shuffle.

    The ID is the byte offset of the line's split plus its position in the split. A split has
    more bytes than lines, so the ID ranges of two splits never overlap.
    """
    lines = scratch.materialize(
        scanned_df.withColumn("seen", monotonically_increasing_id())
    )
    split_keys = ["file_name", "file_path", "split_start"]
    splits = scratch.materialize(
        lines.groupBy(*split_keys).agg(F.min("seen").alias("first_seen"))
    )

    path_counts = splits.groupBy("file_name").agg(
        count_distinct("file_path").alias("paths")
    )
    duplicate = path_counts.filter("paths > 1").first()
    if duplicate:
        raise ValueError(
            f"several files are named {duplicate.file_name}; read their common folder"
        )

    line_id = expr("split_start + (seen - first_seen) + 1 AS line_id")
    return lines.join(splits, split_keys).select(line_id, "file_name", "line_text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty lines from a file, a glob, or a directory (recursively)."""
    text_df = spark.read.option("recursiveFileLookup", True).text(str(path))
    return assign_line_ids(
        with_file_metadata(text_df, str(path)), ScratchDirectory(spark)
    )


def read_csv(spark: SparkSession, path: str, *, infer_types: bool = False) -> DataFrame:
    """Read CSV files that share a header, as strings or with a schema inferred from all rows.

    Intended for exploration: inference reads the station code ``4275.20`` as the number 4275.2.
    """
    # With the default nullValue, a quoted empty string would be read as null, like an unquoted one.
    reader = spark.read.options(
        header=True, escape='"', enforceSchema=False, nullValue="\0"
    )
    df = reader.option("inferSchema", infer_types).csv(str(path))
    # Inference yields TimestampType, which would shift values in a daylight-saving gap.
    fields = (
        (
            StructField(field.name, TimestampNTZType())
            if field.dataType == TimestampType()
            else field
        )
        for field in df.schema
    )
    return reader.schema(StructType(list(fields))).csv(str(path))


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write CSV files, each with a header, to ``output_dir``, which must not already exist."""
    df.write.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(str(output_dir))


def restore_files(
    lines: DataFrame, output_dir: str, lines_per_part: int = 100_000
) -> None:
    """Restore archived lines as CSV files in ``output_dir``, which must not already exist.

    Each file becomes a subdirectory of part files that repeat its header, so large files are
    written in parallel. ``original_file_name`` maps a part's name back to its source file.
    """
    non_empty_df = lines.filter("line_text <> ''")
    file_stats = non_empty_df.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        expr("(double(max(line_id)) - double(min(line_id)) + 1) / count(*) AS spacing"),
    )
    position = expr("(double(line_id) - double(header_id)) / spacing")
    part_id = format_string("%09d", floor(position / lines_per_part))
    chunked_df = non_empty_df.join(materialize(file_stats), "file_name").withColumn(
        "part", part_id
    )

    headers = chunked_df.filter("line_id = header_id").drop("part")
    part_headers = (
        chunked_df.select("file_name", "part").distinct().join(headers, "file_name")
    )
    (
        chunked_df.filter("line_id > header_id")
        .unionByName(part_headers)
        .withColumn("delivery", F.hex("file_name"))
        .repartition("delivery", "part")
        .sortWithinPartitions("delivery", "part", "line_id")
        .select("delivery", "part", "line_text")
        .write.partitionBy("delivery", "part")
        .text(output_dir)
    )


def original_file_name(part_name_col: str) -> Column:
    """Decode the original file name from the name of a part written by ``restore_files``."""
    return unhex(regexp_extract(part_name_col, "^delivery=([0-9A-F]*)/", 1)).cast(
        "string"
    )
