"""Streaming sources for staged trips."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from spokehouse import filesystem
from spokehouse.schema import STAGING
from spokehouse.scratch import ScratchDirectory

# Approximate micro-batch size when processing a backlog.
MICRO_BATCH_BYTES = 64 * 2**30


def read_trip_stream(
    spark: SparkSession, path: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Stream staged trips from one Parquet file, or from a directory's existing and new files."""
    if not filesystem.is_directory(spark, path):
        # Spark only streams directories and globs, so use a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    return reader.schema(STAGING.ddl).parquet(path)


def replay_in_order(staged_df: DataFrame, pieces: int = 2) -> Iterator[DataFrame]:
    """Replay stored trips in arrival order, regardless of their order in storage.

    Yields the same stream after appending each ``src_row`` range to it. Let the job catch up before
    advancing the iterator, since Spark may pick up the files of one range in any order.
    """
    source_dir = ScratchDirectory(staged_df.sparkSession).folder
    fractions = [i / pieces for i in range(1, pieces + 1)]
    quantiles = staged_df.agg(percentile_approx("src_row", fractions, 1000)).collect()[
        0
    ][0]
    for low, high in pairwise([None, *sorted(set((quantiles or [])[:-1])), None]):
        chunk_df = staged_df if low is None else staged_df.filter(col("src_row") > low)
        chunk_df = chunk_df if high is None else chunk_df.filter(col("src_row") <= high)
        chunk_df.write.mode("append").parquet(source_dir)
        yield read_trip_stream(staged_df.sparkSession, source_dir)
