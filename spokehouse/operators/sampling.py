"""Deterministic stratified sampling with an exact sample size per stratum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from spokehouse.scratch import materialize

# The top 14 bits of a row's 64-bit hash assign it to one of 16,384 blocks.
_BLOCK_SHIFT = 50


def stratified_sample(
    df: DataFrame, strata: Sequence[str], row_key: str, *, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in`` rows of each stratum, rounded up, adding ``slot`` and ``weight``.

    Rows are hashed on their unique ``row_key`` and those with the lowest hashes are selected.
    Counting rows per hash block first identifies the blocks that contain sampled rows, so only
    those blocks' rows are shuffled.
    """
    hashed = df.withColumn("_lot", xxhash64(lit(seed), row_key)).withColumn(
        "_block", struct(*strata, shiftright("_lot", _BLOCK_SHIFT).alias("number"))
    )
    stratum_window = Window.partitionBy(*(f"_block.{name}" for name in strata))
    total_rows = F.sum("count")
    blocks = (
        hashed.groupBy("_block")
        .count()
        .withColumn(
            "_before",
            total_rows.over(stratum_window.orderBy("_block.number")) - col("count"),
        )
        .withColumn("_size", total_rows.over(stratum_window))
        .withColumn("_quota", expr(f"(_size + {one_in - 1}) DIV {one_in}"))
        .drop("count")
    )
    rank_in_block = row_number().over(
        Window.partitionBy("_block").orderBy("_lot", row_key)
    )
    return (
        hashed.join(materialize(blocks.filter("_before < _quota")), "_block")
        .withColumn("slot", col("_before") + rank_in_block)
        .withColumn("weight", expr("_size / _quota"))
        .filter("slot <= _quota")
        .select(*df.columns, "slot", "weight")
    )
