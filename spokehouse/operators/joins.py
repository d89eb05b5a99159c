"""Joins and unions by column name."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, explode, expr

# Maximum size of the Bloom filter bitmap, in 64-bit words.
BLOOM_FILTER_WORDS = 2**19


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared column names with null-safe equality (inner, left, semi or anti join)."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def anti_join_null_safe(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, treating nulls as equal."""
    return join_null_safe(df, existing_df.select(*keys), keys, "left_anti")


def key_difference(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Return the distinct non-null integers in ``left_keys`` that are not in ``right_keys``.

    Both inputs have a single column. Surrogate keys are dense, so they are first packed into
    bitmaps of 64 keys per word. This shuffles far less data than an anti join and is unaffected by
    hot keys.
    """
    (key_column,) = left_keys.columns

    def to_bitmasks(df: DataFrame, mask_column: str, zero_column: str) -> DataFrame:
        non_null_keys = df.toDF("key").filter("key IS NOT NULL")
        return non_null_keys.selectExpr(
            "key >> 6 AS word",
            f"1L << int(key & 63) AS {mask_column}",
            f"0L AS {zero_column}",
        )

    return (
        to_bitmasks(left_keys, "wanted", "found")
        .unionByName(to_bitmasks(right_keys, "found", "wanted"))
        .groupBy("word")
        .agg(expr("bit_or(wanted) & ~bit_or(found) AS lacking"))
        .filter("lacking <> 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(lacking, bit) = 1")
        .selectExpr(f"(word << 6) + bit AS {key_column}")
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter ``df`` with a Bloom filter built from ``keys_df``, without shuffling ``df``.

    The key columns must have the same names and types in both inputs. The keys are broadcast as a
    bitmap of bounded size. All matching rows are kept, but the false positive rate is about 3% per
    million keys, so an exact match must follow.
    """
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = f"pmod({key_hash} >> 6, {BLOOM_FILTER_WORDS})"
    bit_index = f"int({key_hash} & 63)"
    bitmap = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or(1L << {bit_index}) AS _bits")
    )
    is_bit_set = expr(f"{word_index} = _word AND getbit(_bits, {bit_index}) = 1")
    return df.join(broadcast(bitmap), is_bit_set, "left_semi")


def stack_columns(
    df: DataFrame, columns: Iterable[str], output_column: str
) -> DataFrame:
    """Unpivot the values of ``columns`` into a single ``output_column``."""
    return df.select(explode(array(*columns)).alias(output_column))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)
