"""SimHash fingerprints and near-duplicate search within a Hamming radius.

Each distinct lowercased word of a text casts a weighted vote on every bit: for the bits set in its
64-bit hash and against the others. Words are weighted by length, so short stop words count least
and no corpus statistics are needed (Charikar, 2002).

The search splits the bits into blocks. Fingerprints within the radius differ in at most ``radius``
blocks, so each combination of ``blocks - radius`` blocks is the key of its own table, and only
fingerprints with the same key are compared (Manku et al., 2007). No Python code runs on the executors.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_count,
    ceil,
    col,
    count,
    expr,
    lower,
    lpad,
    split,
    struct,
    xxhash64,
)

from spokehouse.llm.frames import nest_columns, unnest_columns
from spokehouse.operators.lookups import SkewAwareLookup, build_duplicate_key_lookup
from spokehouse.scratch import ScratchDirectory, materialize

FINGERPRINT_BITS = 64

# Fingerprints with the same key in a table are compared in chunks of roughly this size.
CHUNK_FINGERPRINTS = 512


def fingerprint(
    docs: DataFrame,
    *,
    key_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Return the ``key_columns`` and the ``fingerprint`` of the full text for each input row.

    Tied bits are 0, so a text that is null or has no words gets fingerprint 0. Keys may be null or
    duplicated. Empty input gives empty output.
    """
    terms = array_distinct(split(lower(text_column), r"\s+"))
    terms_df = docs.select(
        struct(*key_columns).alias("row"),
        xxhash64(text_column).alias("text_hash"),
        terms.alias("terms"),
    ).selectExpr("row", "text_hash", "posexplode_outer(terms) AS (place, term)")
    terms_df = terms_df.selectExpr(
        "*", "xxhash64(term) AS hash", "coalesce(length(term), 0) AS weight"
    )

    # Map-side partial aggregation sums the votes, so only one row per text is shuffled.
    bit_sums = (
        expr(f"sum(-(hash >> {bit} & 1) & weight) AS ayes{bit}")
        for bit in range(FINGERPRINT_BITS)
    )
    bit_sums_df = terms_df.groupBy("row", "text_hash").agg(
        expr("count_if(coalesce(place, 0) = 0) AS copies"),
        expr("sum(weight) AS total"),
        *bit_sums,
    )
    bits_sql = " | ".join(
        f"if(2 * ayes{bit} > total, 1L << {bit}, 0L)" for bit in range(FINGERPRINT_BITS)
    )
    fingerprints_df = bit_sums_df.selectExpr(
        "row", f"{bits_sql} AS bits", "explode(sequence(1, copies))"
    )
    return unnest_columns(fingerprints_df, fingerprint=col("bits"))


def hamming_similarity(bits: Column, other: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - bit_count(bits.bitwiseXOR(other)) / FINGERPRINT_BITS


def to_hex(bits: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(bits), FINGERPRINT_BITS // 4, "0"))


def find_near_pairs(rows: DataFrame, *, radius: int = 3, blocks: int = 6) -> DataFrame:
    """Return each pair of distinct fingerprints within the radius once, with its Hamming distance.

    Null fingerprints are ignored. The number of pairs is quadratic in the size of a near-duplicate
    cluster; ``count_neighbours`` avoids listing them.
    """
    with ScratchDirectory(rows.sparkSession) as scratch:
        neighbours_df = _find_neighbours(
            _count_by_fingerprint(rows), radius, blocks, scratch
        )
        pairs_df = neighbours_df.selectExpr(
            "fingerprint", "explode(near.fingerprint) AS other"
        )
        pairs_df = pairs_df.filter("fingerprint < other")
        return materialize(
            pairs_df.selectExpr("*", "bit_count(fingerprint ^ other) AS distance")
        )


def count_neighbours(rows: DataFrame, *, radius: int = 3, blocks: int = 6) -> DataFrame:
    """Add ``n_near``, the number of other rows whose ``fingerprint`` is equal or within the radius.

    Rows with a null fingerprint get 0. Each table's key has 64 * (1 - radius / blocks) bits;
    increase ``blocks`` if that is less than log2 of the number of fingerprints.
    """
    with ScratchDirectory(rows.sparkSession) as scratch:
        distinct_df = scratch.materialize(_count_by_fingerprint(rows))
        neighbours = _find_neighbours(distinct_df, radius, blocks, scratch).groupBy(
            "fingerprint"
        )
        neighbours = neighbours.agg(
            expr("sum(aggregate(near.copies, 0L, (a, b) -> a + b)) AS others")
        )
        counts = distinct_df.join(neighbours, "fingerprint", "left").selectExpr(
            "fingerprint",
            "copies AS uses",
            "coalesce(others, 0) + copies - 1 AS n_near",
        )
        counts = SkewAwareLookup(
            counts, ["fingerprint"], ScratchDirectory(rows.sparkSession)
        )
    nested_df = nest_columns(rows, fingerprint=col("fingerprint"))
    result_df = counts.join(nested_df).select("row", "n_near")
    result_df = result_df.union(
        nested_df.filter("fingerprint IS NULL").selectExpr("row", "0L")
    )
    return unnest_columns(result_df, n_near=col("n_near"))


def table_masks(radius: int, blocks: int) -> list[int]:
    """Return, for each table, the signed 64-bit mask that selects its key blocks."""
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"there must be more blocks than the radius, and at most {FINGERPRINT_BITS}"
        )
    boundaries = [
        1 << FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)
    ]
    block_masks = [high - low for low, high in itertools.pairwise(boundaries)]
    unsigned_masks = map(sum, itertools.combinations(block_masks, blocks - radius))
    return [
        mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
        for mask in unsigned_masks
    ]


def _count_by_fingerprint(rows: DataFrame) -> DataFrame:
    non_null_df = rows.select("fingerprint").dropna()
    return non_null_df.groupBy("fingerprint").agg(count("*").alias("copies"))


def _find_neighbours(
    distinct_df: DataFrame, radius: int, blocks: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return rows of a ``fingerprint`` and ``near``, an array of some of its neighbours.

    Each neighbour appears exactly once across a fingerprint's rows, because a pair is emitted only
    for the first table in which its keys match.
    """
    masks = [f"bigint('{mask}')" for mask in table_masks(radius, blocks)]
    entries_df = distinct_df.selectExpr(
        "*", f"posexplode(array({', '.join(masks)})) AS (number, mask)"
    )
    entries_df = entries_df.selectExpr(
        "fingerprint", "copies", "number", "fingerprint & mask AS key"
    )
    bucket_keys = ["number", "key"]
    chunks_df = scratch.materialize(
        build_duplicate_key_lookup(entries_df, bucket_keys, scratch)
        .join(entries_df)
        .withColumn("chunks", ceil(col("uses") / CHUNK_FINGERPRINTS))
        .groupBy(
            *bucket_keys, "chunks", expr("pmod(xxhash64(fingerprint), chunks) AS chunk")
        )
        .agg(expr("collect_list((fingerprint, copies)) AS members"))
    )

    all_chunks_sql = "explode(sequence(0, chunks - 1))"
    left_df = chunks_df.selectExpr(
        *bucket_keys, "chunk AS home", f"{all_chunks_sql} AS away", "members"
    )
    right_df = chunks_df.selectExpr(
        *bucket_keys, f"{all_chunks_sql} AS home", "chunk AS away", "members AS others"
    )
    xor_sql = "(fingerprint ^ other.fingerprint)"
    cases = " ".join(
        f"WHEN {xor_sql} & {mask} = 0 THEN {n}" for n, mask in enumerate(masks)
    )
    is_near = f"bit_count{xor_sql} BETWEEN 1 AND {radius} AND CASE {cases} END = number"
    return (
        left_df.join(right_df, [*bucket_keys, "home", "away"])
        .selectExpr("number", "others", "explode(members.fingerprint) AS fingerprint")
        .selectExpr("fingerprint", f"filter(others, other -> {is_near}) AS near")
    )
