"""Near-duplicate vector detection using sorted random-projection LSH (Charikar, 2002).

Each pass computes an LSH key per vector (the concatenated sign bits of random projections) and
sorts by it. Similar vectors share long key prefixes, so each is compared with a bounded window of
its neighbours. Pairs that meet the cosine threshold are unioned across all passes.

In a dense cluster, a window cannot cover all similar vectors. Vectors that share the leading key
bits form a *bucket* (``run`` in the schema) and are compared exhaustively, block by block across
many tasks. The prefix length grows with the vector count to keep buckets small, and the number of
passes is derived from the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    sequence,
    size,
    unhex,
    when,
)

from spokehouse.llm.components import label_components_by_min_id, spanning_links
from spokehouse.llm.words import sizes_to_offsets
from spokehouse.operators.lookups import SkewAwareLookup
from spokehouse.operators.numbering import assign_sorted_row_numbers
from spokehouse.scratch import ScratchDirectory, materialize

# Number of consecutive sorted rows per block. Each tile compares two blocks.
BLOCK_ROWS = 512

_KEY_BITS = 62
_MATCHES_SCHEMA = "node long, other long, n_links long, stray boolean"


class LshConfig(NamedTuple):
    """The number of LSH passes and the number of leading key bits that identify a bucket."""

    count: int
    run_bits: int

    @classmethod
    def needed(
        cls, vectors: int, threshold: float, window: int, recall: float
    ) -> LshConfig:
        """Size the config so a pair at the threshold shares a bucket with probability ``recall``."""
        run_bits = min(max((vectors // window).bit_length(), 1), _KEY_BITS)
        collision_prob = (1 - math.acos(threshold) / math.pi) ** run_bits
        num_passes = (
            math.log1p(-recall) / math.log1p(-collision_prob)
            if collision_prob < 1
            else 1
        )
        return cls(math.ceil(num_passes), run_bits)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.98,
    window: int = 32,
    recall: float = 0.9999,
    whole_runs: bool = True,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = "label",
) -> DataFrame:
    """Match vectors within each group whose cosine similarity is at least ``threshold``.

    Returns one row per input row with its id, ``n_links`` (the number of other rows it matches
    directly), ``component_id`` (the smallest id in its connected component) and ``kept`` (whether
    that id is its own). A row has no matches if its id or group is null, or if its vector is null,
    empty, all zeros or contains a null or non-finite element. Vectors of different dimensions never
    match. Duplicate rows match each other and get identical results. Empty input gives an empty
    result. Similarity is computed in double precision.

    Identical vectors are deduplicated before comparison. Counting matches among distinct but
    similar vectors is quadratic in their number. ``whole_runs=False`` keeps the cost linear by
    comparing only within windows; dense clusters stay connected, but their ``n_links`` values are
    lower bounds.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and 0 < window <= BLOCK_ROWS):
        raise ValueError(
            f"threshold and recall must lie in (0, 1), window in 1 to {BLOCK_ROWS}"
        )
    rows = _with_digest(vectors, id_column, vector_column, group_column)
    valid_rows = rows.filter("digest IS NOT NULL")
    with ScratchDirectory(vectors.sparkSession) as scratch:
        deduplicated = valid_rows.groupBy("digest").agg(
            F.min("id").alias("id"),
            F.count("*").alias("uses"),
            *(first(name).alias(name) for name in ("group", "vector")),
        )
        nodes, metrics = scratch.measure(
            deduplicated.withColumn("node", monotonically_increasing_id()),
            vectors=F.count("*"),
        )
        config = LshConfig.needed(metrics.vectors, threshold, window, recall)
        keyed = scratch.materialize(_with_lsh_keys(nodes, config, seed))
        tiles = _tiles(_rank_by_lsh_key(keyed, config, scratch), window, whole_runs)
        payload = keyed.selectExpr(
            "node",
            "group",
            "uses",
            "vector",
            f"transform(keys, key -> {_bucket_sql(config)}) AS runs",
        )
        matches = tiles.join(payload, "node").groupBy("home", "away")
        matches = matches.applyInArrow(
            lambda tile: _verify_tile_pairs(tile, threshold, window, whole_runs),
            _MATCHES_SCHEMA,
        )
        matches = scratch.materialize(matches)
        results = SkewAwareLookup(
            _aggregate_matches(nodes, matches, scratch), ["digest"], scratch
        )
        invalid_rows = rows.filter("digest IS NULL").selectExpr("id", "0L", "id")
        labelled = (
            results.join(valid_rows)
            .select("id", "n_links", "component_id")
            .union(invalid_rows)
        )
        labelled = labelled.withColumn(
            "kept", col("id").eqNullSafe(col("component_id"))
        )
        return materialize(labelled.withColumnRenamed("id", id_column))


def _with_digest(
    vectors: DataFrame, id_column: str, vector_column: str, group_column: str | None
) -> DataFrame:
    """Add a ``digest`` of the vector and its group for deduplication; null for invalid rows."""
    label = col(group_column).cast("string") if group_column else lit("")
    rows = vectors.select(id_column, label, vector_column).toDF("id", "label", "vector")
    is_valid = expr(
        """id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x <> 0)
        AND forall(vector, x -> abs(x) < double('inf'))"""
    )
    rows = rows.withColumn("group", concat_ws(" ", size("vector"), "label"))
    digest = unhex(md5(concat(col("vector").cast("string"), "group")))
    return rows.withColumn("digest", when(is_valid, digest))


def _with_lsh_keys(nodes: DataFrame, config: LshConfig, seed: int) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_lsh_keys(vectors: pa.Array) -> pa.Array:
        keys = np.empty((len(vectors), config.count), np.int64)
        dims = pc.list_value_length(vectors).to_numpy()
        for dim in np.unique(dims):
            normalized = _l2_normalize(vectors.filter(dims == dim))
            for pass_idx in range(config.count):
                planes = np.random.default_rng([seed, pass_idx]).standard_normal(
                    (dim, _KEY_BITS)
                )
                keys[dims == dim, pass_idx] = (normalized @ planes > 0) @ (
                    1 << np.arange(_KEY_BITS)
                )
        return pa.ListArray.from_arrays(
            sizes_to_offsets([config.count] * len(keys)), keys.ravel()
        )

    return nodes.select(
        "node", "group", "uses", "vector", compute_lsh_keys("vector").alias("keys")
    )


def _bucket_sql(config: LshConfig) -> str:
    return f"shiftright(key, {_KEY_BITS - config.run_bits})"


def _rank_by_lsh_key(
    keyed: DataFrame, config: LshConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Compute each vector's rank (``place``) in each pass, sorting only keys, not vectors."""
    keys = keyed.selectExpr(
        "node", "xxhash64(group) AS area", "posexplode(keys) AS (pass, key)"
    )
    keys = keys.selectExpr("node", "pass", "key", "xxhash64(pass, area) AS area")
    ranked = assign_sorted_row_numbers(
        keys, "place", scratch, order=["area", "key", "node"]
    )
    block = f"place div {BLOCK_ROWS} AS block"
    bucket = f"xxhash64(area, {_bucket_sql(config)}) AS run"
    return scratch.materialize(
        ranked.selectExpr("node", "pass", "place", block, bucket)
    )


def _tiles(ranked: DataFrame, window: int, whole_runs: bool) -> DataFrame:
    """Assign each row to one tile for every block that its window or bucket overlaps."""
    first_block = expr(f"(place - {window}) div {BLOCK_ROWS}")
    last_block = expr(f"(place + {window}) div {BLOCK_ROWS}")
    if whole_runs:
        by_bucket = Window.partitionBy("run")
        bounds = {
            "first": F.min("block").over(by_bucket),
            "last": F.max("block").over(by_bucket),
        }
        bucket_spans = ranked.select("run", "block").distinct().withColumns(bounds)
        ranked = ranked.join(
            bucket_spans.filter("first < last"), ["run", "block"], "left"
        )
        first_block = least(first_block, "first")
        last_block = greatest(last_block, "last")
    return ranked.withColumn(
        "reached", explode(sequence(first_block, last_block))
    ).selectExpr(
        "least(block, reached) AS home",
        "greatest(block, reached) AS away",
        "node",
        "pass",
        "place",
    )


def _aggregate_matches(
    nodes: DataFrame, matches: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    deduplicated = matches.filter("NOT stray").union(matches.filter("stray").distinct())
    match_counts = deduplicated.groupBy("node").agg(F.sum("n_links").alias("found"))
    components = label_components_by_min_id(
        nodes, matches.select("node", "other"), scratch
    )
    return (
        nodes.join(match_counts, "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            "digest",
            "uses",
            "coalesce(found, 0) + uses - 1 AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
    )


def _verify_tile_pairs(
    tile: pa.Table, threshold: float, window: int, whole_runs: bool
) -> pa.Table:
    """Verify a tile's candidate pairs without emitting every pair in a dense cluster.

    A pair that shares a bucket in any pass is counted only in the first such pass, so counts can be
    summed and a spanning forest is emitted instead of the pairs. Pairs found only by a window are
    flagged ``stray`` and emitted in both directions, to be deduplicated across passes.
    """
    batches = [(*np.empty((3, 0), np.int64), np.empty(0, bool))]
    for pass_idx, rows in _iter_tile_groups(tile):
        nodes, weights, ranks = (
            rows[name].to_numpy() for name in ("node", "uses", "place")
        )
        left_block = np.flatnonzero(ranks // BLOCK_ROWS == rows["home"][0].as_py())
        right_block = np.flatnonzero(ranks // BLOCK_ROWS == rows["away"][0].as_py())
        normalized = _l2_normalize(rows["vector"])
        row, column = np.nonzero(
            normalized[left_block] @ normalized[right_block].T >= threshold
        )
        left, right = left_block[row], right_block[column]
        left, right = (
            left[ranks[left] < ranks[right]],
            right[ranks[left] < ranks[right]],
        )

        first_shared_pass = np.full(len(left), -1)
        buckets = pc.list_flatten(rows["runs"]).to_numpy().reshape(len(rows), -1).T
        for i in reversed(range(len(buckets) if whole_runs else 0)):
            first_shared_pass[buckets[i][left] == buckets[i][right]] = i

        sources = np.r_[left, right]
        targets = np.r_[right, left]
        is_window_only = np.tile(
            (first_shared_pass < 0) & (ranks[right] - ranks[left] <= window), 2
        )
        src = sources[is_window_only]
        dst = targets[is_window_only]
        batches.append((nodes[src], nodes[dst], weights[dst], np.full(len(src), True)))

        in_pass = np.tile(first_shared_pass == pass_idx, 2)
        counts = np.bincount(
            sources[in_pass], weights[targets[in_pass]], len(rows)
        ).astype(np.int64)
        roots = nodes.copy()
        member_idx, root_idx = spanning_links(
            sources[in_pass], targets[in_pass], len(rows)
        )
        roots[member_idx] = nodes[root_idx]
        matched = counts > 0
        batches.append(
            (
                nodes[matched],
                roots[matched],
                counts[matched],
                np.full(matched.sum(), False),
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*batches))), ["node", "other", "n_links", "stray"]
    )


def _iter_tile_groups(tile: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """Yield the pass index and rows of each (pass, group) that has more than one row."""
    indexed = tile.select(["pass", "group"]).append_column(
        "row", pa.array(np.arange(len(tile)))
    )
    groups = indexed.group_by(["pass", "group"], use_threads=False).aggregate(
        [("row", "list")]
    )
    for pass_idx, row_indices in zip(groups["pass"], groups["row_list"]):
        if len(row_indices) > 1:
            yield pass_idx.as_py(), tile.take(row_indices.values)


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale vectors of equal dimension to unit L2 norm, without overflow for any finite input."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
