"""Count the neighbours within a square box around each 2D point, robust to spatial skew.

The plane is divided into grid cells of width ``radius``, grouped into tiles of 4x4 cells. A point's
box covers its own cell and parts of the eight adjacent cells, which span one to four tiles.

Sparse tiles use a pairwise join. That would be quadratic in dense tiles, so no pairs are generated
there. Instead, neighbours in a point's own cell come from per-cell aggregates. In an adjacent cell
the box always covers one corner, which makes the count a 2D dominance query. These queries are
answered together with running totals, at a cost per point that does not depend on density.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
)

from spokehouse.operators.joins import union_all
from spokehouse.operators.totals import (
    min_of,
    row_count,
    sum_of,
    with_group_aggregates,
    with_preceding_aggregates,
)
from spokehouse.scratch import ScratchDirectory

# The tile size above which the pairwise join is skipped, and the cell size above which running
# totals are split into blocks. Both affect only the execution strategy, never the result.
DENSE_CELL_THRESHOLD = 1024
HUGE_CELL_THRESHOLD = 2**18

_TILE_BITS = 2


def count_box_neighbours(
    points: DataFrame,
    by: Sequence[str],
    radius: int,
    *,
    crowded_above: int = DENSE_CELL_THRESHOLD,
    huge_above: int = HUGE_CELL_THRESHOLD,
) -> DataFrame:
    """Return ``id``, the ``neighbours`` count and ``first_neighbour`` for points with neighbours.

    Points have a unique ``id`` and integer coordinates ``x`` and ``y``. Two points are neighbours
    if they match on ``by`` and differ by at most ``radius`` on both axes. No column may be null.
    """
    scratch = ScratchDirectory(points.sparkSession)
    grid_points = scratch.materialize(points.select(*by, "id", "x", "y"))
    for axis in "xy":
        cell_index = expr(f"({axis} - pmod({axis}, {radius})) DIV {radius}")
        grid_points = grid_points.withColumns(
            {
                f"cell_{axis}": cell_index,
                f"tile_{axis}": shiftright(cell_index, _TILE_BITS),
            }
        )

    tile_key = ["tile_x", "tile_y", *by]
    dense_tiles = (
        grid_points.groupBy(*tile_key).count().filter(col("count") > crowded_above)
    )
    dense_tiles, tile_metrics = scratch.measure(dense_tiles, tiles=count("*"))
    if not tile_metrics.tiles:
        return _merge_partial_counts(
            _count_by_pairwise_join(grid_points, grid_points, by, radius), "id"
        )

    dense_points, sparse_points = (
        grid_points.join(dense_tiles, tile_key, how)
        for how in ("left_semi", "left_anti")
    )
    cells, cell_metrics = scratch.measure(
        _assign_cell_ids(dense_points, by), spots=F.max("spots")
    )
    queries = scratch.materialize(
        _build_dominance_queries(grid_points, dense_points, cells, by, radius)
    )
    corner_counts = _aggregate_dominance_queries(
        queries, radius.bit_length(), in_blocks=cell_metrics.spots > huge_above
    )
    adjacent_counts = scratch.materialize(
        _merge_partial_counts(corner_counts, "x", "y", "cell")
    ).join(cells, "cell")
    partial_counts = [
        _count_by_pairwise_join(grid_points, sparse_points, by, radius),
        _count_within_cell(dense_points, by),
        grid_points.join(adjacent_counts, ["x", "y", *by]).select(
            "id", "neighbours", "first_neighbour"
        ),
    ]
    return _merge_partial_counts(union_all(partial_counts), "id")


def _merge_partial_counts(partial_counts: DataFrame, *keys: str) -> DataFrame:
    return partial_counts.groupBy(*keys).agg(
        F.sum("neighbours").alias("neighbours"),
        F.min("first_neighbour").alias("first_neighbour"),
    )


def _count_by_pairwise_join(
    points: DataFrame, targets: DataFrame, by: Sequence[str], radius: int
) -> DataFrame:
    for axis in "xy":
        first_tile, last_tile = (
            shiftright(col(f"cell_{axis}") + step, _TILE_BITS) for step in (-1, 1)
        )
        points = points.withColumn(
            f"tile_{axis}", explode(sequence(first_tile, last_tile))
        )
    tile_key = ["tile_x", "tile_y", *by]
    candidates = targets.selectExpr(
        *tile_key, "id AS other", "x AS other_x", "y AS other_y"
    )
    return (
        points.join(candidates, tile_key)
        .filter(
            f"abs(x - other_x) <= {radius} AND abs(y - other_y) <= {radius} AND id <> other"
        )
        .selectExpr("id", "1L AS neighbours", "other AS first_neighbour")
    )


def _count_within_cell(dense_points: DataFrame, by: Sequence[str]) -> DataFrame:
    aggregates = {"size": row_count(), "lowest": min_of("id")}
    cell_members = with_group_aggregates(
        dense_points, aggregates, by=[*by, "cell_x", "cell_y"], row_key="id"
    )
    # Every point except the cell's lowest id emits two rows: its own count, with the lowest id as
    # first neighbour, and a count of one for the lowest id.
    return cell_members.filter("id <> lowest").selectExpr(
        "stack(2, id, size - 1, lowest, lowest, 1L, id) AS (id, neighbours, first_neighbour)"
    )


def _assign_cell_ids(dense_points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the non-empty cells with a ``cell`` id and their distinct position count, ``spots``."""
    cells = dense_points.groupBy("cell_x", "cell_y", *by).agg(
        count_distinct("x", "y").alias("spots")
    )
    return cells.withColumn("cell", monotonically_increasing_id())


def _build_dominance_queries(
    points: DataFrame,
    dense_points: DataFrame,
    cells: DataFrame,
    by: Sequence[str],
    radius: int,
) -> DataFrame:
    """Build probe rows for each box's adjacent dense cells, and target rows for those cells' points.

    For each ``corner``, the cell is mirrored so that the corner becomes the origin. Points with the
    same coordinates are collapsed into one probe or target. Only targets have a ``weight``.
    """
    cell_key = ["cell_x", "cell_y", *by]
    positions = dense_points.groupBy(*cell_key, "x", "y")
    positions = positions.agg(count("*").alias("weight"), F.min("id").alias("lowest"))
    targets = _explode_cell_offsets(positions, (-1, 1), radius)
    probes = _explode_cell_offsets(
        points.select(*cell_key, "x", "y").distinct(), (-1, 0, 1), radius
    )
    probes = probes.withColumns(
        {f"cell_{axis}": expr(f"cell_{axis} + d{axis}") for axis in "xy"}
    )
    corner_sql = "int(dx < 0) * 2 + int(dy < 0) AS corner"
    return (
        targets.unionByName(probes, allowMissingColumns=True)
        .join(cells, cell_key)
        .selectExpr("cell", corner_sql, "u", "v", "x", "y", "weight", "lowest")
        .repartition("x", "y")
    )


def _explode_cell_offsets(
    df: DataFrame, steps: Sequence[int], radius: int
) -> DataFrame:
    """Explode each row into one row per offset (``dx``, ``dy``) to an adjacent cell.

    ``u`` and ``v`` measure how far the row's box extends into that cell from its nearest edge.
    """

    def overlap_sql(axis: str) -> str:
        offset = f"pmod({axis}, {radius})"
        max_offset = radius - 1
        return f"CASE d{axis} WHEN 1 THEN {offset} WHEN -1 THEN {max_offset} - {offset} ELSE {max_offset} END"

    cell_offsets = (
        f"({dx} AS dx, {dy} AS dy)" for dx, dy in product(steps, repeat=2) if dx or dy
    )
    exploded = df.selectExpr("*", f"inline(array({', '.join(cell_offsets)}))")
    return exploded.withColumns(
        {"u": expr(overlap_sql("x")), "v": expr(overlap_sql("y"))}
    )


def _aggregate_dominance_queries(
    queries: DataFrame, num_bits: int, *, in_blocks: bool
) -> DataFrame:
    """Compute partial counts, per probe, of its corner's targets with no greater ``u`` or ``v``.

    ``a < b`` holds if and only if there is a bit where ``a`` has 0, ``b`` has 1 and all higher bits
    match. Grouping by that prefix handles the condition on ``u``; a running total handles ``v``.
    """
    prefix_entries = (
        queries.withColumn("is_probe", expr("bigint(weight IS NULL)"))
        # The leading 1 bit distinguishes prefixes of different lengths.
        .withColumn("bound", expr(f"{1 << num_bits} + u + is_probe"))
        .withColumn("bit", explode(sequence(lit(0), lit(num_bits - 1))))
        .filter("getbit(bound, bit) = is_probe")
        .withColumn("prefix", expr("shiftright(bound, bit + 1)"))
    )
    running_totals = with_preceding_aggregates(
        prefix_entries,
        {"neighbours": sum_of("weight"), "first_neighbour": min_of("lowest")},
        by=["prefix", "cell", "corner"],
        position="v",
        ties=["is_probe"],
        block_bits=(max(num_bits - 8, 0),) if in_blocks else (),
    )
    return running_totals.filter("is_probe = 1 AND neighbours > 0")
