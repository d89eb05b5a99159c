"""Match supply to nearby demand without comparing every pair of locations.

Locations are first matched within small grid cells. The remainder is matched in progressively
larger cells, up to the whole globe: the quadtree approximation of the transportation problem. Cell
sizes are not multiples of each other, so neighbours split by one grid share a cell in the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, desc, expr, floor, inline, lead

# Cell widths in degrees of longitude, from a few city blocks to a whole city.
CELL_SIZES_DEGREES = tuple(0.004 * 1.6**level for level in range(8))

# A cell of this width centred on the origin covers the whole map.
_GLOBAL_CELL_DEGREES = 1024.0


def match_supply_to_demand(
    balances: DataFrame,
    by: Sequence[str],
    cell_degrees: Sequence[float] = CELL_SIZES_DEGREES,
) -> DataFrame:
    """Return transfers that rebalance each ``by`` group until its supply or demand is exhausted.

    Input rows have ``place``, ``latitude``, ``longitude`` and an integer ``balance``. Output rows
    have ``origin`` and ``destination``, each a struct of the first three, and a ``quantity``.
    """
    sites = balances.filter("balance <> 0").selectExpr(
        *by,
        "struct(place, latitude, longitude) AS site",
        "balance > 0 AS gives",
        "abs(balance) AS unsettled",
        # Use the Mercator projection so that square cells are also square on the ground.
        "longitude AS x",
        "degrees(atanh(sin(radians(latitude)) * 0.999999D)) AS y",
    )
    cell_sizes = [*cell_degrees, _GLOBAL_CELL_DEGREES]
    for level, cell_size in enumerate(cell_sizes):
        sites = _match_within_cells(sites, by, level, cell_size)
    level_results = array(*(f"level{level}" for level in range(len(cell_sizes))))
    allocations = sites.select(*by, "site", "gives", inline(level_results)).filter(
        "settled > 0"
    )

    # Within a cell, supply and demand sites each have cumulative quantity boundaries. Every interval
    # between consecutive boundaries maps to exactly one supply site and one demand site.
    desc_window = Window.partitionBy(*by, "level", "cell").orderBy(
        desc("boundary"), "gives"
    )
    transfers = allocations.select(
        *by,
        expr("last(if(gives, site, NULL), true)").over(desc_window).alias("origin"),
        expr("last(if(gives, NULL, site), true)")
        .over(desc_window)
        .alias("destination"),
        (col("boundary") - lead("boundary", 1, 0).over(desc_window)).alias("quantity"),
    )
    return transfers.filter("quantity > 0")


def _match_within_cells(
    sites: DataFrame, by: Sequence[str], level: int, cell_size: float
) -> DataFrame:
    """Allocate supply to demand per cell, starting with sites nearest the other side's centroid."""
    partition_clause = f"PARTITION BY {', '.join([*by, 'cell'])}"

    def side_aggregate_sql(
        use_supply: str, agg_func: str, column: str, order_clause: str = ""
    ) -> str:
        supply_agg = f"{agg_func}(if(gives AND unsettled > 0, {column}, NULL))"
        demand_agg = f"{agg_func}(if(NOT gives AND unsettled > 0, {column}, NULL))"
        window = f"OVER ({partition_clause} {order_clause})"
        return f"coalesce(if({use_supply}, {supply_agg} {window}, {demand_agg} {window}), 0)"

    centroid_x, centroid_y = (
        side_aggregate_sql("NOT gives", "avg", axis) for axis in "xy"
    )
    matched_qty = "greatest(unsettled - greatest(reach - available, 0), 0)"
    result_fields = f"{level} AS level, cell, {matched_qty} AS settled, least(reach, available) AS boundary"
    return (
        sites.withColumn(
            "cell", array(*(floor(col(axis) / cell_size + 0.5) for axis in "xy"))
        )
        .selectExpr(
            "*",
            f"{side_aggregate_sql('NOT gives', 'sum', 'unsettled')} AS available",
            f"round(hypot(x - {centroid_x}, y - {centroid_y}), 7) AS detour",
        )
        .withColumn(
            "reach",
            expr(
                side_aggregate_sql("gives", "sum", "unsettled", "ORDER BY detour, site")
            ),
        )
        .withColumn(f"level{level}", expr(f"struct({result_fields})"))
        .withColumn("unsettled", expr(f"unsettled - level{level}.settled"))
        .drop("cell", "available", "detour", "reach")
    )
