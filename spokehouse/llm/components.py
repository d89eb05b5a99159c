"""Cluster near duplicates by finding the connected components of their similarity graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from spokehouse.operators.lookups import SkewAwareLookup, build_aggregate_lookup
from spokehouse.scratch import ScratchDirectory


def label_components_by_min_id(
    nodes_df: DataFrame, edges_df: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Label each connected ``node`` with the smallest ``id`` in its component, as ``component_id``.

    ``nodes_df`` has one row per ``node`` with its ``id``. ``edges_df`` holds undirected edges between
    ``node`` and ``other``, and may contain duplicates. Isolated nodes are not returned.
    """
    members_df = _find_component_roots(edges_df, scratch).join(
        nodes_df.select("node", "id"), "node"
    )
    min_id_lookup = build_aggregate_lookup(
        members_df, ["root"], scratch, component_id=F.min("id")
    )
    return min_id_lookup.join(members_df).select("node", "component_id")


def _find_component_roots(
    input_edges_df: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Rewire edges until every component is a star graph rooted at its smallest node.

    A node's parent is the minimum of itself and its neighbours. Each iteration redirects an edge to
    a parent to the grandparent, and moves any other edge to the parents of both endpoints. The edge
    count never grows, and a path of n nodes converges in about log n iterations.
    """
    edges_df = input_edges_df.selectExpr(
        "greatest(node, other) AS high", "least(node, other) AS low"
    )
    while True:
        edges_df = scratch.materialize(edges_df.filter("high <> low").distinct())
        endpoints_df = edges_df.selectExpr("explode(array(high, low)) AS node", "low")
        parent_lookup = SkewAwareLookup(
            endpoints_df.groupBy("node").agg(
                F.min("low").alias("parent"), count("*").alias("uses")
            ),
            ["node"],
            scratch,
            inner_nodes=count_if(expr("parent < node AND uses > 1")),
        )
        if not parent_lookup.metrics.inner_nodes:
            return parent_lookup.table.selectExpr("node", "parent AS root")
        edges_df = parent_lookup.join(edges_df, node="high", parent="above_high").drop(
            "uses"
        )
        edges_df = parent_lookup.join(edges_df, node="low", parent="above_low")
        endpoint_expr = "if(low = above_high, high, above_high)"
        edges_df = edges_df.selectExpr(
            f"greatest({endpoint_expr}, above_low) AS high",
            f"least({endpoint_expr}, above_low) AS low",
        )


def spanning_links(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges over nodes 0 to ``num_nodes`` - 1 to a forest with the same components.

    The result has fewer than ``num_nodes`` edges. Tasks apply this to their matches so that a large
    duplicate cluster never emits a quadratic number of pairs.
    """
    nodes = np.arange(num_nodes)
    root = nodes.copy()
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        src, dst = root[src], root[dst]
        src, dst = src[src != dst], dst[src != dst]
    return nodes[root != nodes], root[root != nodes]
