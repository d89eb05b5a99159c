"""Connected components by randomised contraction."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from spokehouse.scratch import ScratchDirectory

_HOPS_PER_PASS = 4


def connected_components(
    nodes: DataFrame, edges: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Label each ``node`` with its connected ``component``.

    Edges between ``src`` and ``dst`` are undirected. Each pass hashes the nodes with a new seed and
    merges every node into the one with the lowest hash within a few hops. This shrinks the graph by
    a constant factor, so even a long chain needs only a logarithmic number of passes. The label is
    an arbitrary node of the component.
    """
    labelled_nodes = nodes.withColumn("component", col("node"))
    for seed in itertools.count():
        symmetric_edges = edges.filter("src <> dst").selectExpr(
            "stack(4, src, dst, dst, src, src, src, dst, dst) AS (src, dst)"
        )
        adjacency, metrics = scratch.measure(
            symmetric_edges.distinct(), links=count("*")
        )
        if not metrics.links:
            return labelled_nodes.select(*nodes.columns, "component")

        min_hashes = adjacency.filter("src = dst").selectExpr(
            "src", f"(xxhash64({seed}, src), src) AS lot"
        )
        for _ in range(_HOPS_PER_PASS):
            min_hashes = (
                min_hashes.join(adjacency, "src")
                .groupBy("dst")
                .agg(F.min("lot"))
                .toDF("src", "lot")
            )
        representatives = scratch.materialize(
            min_hashes.selectExpr("src", "lot.src AS leader")
        )
        edges = _relabel(
            _relabel(adjacency.filter("src < dst"), "src", representatives),
            "dst",
            representatives,
        )
        labelled_nodes = _relabel(labelled_nodes, "component", representatives)


def _relabel(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    joined = df.join(representatives.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
